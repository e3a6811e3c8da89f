"""Single-pass statistics on individual gifts: distinct donors, amount quantiles and frequent employers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.names import name_key
from fundtrail.functions.values import has_type, normalize_industry_code, is_not_blank
from fundtrail.operators.ordering import top_n_per_group
from fundtrail.plans.registers import credit_candidates
from fundtrail.schemas import AMOUNT_TYPE
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# A HyperLogLog sketch with 2 ** 13 registers has a standard error of about 1.2%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Amounts below this have at most 15 significant digits, so they round-trip through a double.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def _read_positive_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "individual_gifts").filter(
        has_type() & (F.col("amount") > 0)
    )


def approx_distinct_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's distinct donor count per cycle and across all cycles (null `cycle_year`).

    HyperLogLog sketches are built per recipient and then merged, which avoids shuffling donor IDs.
    """
    sketches = (
        _read_positive_gifts(spark, data_dir)
        .filter(is_not_blank("contrib_id"))
        .groupBy("cycle_year", "recip_id")
        .agg(
            F.count("*").alias("gifts"),
            F.hll_sketch_agg("contrib_id", SKETCH_BITS).alias("donors"),
        )
    )
    return (
        credit_candidates(sketches, read_table(spark, data_dir, "committees"))
        .filter(F.col("candidate_id").isNotNull())
        .groupingSets(
            [["candidate_id", "cycle_year"], ["candidate_id"]],
            "candidate_id",
            "cycle_year",
        )
        .agg(
            F.sum("gifts").alias("gifts"),
            F.hll_sketch_estimate(F.hll_union_agg("donors")).alias("donors_estimate"),
        )
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of individual gift amounts per cycle and industry using mergeable summaries.

    Only positive gifts are included. The estimate for each of `QUANTILES` is an amount that occurs in the data.
    """
    gifts = _read_positive_gifts(spark, data_dir).withColumn(
        "industry", normalize_industry_code("real_code")
    )
    keys = ["cycle_year", "industry"]
    as_double = F.col("amount").cast("double")
    quantiles = F.percentile_approx(
        as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = gifts.groupBy(*keys).agg(
        F.count("*").alias("gifts"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )

    # Summaries store doubles, so look up the exact value of very large amounts. This scan skips nearly all data.
    large_amounts = (
        gifts.filter(F.col("amount") >= _MAX_EXACT_DOUBLE_AMOUNT)
        .groupBy(*keys, as_double)
        .agg(F.min("amount"))
    )
    for name in QUANTILES:
        joined = estimates.join(
            large_amounts.toDF(*keys, name, "given"), [*keys, name], "left"
        )
        estimates = joined.withColumn(
            name, F.coalesce("given", F.col(name).try_cast(AMOUNT_TYPE))
        ).drop("given")
    return estimates.select(*keys, "gifts", *QUANTILES)


def approx_frequent_employers(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Find employers that account for at least `min_share` of a cycle's gifts with an employer name.

    Counts are exact: with partial aggregation before the shuffle, they cost about as much as a sketch
    would. At most 1 / `min_share` names can qualify, so only that many top names are compared with the total.
    """
    counts = materialize(
        read_table(spark, data_dir, "individual_gifts")
        .groupBy("cycle_year", name_key("employer").alias("employer_key"))
        .agg(F.count("*").alias("gifts_estimate"))
    ).filter(F.col("employer_key").isNotNull())
    cycle_totals = counts.groupBy("cycle_year").agg(
        F.sum("gifts_estimate").alias("named_gifts")
    )
    return (
        top_n_per_group(
            counts,
            ["cycle_year"],
            [F.desc("gifts_estimate"), "employer_key"],
            math.ceil(1 / min_share),
        )
        .join(cycle_totals, "cycle_year")
        .filter(F.col("gifts_estimate") >= min_share * F.col("named_gifts"))
        .select(*counts.columns)
    )
