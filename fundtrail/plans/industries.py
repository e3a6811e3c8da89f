"""Industry-level funding reports: top industries per candidate, party lean and cycle-over-cycle change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.codes import EXCLUDED_CODES
from fundtrail.functions.money import HALF_CENT, unrounded_total
from fundtrail.functions.values import previous_cycle_value, in_valid_cycle
from fundtrail.operators.ordering import top_n_per_group
from fundtrail.plans.registers import CANDIDATE_KEYS
from fundtrail.plans.reports import aggregate_by_attribute
from fundtrail.plans.tabulation import is_nonpolitical_industry, tabulate_ignoring_case
from fundtrail.sources.tables import read_disclosures


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator >= HALF_CENT, F.try_divide(numerator, denominator))


def top_industries_per_candidate(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each candidate's top nonpolitical industries, with their share of the candidate's nonpolitical funding.

    Uncoded amounts, political codes and non-positive totals are excluded. Industries are ranked by amount rounded
    to the cent, with ties broken by industry code.
    """
    totals = tabulate_ignoring_case(
        read_disclosures(spark, data_dir), cluster_by=CANDIDATE_KEYS
    )
    eligible = totals.withColumn("rounded", F.round("amount", 2)).filter(
        is_nonpolitical_industry() & (F.col("rounded") > 0)
    )
    order_by = [F.desc("rounded"), "industry"]
    # Order this window the same way as the ranking so that both share a single sort.
    window = Window.partitionBy(*CANDIDATE_KEYS).orderBy(*order_by)
    candidate_total = F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    top = top_n_per_group(
        eligible.withColumn("amount_share", F.col("amount") / candidate_total),
        CANDIDATE_KEYS,
        order_by,
        count,
    )
    return top.select(*CANDIDATE_KEYS, "place", "industry", "amount", "amount_share")


def industry_party_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's funding split between the two major parties, with sector and cycle subtotals.

    `grain` is the rollup level: industry, sector or cycle. `d_share` is the Democratic share of the
    two-party total, or null if that total is not positive. Political codes are excluded.
    """
    disclosures = read_disclosures(spark, data_dir)
    totals = tabulate_ignoring_case(disclosures).filter(
        ~F.col("industry").isin(*EXCLUDED_CODES)
    )
    sectors = disclosures.industry_codes.groupBy(
        F.col("catcode").alias("industry")
    ).agg(F.min("sector").alias("sector"))
    grain = (
        F.when(F.grouping("sector") == 1, "cycle")
        .when(F.grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    party = F.col("party")
    return (
        aggregate_by_attribute(totals, disclosures.candidates, "party", "party")
        .join(sectors, "industry", "left")
        .fillna("Unknown", "sector")
        .rollup("cycle_year", "sector", "industry")
        .agg(
            grain.alias("grain"),
            unrounded_total(party == "D").alias("d_amount"),
            unrounded_total(party == "R").alias("r_amount"),
            unrounded_total(party.isNull() | ~party.isin("D", "R")).alias(
                "other_amount"
            ),
        )
        .filter(F.col("cycle_year").isNotNull())
        .select(
            "cycle_year",
            "grain",
            "sector",
            "industry",
            "d_amount",
            "r_amount",
            "other_amount",
        )
        .withColumn(
            "d_share",
            _safe_ratio(F.col("d_amount"), F.col("d_amount") + F.col("r_amount")),
        )
    )


def industry_cycle_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's cycle-over-cycle growth and the number of candidates it funded in both cycles.

    Only valid cycles are included. `growth` is the ratio to the amount two years earlier, or null if that amount is
    missing or not positive.
    """
    totals = tabulate_ignoring_case(read_disclosures(spark, data_dir)).filter(
        in_valid_cycle()
    )
    return (
        totals.withColumn(
            "backed_before",
            previous_cycle_value("cycle_year", "candidate_id", "industry"),
        )
        .groupBy("cycle_year", "industry")
        .agg(
            F.sum("amount").alias("amount"),
            F.count("*").alias("candidates"),
            F.count("backed_before").alias("kept_candidates"),
        )
        .withColumn("previous_amount", previous_cycle_value("amount", "industry"))
        .withColumn("growth", _safe_ratio(F.col("amount"), F.col("previous_amount")))
        .select(
            "cycle_year",
            "industry",
            "amount",
            "candidates",
            "previous_amount",
            "growth",
            "kept_candidates",
        )
    )
