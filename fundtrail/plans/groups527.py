"""Spending by 527 groups: tax-exempt political groups whose payment records identify the payer only by name."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundtrail.codes import CANDIDATE_EXPENDITURE_CODES
from fundtrail.functions.money import share, total
from fundtrail.functions.names import name_key
from fundtrail.functions.values import normalize_industry_code
from fundtrail.operators.edit_distance import edit_distance_join
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import fan_out_join, lookup_join
from fundtrail.operators.ordering import first_row_per_group
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# Placeholder industry for spending by groups with no net receipts.
UNTRACED = "untraced"


def _with_name_key(df: DataFrame) -> DataFrame:
    return df.withColumn("name_key", name_key("committee_name")).dropna(
        subset="name_key"
    )


def groups_by_name(groups: DataFrame) -> DataFrame:
    """Deduplicate groups by `name_key`, keeping the first registered, with its `row_no` as `listed_at`."""
    keyed = _with_name_key(groups).withColumns(
        {"listed_at": F.col("row_no"), "industry": normalize_industry_code("industry")}
    )
    return first_row_per_group(keyed.drop("committee_name"), ["name_key"])


def aggregate_candidate_payments(
    expenditures: DataFrame,
    groups: DataFrame,
    codes: Collection[str] = CANDIDATE_EXPENDITURE_CODES,
) -> DataFrame:
    """Aggregate payments by payer name and candidate, then inner join to the group registered under that name."""
    payments = expenditures.filter(
        F.col("expenditure_code").isin(list(codes)) & F.col("candidate_id").isNotNull()
    )
    totals = (
        _with_name_key(payments)
        .groupBy("name_key", "candidate_id")
        .agg(F.count("*").alias("payments"), total().alias("amount"))
    )
    return lookup_join(totals, groups_by_name(groups), ["name_key"], "inner")


def _read_candidate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_candidate_payments(
        read_table(spark, data_dir, "org527_expenditures"),
        read_table(spark, data_dir, "org527_committees"),
    )


def candidate_527_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 527 group spending by candidate and by the group's own industry.

    Only expenditure codes that benefit a federal candidate are included. Payments under an unregistered name
    are dropped; `near_name_matches_527` suggests matches for those.
    """
    return (
        _read_candidate_payments(spark, data_dir)
        .groupBy("candidate_id", "industry")
        .agg(F.sum("payments").alias("payments"), total().alias("amount"))
    )


def industry_attribution_527(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute 527 group spending on each candidate pro rata to the industries that funded the groups.

    Payments by groups with no net receipts are labeled ``untraced``, which preserves each candidate's total.
    """
    payments = materialize(
        _read_candidate_payments(spark, data_dir).select(
            "committee_id", "candidate_id", F.col("amount").cast("double")
        )
    )
    net_receipts = F.sum("received").over(Window.partitionBy("committee_id"))
    shares = materialize(
        read_table(spark, data_dir, "org527_receipts")
        .groupBy("committee_id", normalize_industry_code("industry").alias("industry"))
        .agg(total().alias("received"))
        .select(
            "committee_id",
            "industry",
            share(F.col("received"), net_receipts).alias("share"),
        )
        .dropna()
    )
    traced = fan_out_join(payments, shares, ["committee_id"])
    untraced = lookup_join(
        payments,
        shares.select("committee_id").distinct(),
        ["committee_id"],
        "left_anti",
    )
    return (
        union_by_name(
            [
                traced,
                untraced.withColumns(
                    {"industry": F.lit(UNTRACED), "share": F.lit(1.0)}
                ),
            ]
        )
        .groupBy("candidate_id", "industry")
        .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
    )


def near_name_matches_527(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unregistered payer name to the closest registered name.

    This recovers spending missed because of typos. `edits` is the edit distance, and ties go to the group
    registered first. Names with no match within `max_edits` are kept, with nulls in the match columns.
    """
    registered = materialize(
        groups_by_name(read_table(spark, data_dir, "org527_committees"))
    )
    unmatched = materialize(
        _with_name_key(read_table(spark, data_dir, "org527_expenditures"))
        .groupBy("name_key")
        .agg(F.count("*").alias("payments"), total().alias("amount"))
        .join(registered, "name_key", "left_anti")
    )
    groups = registered.withColumnRenamed("name_key", "matched_key")
    fuzzy_matches = (
        edit_distance_join(
            unmatched.select("name_key"), groups.select("matched_key"), max_edits
        )
        .join(groups, "matched_key")
        .select(
            "name_key",
            "matched_key",
            "committee_id",
            "edits",
            F.struct("edits", "listed_at").alias("preference"),
        )
    )
    return unmatched.join(
        first_row_per_group(fuzzy_matches, ["name_key"], "preference"),
        "name_key",
        "left",
    )
