"""Detect double-counted money: transfers reported twice or also listed as PAC gifts, and refunded gifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import REFUND_TYPES
from fundtrail.functions.money import total
from fundtrail.functions.values import filed_day, has_type, is_not_blank
from fundtrail.operators.asof import join_nearest_days
from fundtrail.plans.registers import credit_candidates
from fundtrail.plans.transfers import is_resolved, read_directed_transfers
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize

# Maximum difference, in days, between the dates the donor and the recipient report for the same payment.
MAX_LAG_DAYS = 30


def _days_from(side: str) -> Column:
    return F.abs(F.datediff("day", f"{side}.day"))


def _read_dated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_directed_transfers(spark, data_dir)
        .filter(is_resolved())
        .withColumn("day", filed_day())
    )


def double_reported_transfers(
    spark: SparkSession, data_dir: str, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Match each recipient-filed transfer to the donor's filing of the same payment with the nearest date.

    These payments are counted twice in the totals. Filings match on cycle, donor, recipient and amount, with dates
    at most `max_lag_days` apart. Ties go to the lower `row_no`. `lag_days` is positive when the recipient
    reports the later date.
    """
    join_keys = ["cycle_year", "donor_id", "recip_id", "amount"]
    filings = materialize(
        _read_dated_transfers(spark, data_dir).select(
            "row_no", *join_keys, "day", "filer_is_donor"
        )
    )
    filed_by_donor = F.col("filer_is_donor")
    matched = join_nearest_days(
        filings.filter(~filed_by_donor),
        filings.filter(filed_by_donor),
        join_keys,
        ["row_no"],
    )

    def get_match_within_lag(side: str) -> Column:
        sort_key = F.struct(
            _days_from(side).alias("distance"), f"{side}.row_no", f"{side}.day"
        )
        return F.when(_days_from(side) <= max_lag_days, sort_key)

    return (
        matched.withColumn(
            "nearest",
            F.least(get_match_within_lag("before"), get_match_within_lag("after")),
        )
        .filter(F.col("nearest").isNotNull())
        .select(
            "row_no",
            F.col("nearest.row_no").alias("donor_row_no"),
            *join_keys,
            F.datediff("day", "nearest.day").alias("lag_days"),
        )
    )


def pac_gift_transfer_overlap(
    spark: SparkSession, data_dir: str, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Compute the count and amount of each candidate's transfers that also appear as PAC gifts.

    These amounts may be double-counted. A transfer overlaps if its donor has a PAC gift of the same amount to the
    same candidate within `max_lag_days`. Each transfer is counted once, even if several gifts match.
    """
    join_keys = ["cycle_year", "donor_id", "candidate_id", "amount"]
    credited = credit_candidates(
        _read_dated_transfers(spark, data_dir),
        read_table(spark, data_dir, "committees"),
    )
    transfers = materialize(
        credited.filter(F.col("candidate_id").isNotNull()).select(*join_keys, "day")
    )
    gifts = (
        read_table(spark, data_dir, "pac_gifts")
        .filter(has_type())
        .withColumnsRenamed({"pac_id": "donor_id", "cid": "candidate_id"})
        .withColumn("day", filed_day())
    )
    has_overlap = F.least(_days_from("before"), _days_from("after")) <= max_lag_days
    return (
        join_nearest_days(transfers, gifts, join_keys)
        .groupBy("cycle_year", "candidate_id")
        .agg(
            F.count("*").alias("transfer_count"),
            total().alias("transfer_amount"),
            F.count_if(has_overlap).alias("overlap_count"),
            total(where=has_overlap).alias("overlap_amount"),
        )
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the donor's most recent prior gift to that recipient, keeping unmatched refunds.

    Same-day gifts are eligible, and date ties go to the highest `row_no`. Several refunds may match the same gift.
    """
    join_keys = ["cycle_year", "contrib_id", "recip_id"]
    df = read_table(spark, data_dir, "individual_gifts").withColumn("day", filed_day())
    is_refund = has_type(REFUND_TYPES)
    refunds = materialize(
        df.filter(is_refund & (F.col("amount") < 0)).select(
            "row_no", *join_keys, "day", "amount"
        )
    )
    gifts = df.filter(
        has_type() & ~is_refund & (F.col("amount") > 0) & is_not_blank("contrib_id")
    )
    return join_nearest_days(
        refunds, gifts, join_keys, ["row_no", "amount"], tie_break=F.max
    ).select(
        "row_no",
        "cycle_year",
        "amount",
        F.col("before.row_no").alias("gift_row_no"),
        F.col("before.amount").alias("gift_amount"),
        _days_from("before").alias("days_after"),
    )
