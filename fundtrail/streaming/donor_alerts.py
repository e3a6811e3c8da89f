"""Emit an alert the first time a donor's running total to a candidate exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import zero_if_null, total
from fundtrail.functions.values import has_type, is_not_blank
from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import lookup_join
from fundtrail.operators.ordering import first_row_per_group, with_running_totals
from fundtrail.plans.registers import credit_candidates
from fundtrail.streaming.job import StreamJob
from fundtrail.workspace import materialize

ALERT_THRESHOLD = 5400

_ACCOUNT_KEYS = ["cycle_year", "contrib_id", "candidate_id"]


class LargeDonorAlertsStream(StreamJob):
    """Maintains `accounts` per cycle, donor and candidate, and appends each batch's threshold crossings to `alerts`.

    Batches must arrive in `row_no` order. Accounts are stored in a table rather than per-group state to avoid
    skew: a stateful function would process all gifts from a high-volume donor in a single task.
    """

    source_table = "individual_gifts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        committees: DataFrame,
        threshold: int = ALERT_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.committees = committees
        self.threshold = threshold
        self.accounts = self.table("accounts")
        self.alerts = self.table("alerts", partition_by="batch_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        gifts_df = stream_df.filter(has_type() & is_not_blank("contrib_id"))
        return gifts_df.select(
            "row_no", "cycle_year", "contrib_id", "recip_id", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        credited_df = credit_candidates(batch_df, self.committees).filter(
            F.col("candidate_id").isNotNull()
        )
        gifts_df = materialize(credited_df.drop("recip_id"))

        # Commit alerts first, because they are computed from the account state before this batch.
        if not self.alerts.has_reached(batch_no):
            alerts_df = self._first_crossings(gifts_df)
            self.alerts.replace(
                alerts_df.withColumn("batch_no", F.lit(batch_no)), progress=batch_no
            )
        alerted_df = self.alerts.read([batch_no]).select(
            *_ACCOUNT_KEYS, F.lit(True).alias("alerted")
        )
        self.accounts.merge(
            union_by_name([_to_account_entries(gifts_df), alerted_df]),
            _ACCOUNT_KEYS,
            _aggregate_accounts,
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_no")

    def _first_crossings(self, gifts_df: DataFrame) -> DataFrame:
        """Return the first threshold crossing for each account that has no previous alert.

        Gifts are sorted only for accounts whose positive amounts could take them over the threshold.
        """
        empty_accounts_df = _aggregate_accounts(_to_account_entries(gifts_df)).limit(0)
        prior_accounts_df = (
            self.accounts.read_buckets_of(gifts_df, _ACCOUNT_KEYS)
            if self.accounts.exists()
            else empty_accounts_df
        )
        eligible_accounts_df = (
            gifts_df.groupBy(*_ACCOUNT_KEYS)
            .agg(total(where=F.col("amount") > 0).alias("rise"))
            .join(prior_accounts_df, _ACCOUNT_KEYS, "left")
            .filter(
                F.isnull("alerted")
                & (zero_if_null("amount") + F.col("rise") > self.threshold)
            )
            .select(
                *_ACCOUNT_KEYS,
                zero_if_null("amount").alias("amount_before"),
                F.zeroifnull("gifts").alias("gifts_before"),
            )
        )
        eligible_gifts_df = materialize(
            lookup_join(gifts_df, eligible_accounts_df, _ACCOUNT_KEYS, "inner")
        )
        running_totals_df = with_running_totals(
            eligible_gifts_df,
            _ACCOUNT_KEYS,
            ["row_no"],
            added=F.col("amount"),
            counted=F.lit(1),
        ).select(
            *_ACCOUNT_KEYS,
            "row_no",
            zero_if_null(F.col("amount_before") + F.col("added")).alias(
                "running_amount"
            ),
            (F.col("gifts_before") + F.col("counted")).alias("gifts_so_far"),
            "counted",
        )
        return first_row_per_group(
            running_totals_df.filter(F.col("running_amount") > self.threshold),
            _ACCOUNT_KEYS,
            "counted",
        )


def _to_account_entries(gifts_df: DataFrame) -> DataFrame:
    return gifts_df.select(
        *_ACCOUNT_KEYS,
        F.lit(1).alias("gifts"),
        "amount",
        F.lit(None).cast("boolean").alias("alerted"),
    )


def _aggregate_accounts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_ACCOUNT_KEYS).agg(
        F.sum("gifts").alias("gifts"),
        total().alias("amount"),
        F.bool_or("alerted").alias("alerted"),
    )
