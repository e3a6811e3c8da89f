"""Maintain running totals per donor and recipient from a stream of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.functions.values import has_type
from fundtrail.plans.transfers import resolve_direction, is_resolved
from fundtrail.streaming.job import StreamJob
from fundtrail.workspace import materialize

_DONOR_RECIPIENT_KEYS = ["cycle_year", "donor_id", "recip_id"]


class TransferFlowsStream(StreamJob):
    """Aggregates transfers into `totals`, and quarantines the full row in `unknown` if its direction is unresolved."""

    source_table = "transfers"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        candidates: DataFrame,
        committees: DataFrame,
    ):
        super().__init__(spark, folder)
        self.candidates = candidates
        self.committees = committees
        self.totals = self.table("totals")
        self.unknown = self.table("unknown", partition_by="batch_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_type())

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        transfers_df = materialize(
            resolve_direction(batch_df, self.candidates, self.committees)
        )
        unresolved_df = transfers_df.filter(~is_resolved()).drop(
            "filer_is_donor", "donor_id"
        )
        self.unknown.replace(unresolved_df.withColumn("batch_no", F.lit(batch_no)))
        payments = transfers_df.filter(is_resolved()).selectExpr(
            *_DONOR_RECIPIENT_KEYS,
            "1 AS transfer_count",
            "int(filer_is_donor) AS filed_by_donor",
            "amount",
        )
        self.totals.merge(
            payments, _DONOR_RECIPIENT_KEYS, _aggregate_transfers, batch_no
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _aggregate_transfers(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*_DONOR_RECIPIENT_KEYS).agg(
        F.sum("transfer_count").alias("transfer_count"),
        F.sum("filed_by_donor").alias("filed_by_donor"),
        total().alias("amount"),
    )
