"""Aggregate individual receipts by recipient and day from a stream with late and duplicate rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.functions.money import total
from fundtrail.functions.values import filed_day, has_type
from fundtrail.streaming.job import StreamJob
from fundtrail.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


class DailyReceiptsStream(StreamJob):
    """Deduplicates gifts and aggregates them by recipient and gift date.

    No watermark is used: filings arrive months late, and one mistyped year would advance the watermark past
    all valid data. Instead, the state store keeps a hash of every gift, which also avoids skew by
    recipient. A late row rewrites only the bucket containing its recipient and date.
    """

    source_table = "individual_gifts"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.table("days", partition_by="gift_year")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate gifts across batches. Unlike `dropDuplicates`, this combines duplicates before the shuffle."""
        digest = F.unhex(
            F.sha2(F.to_json(F.struct(*stream_df.drop("row_no").columns)), 256)
        )
        return (
            stream_df.filter(has_type() & F.col("recip_id").isNotNull())
            .withColumns(
                {
                    "digest": digest,
                    "gift_day": filed_day(),
                    "batch_time": F.current_timestamp(),
                }
            )
            .groupBy("digest", "recip_id", "gift_day", "amount")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        # A replayed batch must still be fully consumed, or Spark will not commit the digests to the state store.
        daily_totals = materialize_with_metrics(
            _aggregate_daily_receipts(
                batch_df.withColumns(
                    {"gift_year": F.year("gift_day"), "gifts": F.lit(1)}
                )
            ),
            undated=F.zeroifnull(F.sum(F.when(F.isnull("gift_day"), F.col("gifts")))),
        )
        self.days.merge(
            daily_totals.rows,
            ["recip_id", "gift_day"],
            _aggregate_daily_receipts,
            batch_no,
        )
        log.info(
            "batch %d: left out %d gifts that have no day",
            batch_no,
            daily_totals.figures["undated"],
        )

    def result(self) -> DataFrame:
        return self.days.read().filter(F.col("gift_year").isNotNull()).drop("gift_year")

    def undated_gifts(self) -> int:
        """Return the number of gifts excluded so far because their date is null."""
        return self.days.read([None]).agg(F.zeroifnull(F.sum("gifts"))).first()[0]


def _aggregate_daily_receipts(days: DataFrame) -> DataFrame:
    return days.groupBy("gift_year", "recip_id", "gift_day").agg(
        F.sum("gifts").alias("gifts"), total().alias("amount")
    )
