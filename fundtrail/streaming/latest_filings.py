"""Maintain the latest version of each lobbying report as filings and amendments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.plans.filings import get_malformed_filings, parse_filings
from fundtrail.plans.lobbying import (
    REPORT_KEYS,
    latest_versions,
    extract_report_versions,
)
from fundtrail.sources.filings import filter_filings
from fundtrail.streaming.job import StreamJob
from fundtrail.workspace import materialize


class LatestFilingsStream(StreamJob):
    """Upserts filings into `reports` regardless of arrival order, and records unparseable ones in `malformed`."""

    source_table = "lobbying_filings"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = self.table("reports", partition_by="report_year")
        self.malformed = self.table("malformed", partition_by="batch_no")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_filings(stream_df)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        parsed_df = materialize(parse_filings(batch_df.hint("rebalance")))
        self.malformed.replace(
            get_malformed_filings(parsed_df).withColumn("batch_no", F.lit(batch_no))
        )
        versions_df = extract_report_versions(parsed_df).select(
            *REPORT_KEYS, "file_path", "received_at", "income", "versions"
        )
        self.reports.merge(versions_df, REPORT_KEYS, latest_versions, batch_no)

    def result(self) -> DataFrame:
        return self.reports.read().drop("received_at")
