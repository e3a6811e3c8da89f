"""File source reader and base class for streaming jobs with exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundtrail.schemas import TABLE_SCHEMAS
from fundtrail.session import default_settings
from fundtrail.sources.stored import StoredTable
from fundtrail.workspace import temporary_tables

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of `table`, oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches of `source_table` rows into stored tables under `folder`.

    On restart, Spark replays the unfinished batch with the same batch number. Each table commits its last
    processed batch number atomically with the data, so no batch is lost or counted twice. The streaming
    checkpoint is also stored in `folder`, because batch numbers are only valid for that checkpoint.
    """

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, partition_by: str = "cycle_year") -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch of prepared rows to the tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as ``"1 minute"``, or with `availableNow` if omitted."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            with temporary_tables():
                self.apply(batch_df, batch_no)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )

        # Spark's default state store keeps all state in executor memory. The query captures this setting at startup.
        with default_settings(
            self.spark, {_STATE_STORE_CONF_KEY: _ROCKSDB_STATE_STORE_PROVIDER}
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
