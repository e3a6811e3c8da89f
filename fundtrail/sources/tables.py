"""Read and write the Parquet tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.codes import validate_cycle
from fundtrail.schemas import RECIPIENT_COLUMNS, TABLE_SCHEMAS
from fundtrail.sources import folders

_ROW_GROUP_BYTES = 128 * 2**20


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: a file, or a folder that may be partitioned by cycle."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _get_table_path(data_dir, name)
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return folders.exists(spark, _get_table_path(data_dir, name))


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Create the table `name`, partitioned by `cycle_year` if it has that column. Fails if the table exists."""
    columns = TABLE_SCHEMAS[name].names
    partition_cols = ["cycle_year"] if "cycle_year" in columns else []
    df.select(*columns).write.parquet(
        _get_table_path(data_dir, name), partitionBy=partition_cols
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw bytes, rebalancing it if it is too small to provide one row group per core."""
    df = read_table(spark, data_dir, name)
    estimated_row_groups = (
        folders.size_in_bytes(spark, _get_table_path(data_dir, name)) / _ROW_GROUP_BYTES
    )
    return (
        df.hint("rebalance")
        if estimated_row_groups < spark.sparkContext.defaultParallelism
        else df
    )


@dataclass(frozen=True)
class Disclosures:
    """The six input tables for campaign finance tabulation, covering any number of cycles."""

    candidates: DataFrame
    committees: DataFrame
    pac_gifts: DataFrame
    transfers: DataFrame
    individual_gifts: DataFrame
    industry_codes: DataFrame

    def money_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RECIPIENT_COLUMNS}

    def cycle_tables(self) -> dict[str, DataFrame]:
        return {
            "candidates": self.candidates,
            "committees": self.committees,
            **self.money_tables(),
        }

    def of_cycle(self, year: int) -> Disclosures:
        """Filter the tables to one cycle. The predicate is pushed down to each scan."""
        in_cycle = F.col("cycle_year") == year
        return replace(
            self,
            **{name: df.filter(in_cycle) for name, df in self.cycle_tables().items()},
        )


def read_disclosures(
    spark: SparkSession, data_dir: str, year: int | str | None = None
) -> Disclosures:
    """Read the disclosure tables in `data_dir`, optionally filtered to `year`. Fails if `year` is not a valid cycle."""
    year = None if year is None else validate_cycle(year)
    disclosures = Disclosures(
        *(read_table(spark, data_dir, field.name) for field in fields(Disclosures))
    )
    return disclosures if year is None else disclosures.of_cycle(year)
