"""Readers for lobbying filings, stored as one XML file per filing and one folder per reporting period.

All readers return the archive schema. `file_path` is the period folder plus the file name, and `received_at`
is the file's modification time. Empty files and files whose names start with ``_`` or ``.`` are included.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.operators.frames import create_local_df, union_by_name
from fundtrail.session import get_parallelism
from fundtrail.sources import folders
from fundtrail.sources.files import list_entries, with_contents
from fundtrail.sources.tables import has_table, read_for_parsing
from fundtrail.workspace import MaterializedTable, materialize_with_metrics

# Matches files directly under a period folder whose names contain ".xml", which includes backup copies.
_FILING_PATH_PATTERN = r"\A[^/]*/[^/]*\.xml[^/]*\z"


def is_filing(path_col: str = "file_path") -> Column:
    return F.col(path_col).rlike(_FILING_PATH_PATTERN)


def filter_filings(files_df: DataFrame) -> DataFrame:
    """Filter to rows whose relative `file_path` matches the filing path pattern."""
    return files_df.filter(is_filing())


def read_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Read filings from the archive table in `folder`, falling back to XML files in `folder` or its subfolders.

    If both levels contain XML files, the level with more files is used. Call `read_filing_folders` or
    `read_period_files` to skip layout detection.
    """
    if has_table(spark, folder, "lobbying_filings"):
        return filter_filings(read_for_parsing(spark, folder, "lobbying_filings"))
    root_listing = _list_folder_with_metrics(spark, folder)
    nested_filings_df = _list_period_filings(
        root_listing.rows.filter("is_folder"), folder
    )
    if (
        root_listing.figures["filings"]
        and root_listing.figures["filings"] >= nested_filings_df.count()
    ):
        return filter_filings(_read_period(root_listing.rows, folder))
    return _to_archive_schema(with_contents(nested_filings_df, folder))


def read_filing_folders(
    spark: SparkSession, root: str, periods: Sequence[str] = ()
) -> DataFrame:
    """Read filings from the given period folders under `root`, or from all of them if `periods` is empty."""
    periods_df = create_local_df(
        spark, {(period.strip("/"),) for period in periods}, "path string"
    )
    subfolders_df = (
        periods_df
        if periods
        else _list_folder_with_metrics(spark, root).rows.filter("is_folder")
    )
    return _to_archive_schema(
        with_contents(_list_period_filings(subfolders_df, root), root)
    )


def read_period_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files directly under a period `folder`. Non-filings are not opened and get empty contents."""
    return _read_period(_list_folder_with_metrics(spark, folder).rows, folder)


def _is_xml() -> Column:
    return ~F.col("is_folder") & F.col("path").contains(".xml")


def _list_folder_with_metrics(spark: SparkSession, folder: str) -> MaterializedTable:
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    return materialize_with_metrics(
        list_entries(create_local_df(spark, [[""]], "path string"), folder),
        filings=F.count_if(_is_xml()),
    )


def _list_period_filings(periods_df: DataFrame, root: str) -> DataFrame:
    entries_df = list_entries(
        periods_df.repartition(get_parallelism(periods_df.sparkSession), "path"), root
    )
    return entries_df.filter(~F.col("is_folder") & is_filing("path"))


def _read_period(entries_df: DataFrame, folder: str) -> DataFrame:
    period = unquote(
        folders.to_uri(entries_df.sparkSession, folder).rstrip("/").rpartition("/")[2]
    )
    non_xml_df = entries_df.filter(~F.col("is_folder") & ~_is_xml()).withColumn(
        "raw_bytes", F.lit(b"")
    )
    return _to_archive_schema(
        union_by_name(
            [with_contents(entries_df.filter(_is_xml()), folder), non_xml_df]
        ),
        f"{period}/",
    )


def _to_archive_schema(files_df: DataFrame, prefix: str = "") -> DataFrame:
    file_path = F.concat(F.lit(prefix), "path")
    return files_df.select(
        file_path.alias("file_path"),
        F.col("changed_at").alias("received_at"),
        "raw_bytes",
    )
