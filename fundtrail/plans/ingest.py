"""Load and audit a delivery of raw bulk files.

The jobs accept either the directory containing the files or a data directory in which they are archived. Jobs
that take a `year` then read only that cycle's files, and reject a year that is not a valid cycle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrail.codes import SUPPORT_TYPES
from fundtrail.functions.values import (
    TypeList,
    has_type,
    normalize_industry_code,
    is_not_blank,
)
from fundtrail.operators.frames import create_local_df, union_by_name
from fundtrail.operators.ordering import (
    first_row_per_group,
    number_marked_rows,
    number_rows,
)
from fundtrail.plans.transfers import drop_unresolved, resolve_direction
from fundtrail.schemas import RAW_FILE_SCHEMAS, TABLE_SCHEMAS
from fundtrail.session import run_concurrently
from fundtrail.sources.delivery import ORG527_FILES, Delivery, open_delivery
from fundtrail.sources.stored import StoredTable
from fundtrail.sources.tables import write_table
from fundtrail.workspace import new_output_folder, temporary_tables


def load_registry(delivery: Delivery, table: str, key: Sequence[str] = ()) -> DataFrame:
    """Load the candidate or committee files, keeping each file's first row per `key` (by default, its distinct rows)."""
    columns = ["file_name", *RAW_FILE_SCHEMAS[table].names]
    if not key:
        return delivery.load(table, *columns).distinct()
    return first_row_per_group(
        delivery.load(table, "line_id", *columns), ["file_name", *key], "line_id"
    )


def load_as_table(delivery: Delivery, table: str, *columns: str) -> DataFrame:
    """Load `columns` to match the Parquet table, taking `cycle_year` from the file name and `row_no` from `line_id`."""
    df = delivery.load(
        table, "file_cycle", *(name for name in columns if name != "cycle_year")
    )
    return df.withColumnsRenamed({"file_cycle": "cycle_year", "line_id": "row_no"})


def load_pac_gifts(delivery: Delivery, types: TypeList = SUPPORT_TYPES) -> DataFrame:
    gifts = delivery.load(
        "pac_gifts", "file_name", *RAW_FILE_SCHEMAS["pac_gifts"].names, types=types
    )
    return gifts.withColumn("real_code", normalize_industry_code("real_code"))


def load_transfers(
    delivery: Delivery, types: TypeList = SUPPORT_TYPES, quiet: bool = False
) -> DataFrame:
    """Load transfers and resolve their direction for each cycle that also has candidate and committee files."""
    complete_delivery = delivery.of_cycles(
        delivery.cycles_with("candidates", "committees", "transfers")
    )
    candidates, committees, transfers = run_concurrently(
        delivery.spark,
        lambda: load_as_table(
            complete_delivery, "candidates", "line_id", "cid", "fec_cand_id"
        ),
        lambda: load_as_table(
            complete_delivery, "committees", "line_id", "cmte_id", "recip_id"
        ),
        lambda: complete_delivery.load(
            "transfers",
            "file_name",
            "file_cycle",
            *RAW_FILE_SCHEMAS["transfers"].names,
            types=types,
        ),
    )
    directed_transfers = resolve_direction(
        transfers, candidates, committees, cycle="file_cycle"
    )
    return drop_unresolved(directed_transfers.drop("file_cycle"), quiet)


def in_row_range(skip: int, keep: int | None) -> Column:
    """Build a predicate on the 1-based `row_position` with offset `skip` and limit `keep` (None for no limit)."""
    if min(skip, keep or 0) < 0:
        raise ValueError("a row range can't skip or keep a negative number of rows")
    position = F.col("row_position")
    return position > skip if keep is None else position.between(skip + 1, skip + keep)


def store_individual_gifts(
    delivery: Delivery,
    output_dir: str,
    types: TypeList = None,
    skip: int = 0,
    keep: int | None = None,
) -> StoredTable:
    """Parse the individual gift files directly into a table partitioned by `file_cycle`.

    `skip` and `keep` select a range of each file's valid lines before the `types` filter; only this requires a shuffle.
    A reload overwrites the partitions of the delivered cycles and leaves the others unchanged.
    """
    target_table = StoredTable(delivery.spark, output_dir, partition_by="file_cycle")
    columns = ["file_name", "file_cycle", *RAW_FILE_SCHEMAS["individual_gifts"].names]
    in_range = in_row_range(skip, keep)

    def write_gifts(gifts: DataFrame) -> None:
        normalized_gifts = gifts.select(*columns).withColumn(
            "real_code", normalize_industry_code("real_code")
        )
        target_table.replace(normalized_gifts, delivery.cycles_with("individual_gifts"))

    if skip or keep is not None:
        with temporary_tables():
            gifts = delivery.load("individual_gifts", "line_id", *columns)
            write_gifts(
                number_rows(gifts, ["file_name"], ["line_id"], "row_position").filter(
                    in_range & has_type(types)
                )
            )
    else:
        with delivery.good_lines("individual_gifts", *columns, types=types) as gifts:
            write_gifts(gifts)
    return target_table


def import_delivery(delivery: Delivery, data_dir: str) -> None:
    """Convert a delivery to the eight Parquet tables, with `row_no` numbering valid lines in file order."""

    def import_table(table: str) -> None:
        df = load_as_table(delivery, table, "line_id", *RAW_FILE_SCHEMAS[table].names)
        if "row_no" in TABLE_SCHEMAS[table].names:
            df = number_rows(
                df.withColumnRenamed("row_no", "line_id"),
                [],
                ["cycle_year", "line_id"],
                "row_no",
            )
        write_table(df, data_dir, table)

    with temporary_tables():
        run_concurrently(
            delivery.spark,
            *(partial(import_table, table) for table in RAW_FILE_SCHEMAS),
        )


def audit_files(delivery: Delivery) -> DataFrame:
    """Count lines and bytes per file, plus valid and malformed lines for files with a known schema."""
    listed_files = create_local_df(
        delivery.spark, [[name] for name in delivery.listed_files()], "file_name string"
    )
    counts = (
        union_by_name([delivery.inspect(), listed_files])
        .groupBy("file_name")
        .agg(
            F.count("raw_bytes").alias("line_count"),
            F.zeroifnull(F.sum("line_bytes")).alias("byte_count"),
            F.count_if(~is_not_blank("line_text")).alias("blank_lines"),
            F.count("defect").alias("bad_lines"),
        )
    )
    has_schema = F.col("table_name").isNotNull()
    return delivery.identify(counts).select(
        "file_name",
        "table_name",
        F.col("file_cycle").alias("cycle_year"),
        "line_count",
        "byte_count",
        "blank_lines",
        F.when(has_schema, F.col("bad_lines")).alias("bad_lines"),
        F.when(has_schema, F.expr("line_count - blank_lines - bad_lines")).alias(
            "good_lines"
        ),
    )


def quarantine(delivery: Delivery, output_dir: str) -> StoredTable:
    """Write each file's malformed lines with their line numbers, overwriting that file's partition.

    Only malformed lines are shuffled; the rest are reduced to one bit each for line numbering.
    """
    error_details = F.when(
        F.isnotnull("defect"),
        F.struct("field_count", F.col("defect").alias("reason"), "line_text"),
    )
    file_names = delivery.present(delivery.files_of(*RAW_FILE_SCHEMAS))
    lines = delivery.inspect(file_names).select(
        "file_name", "line_id.*", error_details.alias("finding")
    )
    numbered_lines = number_marked_rows(
        lines, ["file_name"], ["split", "serial"], "finding", "line_no"
    )
    bad_lines = numbered_lines.select("file_name", "line_no", "finding.*")
    quarantine_table = StoredTable(delivery.spark, output_dir, partition_by="file_name")
    quarantine_table.replace(bad_lines, file_names)
    return quarantine_table


def load_candidate_files(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    subset: Sequence[str] = (),
) -> DataFrame:
    """Read the raw candidate files into typed rows, deduplicating on the parsed values.

    If `subset` is given, deduplicate each file on those columns and keep the first occurrence.
    """
    return load_registry(open_delivery(spark, data_dir, year), "candidates", subset)


def load_committee_files(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    subset: Sequence[str] = ("cmte_id",),
) -> DataFrame:
    """Read the raw committee files into a lookup table, keeping the first row per committee in each file.

    `subset` lists the columns to deduplicate on; if it is empty, all columns are used.
    """
    return load_registry(open_delivery(spark, data_dir, year), "committees", subset)


def load_pac_gift_files(
    spark: SparkSession,
    data_dir: str,
    types: TypeList = SUPPORT_TYPES,
    year: int | None = None,
) -> DataFrame:
    """Read the raw PAC gift files, filtering by `types` and normalizing industry codes."""
    return load_pac_gifts(open_delivery(spark, data_dir, year), types)


def load_transfer_files(
    spark: SparkSession,
    data_dir: str,
    types: TypeList = SUPPORT_TYPES,
    year: int | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Read the raw transfer files and resolve donors against the same cycle's candidate and committee files.

    Files are matched by file name, regardless of the cycle in their rows. Transfers of unknown direction are
    dropped, and reported unless `quiet` is set.
    """
    return load_transfers(open_delivery(spark, data_dir, year), types, quiet)


def load_individual_gift_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    types: TypeList = None,
    year: int | None = None,
    skip: int = 0,
    keep: int | None = None,
) -> DataFrame:
    """Load the raw individual gift files into a stored table and read the result back.

    See `store_individual_gifts` for `types`, `skip` and `keep`.
    """
    delivery = open_delivery(spark, data_dir, year)
    table_dir = output_dir or new_output_folder(spark, "individual-gifts")
    return (
        store_individual_gifts(delivery, table_dir, types, skip, keep)
        .read(delivery.cycles)
        .drop("file_cycle")
    )


def load_527_files(
    spark: SparkSession,
    data_dir: str,
    schemas: Mapping[str, StructType] = RAW_FILE_SCHEMAS,
) -> DataFrame:
    """Read the three raw 527 files with the given `schemas` and union them by name, keeping all columns."""
    delivery = open_delivery(spark, data_dir)

    def load_table(table: str) -> DataFrame:
        return delivery.load(
            table, "file_name", *schemas[table].names, layout=schemas[table]
        )

    return union_by_name(
        run_concurrently(spark, *(partial(load_table, table) for table in ORG527_FILES))
    )


def bulk_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality counts for each file in a delivery.

    Lines are blank, good or bad. A file with no known schema has a null `table_name` and null good and bad counts.
    `byte_count` includes line terminators, and counts a line feed for an unterminated last line.
    """
    return audit_files(open_delivery(spark, data_dir))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that fail schema validation, recording their location and the failure reason.

    `line_no` is the 1-based physical line number, as shown in an editor, so that the file can be repaired.
    """
    return quarantine(
        open_delivery(spark, data_dir),
        output_dir or new_output_folder(spark, "quarantine"),
    ).read()
