"""Parallel reads and writes for single-file CSVs of any size."""

from __future__ import annotations

import csv
import io
import os
import shutil
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundtrail.operators.ordering import with_running_totals
from fundtrail.sources import folders
from fundtrail.sources.stored import CSV_OPTIONS, SUPERSEDED

_PART_OPTIONS = {**CSV_OPTIONS, "header": False}


def stage_csv_file(df: DataFrame, folder: str, name: str) -> Callable[[], None]:
    """Stage `df` as a single sorted CSV file and return a callback that publishes it to `name` under `folder`.

    Each task sorts and writes one range partition, and the part files are then concatenated. `df` is scanned twice,
    first to determine the range boundaries. Publishing moves any existing file to `SUPERSEDED`.
    """
    spark = df.sparkSession
    run_name = folders.RunScopedName()
    staging_dir = folders.RunScopedFolder(spark, f"{folder}/_draft-", run_name)
    df.orderBy(df.columns).write.options(**_PART_OPTIONS).csv(
        staging_dir.path, lineSep="\n"
    )
    parts = [
        file
        for file in folders.list_names(spark, staging_dir.path)
        if file.startswith("part-")
    ]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    folders.write_text_atomically(
        spark, f"{staging_dir.path}/header", header.getvalue()
    )
    _concatenate_part_files(spark, staging_dir, ["header", *parts], "whole")

    def publish() -> None:
        if folders.exists(spark, f"{folder}/{name}"):
            folders.rename(
                spark,
                f"{folder}/{name}",
                f"{folder}/{SUPERSEDED}/{run_name.text}/{name}",
            )
        folders.rename(spark, f"{staging_dir.path}/whole", f"{folder}/{name}")
        staging_dir.remove()

    return publish


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV in the format this module writes: missing fields are null and quoted empty fields are empty strings.

    Spark's ``multiLine`` mode makes files unsplittable, so they are read line by line instead. If an initial scan
    finds a line break inside quotes, the multiline records are reassembled. Set `multiline` to False to skip that
    scan when no value contains a line break.
    """
    patterns = [folders.escape_glob(path) for path in paths]
    options = {**_PART_OPTIONS, "nullValue": folders.RunScopedName().text}
    lines = spark.read.text(patterns, lineSep="\n")
    if not multiline or lines.filter(_has_unbalanced_quotes()).isEmpty():
        return spark.read.options(**options).csv(
            patterns, schema, header=True, lineSep="\n"
        )
    return _assemble_records(lines).select(
        F.inline(F.array(F.from_csv("value", schema, options)))
    )


def _concatenate_part_files(
    spark: SparkSession,
    staging_dir: folders.RunScopedFolder,
    parts: Sequence[str],
    name: str,
) -> None:
    """Concatenate `parts` into the file `name`. On a mounted file system, each task copies one part to its offset."""
    sizes = {
        part: size
        for part in parts
        if (size := folders.size_in_bytes(spark, f"{staging_dir.path}/{part}"))
    }
    mounted_path = folders.get_mounted_path(spark, staging_dir.path)
    if mounted_path is None:
        folders.concatenate(
            spark,
            [f"{staging_dir.path}/{part}" for part in sizes],
            f"{staging_dir.path}/{name}",
        )
        return

    def copy_part(part_and_offset: tuple[str, int]) -> None:
        part, offset = part_and_offset
        with (
            open(f"{mounted_path}/{part}", "rb") as source,
            os.fdopen(
                os.open(f"{mounted_path}/{name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as target,
        ):
            target.seek(offset)
            shutil.copyfileobj(source, target)

    part_offsets = list(zip(sizes, accumulate(sizes.values(), initial=0)))
    spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(copy_part)


def _has_unbalanced_quotes() -> Column:
    """Return whether a line has an odd number of quotes, meaning it starts or ends a multiline record."""
    line, quote = F.col("value"), F.lit('"')
    return line.contains(quote) & (F.regexp_count(line, quote) % 2 == 1)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble `lines` into complete CSV records in the `value` column, skipping each file's header."""
    indexed_df = lines.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
    )
    numbered_df = with_running_totals(
        indexed_df,
        ["file_path"],
        ["file_block_start", "serial"],
        number=F.lit(1),
        ends=_has_unbalanced_quotes().cast("int"),
    ).filter("number > 1")
    is_fragment = _has_unbalanced_quotes() | (F.col("ends") % 2 == 1)
    fragments = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    by_record = numbered_df.filter(is_fragment).groupBy(
        "file_path", F.expr("(ends + 1) div 2")
    )
    multiline_df = by_record.agg(F.array_join(fragments, "\n").alias("value"))
    return (
        numbered_df.filter(~is_fragment)
        .select("value")
        .union(multiline_df.select("value"))
    )
