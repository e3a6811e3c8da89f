"""List and read many small files on the executors using Arrow file systems.

Spark's built-in readers list every file on the driver, skip names that start with ``_`` or ``.``, and return no
rows for empty files. This makes them unsuitable for folders in which each file is a record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrail.session import get_parallelism
from fundtrail.sources import folders
from fundtrail.workspace import materialize_with_metrics

_FILES_PER_TASK = 5_000
_ROWS_PER_BATCH = 256


def list_entries(subfolders: DataFrame, root: str) -> DataFrame:
    """Return `path`, `is_folder` and `changed_at` (UTC) for the direct children of each folder in the `path` column.

    Paths are relative to `root`, and an empty path refers to `root` itself. Each folder is listed by one task.
    """
    uri = folders.to_uri(subfolders.sparkSession, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = file_system.get_file_info(FileSelector(f"{base_path}/{folder}"))
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [
                            f"{folder}/{entry.base_name}".lstrip("/")
                            for entry in entries
                        ],
                        pa.string(),
                    ),
                    "is_folder": pa.array(
                        [entry.type == FileType.Directory for entry in entries],
                        pa.bool_(),
                    ),
                    "changed_at": pa.array(
                        [(entry.mtime_ns or 0) // 1000 for entry in entries],
                        pa.timestamp("us"),
                    ),
                }
            )

    return subfolders.mapInArrow(
        list_partition, "path string, is_folder boolean, changed_at timestamp_ntz"
    )


def with_contents(files: DataFrame, root: str) -> DataFrame:
    """Add `raw_bytes` for each `path` under `root`. Materializes `files` first so task retries see the same list."""
    spark = files.sparkSession
    uri = folders.to_uri(spark, root)
    listing = materialize_with_metrics(files, files=F.count("*"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                return file.read()

        for batch in batches:
            for chunk in (
                batch.slice(start, _ROWS_PER_BATCH)
                for start in range(0, len(batch), _ROWS_PER_BATCH)
            ):
                yield chunk.append_column(
                    "raw_bytes",
                    pa.array(map(read_file, chunk["path"].to_pylist()), pa.binary()),
                )

    num_partitions = max(
        get_parallelism(spark), listing.figures["files"] // _FILES_PER_TASK
    )
    repartitioned_df = listing.rows.repartition(num_partitions, "path")
    return repartitioned_df.mapInArrow(
        read_partition, f"{repartitioned_df.schema.toDDL()}, raw_bytes binary"
    )
