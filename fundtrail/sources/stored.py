"""Result tables with partition-level overwrite and merge, and CSV exports."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrail.operators.frames import union_by_name
from fundtrail.operators.joins import BROADCAST_LIMIT, lookup_join
from fundtrail.sources import folders
from fundtrail.workspace import (
    MaterializedTable,
    materialize_with_metrics,
    temporary_tables,
)

log = logging.getLogger(__name__)

# Standard CSV with a header, preserving whitespace and double quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Data from earlier runs is archived here once replaced. Readers skip it because of the leading underscore.
SUPERSEDED = "_superseded"

_BYTES_PER_BROADCAST_KEY = 32


def export_csv(rows: DataFrame, folder: str) -> str:
    """Write `rows` as CSV to a new timestamped subfolder of `folder` and return its path."""
    path = f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    rows.write.options(**CSV_OPTIONS).csv(path)
    log.info("wrote %s", path)
    return path


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. `partitions` maps each partition value to its bucket paths, with None for empty buckets.

    `sizes` maps each bucket path to its size in bytes.
    """

    number: int = 0
    schema: dict | None = None
    progress: int | None = None
    partitions: dict[str, list[str | None]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A partitioned Parquet table with atomic writes.

    Spark's overwrite mode deletes existing files first, so an interrupted job loses data. Instead, each write
    goes to new folders, ``<partition_by>=<value>/version=<bucket>-<id>``, and takes effect once a commit file
    in ``_commits`` references them. That file also stores `progress`, a job-defined marker such as a batch
    number, so data and progress are committed together. Concurrent writers are not supported.

    After a successful write only the current folders are visible, so the table can also be read as plain Parquet.
    Replaced folders are deleted if this instance wrote them. Those from earlier runs are never deleted, but are
    moved to `SUPERSEDED`, which is safe to empty at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str = "cycle_year",
        bucket_bytes: int = 2**29,
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self.bucket_bytes = bucket_bytes
        self._seen = _Commit()
        self._written: dict[str, folders.RunScopedFolder] = {}

    def exists(self) -> bool:
        return self._last_commit().number > 0

    def progress(self) -> int | None:
        return self._last_commit().progress

    def has_reached(self, progress: int) -> bool:
        committed_progress = self.progress()
        return committed_progress is not None and committed_progress >= progress

    def has_partition(self, value: object) -> bool:
        """Return whether the partition has been committed, even if it is empty."""
        return _format_partition_value(value) in self._last_commit().partitions

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid until its files are replaced."""
        layout = self._last_commit().partitions
        partition_values = (
            layout if partitions is None else map(_format_partition_value, partitions)
        )
        return self._read(
            path for partition in partition_values for path in layout.get(partition, [])
        )

    def read_buckets_of(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read only the buckets that may contain the keys in `rows`. `keys` must be the table's merge keys."""
        layout = self._last_commit().partitions
        locations = rows.select(self._place(keys, layout)).distinct().collect()
        return self._read(
            layout[partition][bucket]
            for [(partition, bucket)] in locations
            if partition in layout
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        progress: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any other partitions listed in `partitions`."""
        self.draft(rows, partitions, progress)()

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, self._last_commit().partitions)

    def draft(
        self, rows: DataFrame, partitions: Iterable[object], progress: int | None = None
    ) -> Callable[[], None]:
        """Stage the data files for `replace` and return a lightweight callback that commits them."""
        staged = self._write(rows.withColumn("version", F.lit(0)))
        updates = {_format_partition_value(value): [None] for value in partitions} | {
            partition: [path] for partition, _, path in staged
        }
        return lambda: self._commit(rows.schema, updates, progress)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine_fn: Callable[[DataFrame], DataFrame],
        progress: int | None = None,
    ) -> None:
        """Upsert `rows` into the table, unless `progress` has already been reached. `rows` is evaluated twice.

        `combine_fn` reduces the union of existing and new rows to one row per record. Rows of the same record
        must match on `keys`, which are columns or SQL expressions and must be the same in every merge. Partitions
        are hashed by `keys` into buckets of up to about `bucket_bytes`, and only affected buckets are rewritten.
        """

        def merge_rows(
            existing_df: DataFrame | None, batch_keys: MaterializedTable, bucket: Column
        ) -> DataFrame:
            unchanged_dfs = []
            if existing_df is None:
                existing_df = rows.limit(0)
            elif (
                batch_keys.figures["keys"] * _BYTES_PER_BROADCAST_KEY <= BROADCAST_LIMIT
            ):
                join_args = F.broadcast(batch_keys.rows.select("_key")), _key_hash(
                    keys
                ) == F.col("_key")
                existing_df, unchanged_dfs = existing_df.join(
                    *join_args, "left_semi"
                ), [existing_df.join(*join_args, "left_anti")]
            combined_df = combine_fn(existing_df.unionByName(rows))
            rebalanced_df = combined_df.withColumn("version", bucket).hint(
                "rebalance", self.partition_by, "version"
            )
            passthrough_dfs = [df.withColumn("version", bucket) for df in unchanged_dfs]
            return union_by_name([rebalanced_df, *passthrough_dfs]).select(
                *rebalanced_df.columns
            )

        self._rewrite_buckets(rows, keys, merge_rows, progress)

    def replace_records(
        self, keys_df: DataFrame, rows: DataFrame, progress: int | None = None
    ) -> None:
        """Delete existing rows that match `keys_df` and insert `rows`, unless `progress` has already been reached.

        `keys_df` must contain only distinct, non-null merge keys (see `merge`) that include `partition_by` and cover
        all of `rows`. Existing and new rows are not combined, so `rows` is read once and written without a shuffle.
        """

        def replace_rows(
            existing_df: DataFrame | None, _: MaterializedTable, bucket: Column
        ) -> DataFrame:
            unchanged_dfs = (
                []
                if existing_df is None
                else [lookup_join(existing_df, keys_df, keys_df.columns, "left_anti")]
            )
            return union_by_name([rows, *unchanged_dfs]).withColumn("version", bucket)

        self._rewrite_buckets(keys_df, keys_df.columns, replace_rows, progress)

    def _rewrite_buckets(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        update_fn: Callable[[DataFrame | None, MaterializedTable, Column], DataFrame],
        progress: int | None,
    ) -> None:
        """Rewrite the buckets that the `keys` of `rows` hash to with the result of `update_fn`.

        `update_fn` receives the existing rows (or None), the incoming key hashes, and the bucket expression,
        which it must add as the `version` column.
        """
        if progress is not None and self.has_reached(progress):
            log.info("%s already holds everything up to %s", self.folder, progress)
            return
        last_commit = self._last_commit()
        layout = {
            partition: self._grown(paths)
            for partition, paths in last_commit.partitions.items()
        }
        location = self._place(keys, layout)
        with temporary_tables():
            incoming_keys_df = rows.select(
                location.alias("place"), _key_hash(keys).alias("_key")
            ).distinct()
            batch_keys = materialize_with_metrics(
                incoming_keys_df, places=F.collect_set("place"), keys=F.count("*")
            )
            updates = {
                partition: list(layout.get(partition, [None]))
                for partition in dict(batch_keys.figures["places"])
            }
            for partition, bucket in batch_keys.figures["places"]:
                updates[partition][bucket] = None

            stale_paths = {
                path
                for partition in updates
                for path in {*last_commit.partitions.get(partition, [])}
                - {*updates[partition]}
            }
            updated_df = update_fn(
                self._read(stale_paths) if stale_paths else None,
                batch_keys,
                location.bucket,
            )
            for partition, bucket, path in self._write(updated_df):
                updates[partition][bucket] = path
        self._commit(updated_df.drop("version").schema, updates, progress)

    def _grown(self, buckets: list[str | None]) -> list[str | None]:
        """Return `buckets` if the partition still fits, otherwise twice the required number of empty buckets."""
        required_buckets = math.ceil(
            sum(self._seen.sizes[path] for path in buckets if path) / self.bucket_bytes
        )
        return (
            buckets
            if required_buckets <= len(buckets)
            else [None] * (2 * required_buckets)
        )

    def _place(
        self, keys: Sequence[str], layout: dict[str, list[str | None]]
    ) -> Column:
        partition = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        bucket_counts_json = json.dumps(
            {name: len(buckets) for name, buckets in layout.items() if len(buckets) > 1}
        )
        num_buckets = F.coalesce(
            F.from_json(F.lit(bucket_counts_json), "map<string, long>")[partition],
            F.lit(1),
        )
        return F.struct(
            partition.alias("label"),
            F.pmod(_key_hash(keys), num_buckets).alias("bucket"),
        )

    def _read(self, paths: Iterable[str | None]) -> DataFrame:
        if self._seen.schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        schema = StructType.fromJson(self._seen.schema)
        patterns = [
            folders.escape_glob(f"{self.folder}/{path}") for path in paths if path
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*patterns)
            .select(*schema.names)
        )

    def _write(self, rows: DataFrame) -> list[tuple[str, int, str]]:
        """Write `rows`, using `version` as the bucket number. Return (partition, bucket, path) for each new folder."""
        write_id = folders.RunScopedName()
        new_buckets = []
        writer = rows.withColumn(
            "version", F.concat_ws("-", "version", F.lit(write_id.text))
        ).write
        writer.partitionBy(self.partition_by, "version").parquet(
            self.folder, mode="append"
        )
        for path in folders.glob_paths(
            self.spark, self.folder, f"{self.partition_by}=*/version=*-{write_id.text}"
        ):
            value, bucket = (
                segment.partition("=")[2]
                for segment in path.removesuffix(f"-{write_id.text}").split("/")
            )
            self._written[path] = folders.RunScopedFolder(
                self.spark,
                f"{self.folder}/{path.removesuffix(write_id.text)}",
                write_id,
            )
            new_buckets.append((unquote(value), int(bucket), path))
        return new_buckets

    def _commit(
        self,
        schema: StructType,
        updates: dict[str, list[str | None]],
        progress: int | None,
    ) -> None:
        last_commit = self._last_commit()
        partitions = last_commit.partitions | updates
        sizes = {
            path: last_commit.sizes.get(path)
            or folders.size_in_bytes(self.spark, f"{self.folder}/{path}")
            for buckets in partitions.values()
            for path in filter(None, buckets)
        }
        new_progress = last_commit.progress if progress is None else progress
        commit = _Commit(
            last_commit.number + 1, schema.jsonValue(), new_progress, partitions, sizes
        )
        folders.write_text_atomically(
            self.spark, self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit
        self._retire_replaced()

    def _commit_path(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:010d}.json"

    def _last_commit(self) -> _Commit:
        """Return the latest commit. Numbers are consecutive, so the log is listed only if the next commit exists."""
        if folders.exists(self.spark, self._commit_path(self._seen.number + 1)):
            names = folders.list_names(self.spark, f"{self.folder}/_commits")
            latest = max(
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            )
            self._seen = _Commit(
                **json.loads(folders.read_text(self.spark, self._commit_path(latest)))
            )
        return self._seen

    def _retire_replaced(self) -> None:
        """Delete or archive folders not referenced by the current commit, including those from interrupted writes."""
        visible_paths = folders.glob_paths(
            self.spark, self.folder, f"{self.partition_by}=*/version=*-r*"
        )
        for path in visible_paths - self._seen.sizes.keys():
            if path in self._written:
                self._written.pop(path).remove()
            else:
                folders.rename(
                    self.spark,
                    f"{self.folder}/{path}",
                    f"{self.folder}/{SUPERSEDED}/{path}",
                )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(F.expr, keys))


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)
