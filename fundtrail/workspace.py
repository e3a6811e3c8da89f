"""Materialize intermediate DataFrames in the cluster's shared folder.

A result that is read more than once, or that feeds a loop, is written as Parquet under
``spark.checkpoint.dir``. This protects it from executor loss, truncates its lineage, and gives Spark
accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundtrail.sources.folders import RunScopedFolder

_app_temp_folders: dict[tuple[str, str], str] = {}
_temp_table_scope: ContextVar[list[RunScopedFolder] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible to every executor.

    Only local sessions may leave it unset; they fall back to a temporary folder kept until the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_app_temp_folder(
        spark, f"{Path(tempfile.gettempdir()).as_uri()}/fundtrail-"
    )


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for a job with no configured output folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _get_app_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return the application-scoped temporary folder whose path starts with `prefix`."""
    cache_key = spark.sparkContext.applicationId, prefix
    if cache_key not in _app_temp_folders:
        root = RunScopedFolder(spark, prefix)
        root.keep_until_exit()
        _app_temp_folders[cache_key] = root.path
    return _app_temp_folders[cache_key]


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: RunScopedFolder


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Write `df` to the shared folder, computing the aggregate `metrics` in the same pass."""
    spark = df.sparkSession
    folder = RunScopedFolder(
        spark, _get_app_temp_folder(spark, f"{get_shared_folder(spark)}/scratch-") + "/"
    )
    if (scope := _temp_table_scope.get()) is not None:
        scope.append(folder)
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    df.write.parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    return MaterializedTable(
        materialized_df, observation.get if metrics else {}, folder
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a Parquet-backed copy that is kept until the application exits."""
    return materialize_with_metrics(df).rows


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize `df` partitioned by `partition_col`, so that filters on it can prune partitions.

    `partition_col` must have low cardinality and contain no empty strings.
    """
    spark = df.sparkSession
    folder = RunScopedFolder(
        spark, _get_app_temp_folder(spark, f"{get_shared_folder(spark)}/scratch-") + "/"
    )
    if (scope := _temp_table_scope.get()) is not None:
        scope.append(folder)
    df.write.parquet(folder.path, partitionBy=partition_col)
    return spark.read.schema(df.schema).parquet(folder.path).select(df.columns)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Long-running jobs need this cleanup."""
    folders: list[RunScopedFolder] = []
    token = _temp_table_scope.set(folders)
    try:
        yield
    finally:
        _temp_table_scope.reset(token)
        for folder in folders:
            folder.remove()


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], unconverged: Column
) -> DataFrame:
    """Apply `step` until no row matches `unconverged`, keeping only the latest state in the shared folder."""
    previous = None
    while True:
        current = materialize_with_metrics(
            step(state), unsettled=F.count_if(unconverged)
        )
        if previous:
            previous.folder.remove()
        if not current.figures["unsettled"]:
            return current.rows
        state, previous = current.rows, current
