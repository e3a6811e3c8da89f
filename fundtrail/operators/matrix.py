"""Pivot long-format tables into matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrail.operators.frames import create_local_df
from fundtrail.operators.joins import lookup_join
from fundtrail.workspace import materialize


@dataclass(frozen=True)
class Matrices:
    """One matrix per value of the `group` column, with a column for each label in that group.

    `labels` maps a group to its labels in ascending order. `sparse` has one row per matrix row: `group`,
    `row_keys`, the matrix's `width`, and the zero-based `positions` and `values` of its populated cells.
    """

    group: str
    row_keys: Sequence[str]
    labels: dict[object, list[str]]
    sparse: DataFrame

    def dense(self) -> DataFrame:
        """Return `group`, `row_keys` and the zero-filled array `entries`."""

        def prepend_zeros(value: Column, index: Column) -> Column:
            gap = (
                F.get("positions", index)
                - F.coalesce(F.get("positions", index - 1), F.lit(-1))
                - 1
            )
            return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(value))

        trailing_zeros = F.array_repeat(
            F.lit(0.0), F.col("width") - F.element_at("positions", -1) - 1
        )
        entries = F.concat(
            F.flatten(F.transform("values", prepend_zeros)), trailing_zeros
        )
        return self.sparse.select(self.group, *self.row_keys, entries.alias("entries"))

    def vectors(self) -> DataFrame:
        """Return `sparse` with each row as an MLlib sparse vector in `features`, built entirely in the JVM."""
        vector_json = F.expr(
            "to_json(struct(struct(0 AS type, width AS size, positions AS indices, values) AS vector))"
        )
        return self.sparse.withColumn(
            "features",
            F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector,
        )

    def wide(self, group_key: object) -> DataFrame:
        """Return one group's matrix in wide format, with a named column for each label."""
        escaped_names = (name.replace("`", "``") for name in self.labels[group_key])
        columns = (
            f"entries[{position}] AS `{name}`"
            for position, name in enumerate(escaped_names)
        )
        return (
            self.dense()
            .filter(F.col(self.group) == group_key)
            .selectExpr(*self.row_keys, *columns)
        )


def pivot_to_matrices(
    cells: DataFrame,
    group_col: str,
    row_keys: Sequence[str],
    label_col: str,
    value_col: str,
) -> Matrices:
    """Pivot `cells`, one row per cell, into matrices of any width. Only the column labels are collected to the driver."""
    cells = materialize(
        cells.select(
            group_col,
            *row_keys,
            label_col,
            F.col(value_col).cast("double").alias("value"),
        )
    )
    distinct_labels = cells.select(group_col, label_col).distinct()
    labels: dict[object, list[str]] = {}
    for key, name in sorted(distinct_labels.collect()):
        labels.setdefault(key, []).append(name)

    index_rows = [
        (key, name, position, len(names))
        for key, names in labels.items()
        for position, name in enumerate(names)
    ]
    label_index = create_local_df(
        cells.sparkSession,
        index_rows,
        f"{distinct_labels.schema.toDDL()}, position int, width int",
    )
    sparse = (
        lookup_join(cells, label_index, [group_col, label_col], "inner")
        .groupBy(group_col, *row_keys, "width")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "value"))).alias("filled")
        )
        .selectExpr(
            group_col,
            *row_keys,
            "width",
            "filled.position AS positions",
            "filled.value AS values",
        )
    )
    return Matrices(group_col, row_keys, labels, materialize(sparse))


def pivot_to_single_matrix(
    cells: DataFrame, row_keys: Sequence[str], label_col: str, value_col: str
) -> Matrices:
    """Pivot all of `cells` into a single matrix."""
    return pivot_to_matrices(
        cells.withColumn("_all", F.lit(0)), "_all", row_keys, label_col, value_col
    )
