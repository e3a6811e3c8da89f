"""Helpers for comparing results with expected rows or DuckDB reference queries."""

from __future__ import annotations

import csv
import math
from collections import namedtuple
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fundtrail.plain_sql import load_sql
from fundtrail.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> list:
    """Run one of the library's SQL queries in DuckDB and return the rows as named tuples."""
    result = connect(data_dir).execute(load_sql(name))
    row_type = namedtuple("Record", [column[0] for column in result.description])
    return [row_type(*row) for row in result.fetchall()]


def read_export(folder: Path) -> list[dict[str, str]]:
    """Read the rows of the single CSV export in `folder`, in file order."""
    [export] = folder.iterdir()
    return [
        row
        for part in sorted(export.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding errors."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = [tuple(row) for row in expected]
    float_cols = {
        index
        for row in actual_rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    expected_rows = [
        tuple(
            float(v) if i in float_cols and v is not None else v
            for i, v in enumerate(row)
        )
        for row in expected_rows
    ]
    expected_rows.sort(key=_row_sort_key)
    differences = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; first (found, expected): {differences[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as `query` run on the tables in `data_dir`."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"found {actual.dtypes}, expected {expected_dtypes}"
    assert_rows(actual, zip(*(column.to_pylist() for column in expected.columns)))


def _row_sort_key(row: Sequence) -> list:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return [
        f"{value:.2f}" if isinstance(value, int | Decimal) else repr(value)
        for value in exact_values
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other
