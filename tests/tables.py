"""Helpers for building small input tables from a subset of their columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fundtrail.schemas import TABLE_SCHEMAS


def make_records(columns: str, *rows: Sequence, **constants: object) -> list[dict]:
    return [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def to_arrow(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. By default, rows are numbered from 1 in cycle 2016. Columns with no default are null."""
    records = []
    for row_no, row in enumerate(rows, start=1):
        assert set(row) <= set(TABLE_SCHEMAS[table_name].names)
        amount = None if row.get("amount") is None else Decimal(str(row["amount"]))
        defaults = {
            "row_no": row_no,
            "line_id": row_no,
            "cycle_year": 2016,
            "received_at": datetime(2016, 1, 1),
        }
        records.append({**defaults, **row, "amount": amount})
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), TABLE_SCHEMAS[table_name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
