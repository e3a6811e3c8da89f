"""Reference implementations of the jobs in DuckDB SQL, used to independently validate the Spark plans.

Each ``sql/<name>.sql`` is a single SELECT over the input tables. An optional first line ``-- uses: a, b``
declares dependencies on other files, whose results can then be queried as tables with those names.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans" / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load_sql(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Load the query `name`, prepending its transitive dependencies as common table expressions."""
    statements: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        paths = [
            path
            for sql_dir in (*extra_dirs, _SQL_DIR)
            if (path := sql_dir / f"{query_name}.sql").exists()
        ]
        if not paths:
            raise FileNotFoundError(f"{query_name}.sql")
        sql = paths[0].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_query(dependency.strip())
        statements.setdefault(query_name, sql)

    add_query(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
