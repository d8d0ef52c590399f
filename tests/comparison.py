"""Comparing a DataFrame with DuckDB's answer to reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLE_NAMES = ["users", "posts", "comments", "badges", "position_reports"]


def duckdb_result(tables_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the input tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, f"{value:.9g}")
    if isinstance(value, bool):
        return (1, str(int(value)))
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    if hasattr(value, "item"):
        return _norm(value.item())
    return (1, str(value))


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples; floats compared to 9 significant digits, nulls distinct from ''."""
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, columns: list[str], expected_rows: list[tuple]) -> None:
    """The DataFrame holds exactly ``expected_rows`` as a multiset, under the same column names."""
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got, want = normalized(spark_rows(df)), normalized(expected_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
