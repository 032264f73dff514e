"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "users", "drivers", "mecano", "chef", "trucks", "pickup", "driver_tasks", "mecano_tasks",
    "rehla", "mecano_reports", "notifications", "api_requests",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the DuckDB result (columns by position, rows as a multiset)."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    cols, want_rows = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got, want = normalise(got_rows), normalise(want_rows)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {len(got_rows)} vs {len(want_rows)}; missing {missing}; extra {extra}")
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [tuple(_norm(v) for v in r) for r in want_rows]
    return len(got_rows)
