"""Comparison of a Spark result with a DuckDB reference statement.

Rows are compared as multisets. Doubles are matched with a relative
tolerance after sorting both sides on their rounded values.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEEDS = ["climate_lines", "site_responses", "reservoir_listing", "storage_daily",
         "inflow_daily", "volume_forecasts"]


def duck(source_dir: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) if not isinstance(v, float)
                 else (1, "float", v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 9, rel: float = 1e-6,
                     columns: list[str] | None = None):
    """Assert the DataFrame equals the DuckDB statement's result as a multiset."""
    cols, expected = duck_rows(source_dir, sql)
    columns = columns or spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    got = [tuple(r) for r in spark_df.select(*columns).collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted((tuple(_norm(v, digits) for v in r) for r in got), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, bad[:5]
