"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("ratings", "movie_lines", "rating_lines", "catalogue_lines")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_rows, tol=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"spark {a} != sql {b}"
