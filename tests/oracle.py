"""Compare a Spark result with DuckDB running the query's reference SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = (
    "restaurants",
    "diners",
    "food_orders",
    "reviews",
    "location_requests",
    "cuisine_requests",
    "dish_catalog",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not hasattr(v, "isoformat"):
        v = v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_value(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(spark_df, sql: str, data_dir: str, tol: float = 1e-9) -> int:
    """Assert equal rows (any order, floats within ``tol``); returns the row count."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = duck(data_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference SQL"
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got_cols, a, b):
            assert same_value(x, y, tol), f"row {i} column {col}: spark={x!r} reference={y!r}\n{a}\n{b}"
    return len(g)
