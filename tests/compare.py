"""Helpers that compare a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ("shipments", "customer_orders", "purchase_orders", "inventory_snapshots", "products",
         "customers", "suppliers", "warehouses", "routes", "calendar_days")
CORPUS = ("documents", "benchmark", "conversations", "embeddings")


def duckdb_rows(base: str, sql: str, tables: tuple[str, ...] = FEEDS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (float, int)) and isinstance(b, (float, int)):
        if math.isnan(a) or math.isnan(b):  # equal to each other, unlike NULL
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        return (a.date() if isinstance(a, dt.datetime) else a) == (b.date() if isinstance(b, dt.datetime) else b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, base: str, sql: str, rel: float = 1e-9, ordered: bool = False, tables: tuple[str, ...] = FEEDS) -> int:
    """Spark rows equal the SQL rows (as a multiset, or in order), doubles within rel."""
    cols = spark_df.columns
    g = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    wcols, w = duckdb_rows(base, sql, tables)
    w = [tuple(_norm(v) for v in r) for r in w]
    assert list(cols) == list(wcols), (list(cols), list(wcols))
    assert len(g) == len(w), f"row count spark {len(g)} != sql {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _same(x, y, rel), f"row {i} column {c}: spark={x!r} sql={y!r}\n{a}\n{b}"
    return len(g)
