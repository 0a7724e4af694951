"""Rows of DuckDB over the panel's Parquet tables, and comparing them with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("households", "products", "trips", "purchases")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    if v is None:
        return ("~", "")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        return x == y or (math.isfinite(x) and math.isfinite(y)
                          and abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y)))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    """Compare two bags of rows, ignoring order; numbers compare by value."""
    left = sorted(tuple(_norm(v) for v in r) for r in actual)
    right = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), \
            f"row {i}: {a} != {b}"
