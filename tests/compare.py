"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["raw_orders", "raw_stores", "channels", "hubs", "drivers", "deliveries", "payments", "order_arrivals"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (1, round(f, 3))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The DataFrame and the SQL return the same columns and the same multiset
    of rows; numbers compare within a small tolerance."""
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple(_norm(v) for v in r)
    a, b = sorted(got, key=key), sorted(expected, key=key)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _close(x, y) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, (int, float, decimal.Decimal)) and isinstance(v, (int, float, decimal.Decimal)):
            if not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif _norm(u) != _norm(v):
            return False
    return True
