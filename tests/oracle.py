"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("departures", "headway_metrics", "feed_messages", "feed_polls", "alert_checks", "snapshots")


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A plain comparable value: numbers as float or int, instants as naive UTC."""
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _sort_key(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        r = round(float(v), digits) + 0.0
        return (2, f"{r:.{digits}f}")
    return (3, repr(v))


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_matches(
    sdf, sql: str, base: str, ignore: tuple[str, ...] = (), digits: int = 6, rel: float = 1e-9, abs_tol: float = 1e-9
) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows; return the row count."""
    want_cols, want = duck_rows(sql, base)
    assert want_cols == list(sdf.columns), (want_cols, sdf.columns)
    keep = [i for i, c in enumerate(sdf.columns) if c not in ignore]
    got = [tuple(_norm(r[i]) for i in keep) for r in sdf.collect()]
    want = [tuple(_norm(r[i]) for i in keep) for r in want]

    def order(rows):
        return sorted(rows, key=lambda row: tuple(_sort_key(v, digits) for v in row))

    a, b = order(got), order(want)
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y, rel, abs_tol)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows; first differences: {bad[:3]}")
    return len(a)
