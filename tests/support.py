"""Helpers to compare a Spark result with a reference SQL result or with rows built by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["arrivals_raw", "line_status_raw", "stop_points_raw", "api_responses", "feed_messages"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(sql: str, root: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def assert_same(actual: Counter, expected: Counter) -> None:
    """Equal multisets of rows; floats equal to 6 decimals, or to 3 for the rows
    that differ only where two engines round a sum differently."""
    missing = expected - actual
    extra = actual - expected
    if missing and extra:
        coarse_missing = Counter(_coarse(r) for r in missing.elements())
        coarse_extra = Counter(_coarse(r) for r in extra.elements())
        if coarse_missing == coarse_extra:
            return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def slices(df, column: str, n: int) -> list:
    """Cut ``df`` into ``n`` consecutive ranges of ``column`` that together hold every row."""
    from pyspark.sql import functions as F

    cuts = df.approxQuantile(column, [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(column) <= F.lit(hi))
        out.append(part)
    return out
