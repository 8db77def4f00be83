"""Order-insensitive comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("transactions", "status_updates", "catalog", "csv_lines", "events")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits=12):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def rows_of_duck(con, sql, digits=12):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=12):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"extra e.g. {list(extra)[:3]}; missing e.g. {list(missing)[:3]}"
    )
