"""Comparing a Spark report with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shelfwise.sources.schemas import TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, source_dir: str, sql: str):
    con = duck(source_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    cols = con.execute(sql).description
    names = [c[0] for c in cols]
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in Spark: {only_got}; only in SQL: {only_want}")
