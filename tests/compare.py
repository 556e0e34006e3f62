"""Helpers to compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("outlet_transactions", "reports", "stocks", "products", "stock_ledger")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql, ordered: bool = False):
    cols, expected = rows_of_duck(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    if not ordered:
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
