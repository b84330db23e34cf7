"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["order_headers", "order_details", "products", "etl_log_events", "replay_dates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", Decimal(repr(v)).normalize())
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date, dt.datetime)):
        return v
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize())
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (spark_df.columns, rel.columns)
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
