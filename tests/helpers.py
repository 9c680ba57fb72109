"""Row comparison and small-table helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from subflow.schema import ACTIVITY_SCHEMA

TABLES = ("activity", "activity_updates", "report_requests", "workbooks", "market_regions")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same_rows(df: DataFrame, expected_cols, expected_rows) -> None:
    got = df.collect()
    assert list(df.columns) == list(expected_cols)
    a, b = as_bag(got), as_bag(expected_rows)
    assert a == b, f"only in result: {list((a - b).items())[:3]}; only expected: {list((b - a).items())[:3]}"


def activity_frame(spark: SparkSession, rows) -> DataFrame:
    """Activity rows from tuples (day, market, new, self, pro, lost, returns, disc, stock)."""
    full = []
    for r in rows:
        day, market, new, self_, pro, lost, ret, disc, stock = r[:9]
        feed = r[9] if len(r) > 9 else "feed_a"
        loaded = r[10] if len(r) > 10 else None
        ts = dt.datetime.combine(day, dt.time()) if isinstance(day, dt.date) and not isinstance(day, dt.datetime) else day
        if loaded is None and ts is not None:
            loaded = ts + dt.timedelta(hours=30)
        elif loaded is None:
            loaded = dt.datetime(2030, 1, 1)
        full.append((ts, market, new, self_, pro, lost, ret, disc, stock, feed, loaded))
    return spark.createDataFrame(full, ACTIVITY_SCHEMA)
