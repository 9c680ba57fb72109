"""Row-level views of activity: slices, market lists, profile, preview, closing rows.

Filters on market and year are written against the raw columns so that they
reach the Parquet scan (an exact-text equality and a half-open timestamp range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import (
    check_grain,
    closes_period,
    day_of,
    in_year,
    parse_year,
    period_of,
    week_string,
)
from subflow.schema import FLOWS, STOCK


def slice_rows(df: DataFrame, market: str | None = None, year=None) -> DataFrame:
    """Rows of one market (exact text; None for all) and one calendar year (None for all)."""
    out = df
    if market is not None:
        out = out.where(F.col("market") == F.lit(market))
    y = parse_year(year)
    if y is not None:
        out = out.where(in_year(out, "activity_date", y))
    return out


def market_list(df: DataFrame) -> DataFrame:
    """Distinct non-null markets as exact text, with their row counts."""
    return (
        df.where(F.col("market").isNotNull())
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def market_list_for_year(df: DataFrame, year) -> DataFrame:
    """Markets with rows in one calendar year, with their first and last day there."""
    rows = slice_rows(df, None, year).where(F.col("market").isNotNull())
    d = day_of("activity_date")
    return rows.groupBy("market").agg(F.min(d).alias("first_day"), F.max(d).alias("last_day"))


def profile(df: DataFrame) -> DataFrame:
    """One row: row count, column count, first and last day, distinct markets."""
    d = day_of("activity_date")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.min(d).alias("earliest_day"),
        F.max(d).alias("latest_day"),
        F.count_distinct("market").alias("markets"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in date, market and then column order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    only ``n`` rows per partition ever move.
    """
    rest = [c for c in df.columns if c not in ("activity_date", "market")]
    order = [F.asc_nulls_last(c) for c in ["activity_date", "market", *rest]]
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns
    )


def closing_rows(df: DataFrame, grain: str) -> DataFrame:
    """Rows on the closing day of their period, with the year and period."""
    check_grain(grain)
    d = day_of("activity_date")
    return df.where(closes_period(grain, d)).select(
        "activity_date", "market", STOCK, "feed", "loaded_at", *FLOWS,
        F.year(d).alias("year"), period_of(grain, d).alias("period"),
    )


def weekly_flows(df: DataFrame, market: str, year) -> DataFrame:
    """One market's summed flows per Sunday-based week of one year."""
    rows = slice_rows(df, market, year)
    return rows.groupBy(week_string(day_of("activity_date")).alias("week")).agg(
        *[F.sum(c).alias(c) for c in FLOWS]
    )
