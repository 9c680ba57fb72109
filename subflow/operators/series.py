"""Per-market and per-feed daily series: lifespans, gaps, stock drift and
reconstruction of missing daily stock.

Each job first folds rows into one row per series and calendar day (a partial
aggregation, so a hot market or feed costs one row per map task and day).
Windows then run per series over at most one row per calendar day, a size set
by the calendar span rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import day_of
from subflow.schema import STOCK


def lifespans(df: DataFrame) -> DataFrame:
    """First and last day, days present and days missing in between, per market."""
    d = day_of("activity_date")
    per_day = df.where(F.col("market").isNotNull()).groupBy("market", d.alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    out = per_day.groupBy("market").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("days_present"),
        F.sum("rows").alias("rows"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return out.where(F.col("first_day").isNotNull()).select(
        "market", "first_day", "last_day", "days_present",
        (span - F.col("days_present")).cast("bigint").alias("days_missing"), "rows",
    )


def gaps(df: DataFrame) -> DataFrame:
    """Maximal runs of missing days inside each market's first-to-last range."""
    days = (
        df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
        .select("market", day_of("activity_date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("market").orderBy("day")
    prev = F.lag("day").over(w)
    stepped = days.select("market", "day", prev.alias("prev"))
    return stepped.where(F.datediff("day", "prev") > 1).select(
        "market",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "prev") - 1).cast("int").alias("gap_days"),
    )


def _series_days(df: DataFrame) -> DataFrame:
    """One row per market, feed and calendar day with stock, connects and losses.

    The daily fold is a grouped aggregation with map-side partial
    aggregation, so even a single feed holding a large share of all rows
    reaches the shuffle as one row per task and day.
    """
    return (
        df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
        .groupBy("market", "feed", day_of("activity_date").alias("day"))
        .agg(
            F.sum(STOCK).alias("stock"),
            F.sum("new_subscriptions").alias("new"),
            F.sum("total_disconnects").alias("lost"),
        )
    )


def stock_drift(df: DataFrame) -> DataFrame:
    """Days where a feed's stock does not move by its own connects minus losses."""
    w = Window.partitionBy("market", "feed").orderBy("day")
    days = _series_days(df)
    stepped = days.select(
        "market", "feed", "day", "stock", "new", "lost",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("stock").over(w).alias("prev_stock"),
    )
    drift = F.col("stock") - F.col("prev_stock") - (F.col("new") - F.col("lost"))
    return stepped.where(F.col("prev_day") == F.date_sub("day", 1)).select(
        "market", "feed", "day", drift.alias("drift")
    ).where(F.col("drift") != 0)


def reconstruct_stock(df: DataFrame) -> DataFrame:
    """Daily stock of each market feed, missing values rolled forward by flows.

    stock(d) is the known stock of the latest day K <= d that has one, plus
    the connects minus losses of the days after K up to d. A running sum of
    flows gives that in one window pass: known(K) + S(d) - S(K). Days without
    rows add no flows, so they take the stock of the last day before them and
    are generated from that day without a join.
    """
    days = _series_days(df)
    w = Window.partitionBy("market", "feed").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flow = F.coalesce(F.col("new"), F.lit(0)) - F.coalesce(F.col("lost"), F.lit(0))
    running = days.select(
        "market", "feed", "day", "stock",
        F.sum(flow).over(upto).alias("s"),
        F.lead("day").over(w).alias("next_day"),
    )
    anchored = running.select(
        "market", "feed", "day", "stock", "s", "next_day",
        F.last("stock", ignorenulls=True).over(upto).alias("k_stock"),
        F.last(F.when(F.col("stock").isNotNull(), F.col("s")), ignorenulls=True)
        .over(upto).alias("k_s"),
    )
    value = F.coalesce(F.col("stock"), F.col("k_stock") + F.col("s") - F.col("k_s"))
    filled_to = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    spans = anchored.select(
        "market", "feed", "day", value.alias("value"), F.col("stock").isNull().alias("missing"),
        F.sequence(F.col("day"), filled_to).alias("days"),
    )
    out = spans.select(
        "market", "feed", "value", "missing", "day",
        F.posexplode("days").alias("offset", "d"),
    )
    return out.select(
        "market", "feed", F.col("d").alias("day"), F.col("value").alias("stock"),
        ((F.col("offset") > 0) | F.col("missing")).alias("reconstructed"),
    )
