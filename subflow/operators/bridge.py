"""Why total subscribers moved from one closing day to the next.

Between two closing days, stock changes by connects and disconnects of the series that report on both, by
series that join or fall silent, by rows stored twice, and by what nothing explains. A series is one feed's
reports of one market.

Closing days are at most some seventy a year per grain, so the list of all days with their closing days
is broadcast. A series' stock counts towards its own closing day and, as beginning stock, towards the next
one; one aggregation brings both together, and a series that fell silent needs no row of its own there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import closes_period, day_of, period_of
from subflow.schema import ACTIVITY_COLUMNS, GRAINS, STOCK

PARTS = ("beginning_subs", "connects", "disconnects", "joined_subs", "left_subs", "repeated_subs", "unexplained", STOCK)


def closing_intervals(days: DataFrame) -> DataFrame:
    """For each day and grain, ``place`` of the first closing day on or after it among those that have rows.

    ``days`` holds the distinct days of the activity; days after the last closing day are left out.
    """
    per_grain = days.select("day", F.inline(F.array(*[
        F.struct(F.lit(g).alias("grain"), closes_period(g, F.col("day")).alias("closes"), period_of(g, F.col("day")).alias("period")) for g in GRAINS])))
    by_day = Window.partitionBy("grain").orderBy("day")
    closed_before = F.coalesce(F.sum(F.col("closes").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return per_grain.withColumn("place", closed_before.cast("int")).withColumn(
        "last", F.max(F.when(F.col("closes"), F.col("place"))).over(Window.partitionBy("grain"))).where("place <= last").drop("last")


def subscriber_bridge(activity: DataFrame, regions: DataFrame, days: DataFrame) -> DataFrame:
    """One row per closing day after a grain's first, whose parts add up from beginning to ending stock.

    ``regions`` gives spellings of a market their official name; ``days`` are the distinct days of
    ``activity``, as a written table. Nulls count as nothing, except that a series without any stock on a
    day does not report on it.
    """
    rows = activity.where("activity_date is not null").groupBy(*ACTIVITY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    named = rows.join(regions.select("market", "market_name"), "market", "left")
    daily = named.groupBy(day_of("activity_date").alias("day"), "feed", F.coalesce("market_name", "market").alias("name")).agg(
        F.sum(STOCK).alias("stock"), F.sum(F.col(STOCK) * (F.col("copies") - 1)).alias("repeated"),
        F.sum("new_subscriptions").alias("connects"), F.sum("total_disconnects").alias("disconnects"))
    intervals = closing_intervals(days)
    placed = daily.join(F.broadcast(intervals), "day").groupBy("grain", "place", "feed", "name").agg(
        *[F.sum(c).alias(c) for c in ("connects", "disconnects")],
        *[F.sum(F.when(F.col("closes"), F.col(c))).alias(c) for c in ("stock", "repeated")])
    nothing = F.lit(None).cast("long")
    now = F.struct("place", "connects", "disconnects", F.col("stock").alias("ending"), F.col("repeated").alias("repeated_now"),
                   nothing.alias("beginning"), nothing.alias("repeated_before"))
    then = F.struct((F.col("place") + 1).alias("place"), nothing.alias("connects"), nothing.alias("disconnects"), nothing.alias("ending"),
                    nothing.alias("repeated_now"), F.col("stock").alias("beginning"), F.col("repeated").alias("repeated_before"))
    series = placed.select("grain", "feed", "name", F.inline(F.array(now, then))).groupBy("grain", "place", "feed", "name").agg(
        *[F.sum(c).alias(c) for c in ("connects", "disconnects", "ending", "repeated_now", "beginning", "repeated_before")])
    both = F.col("beginning").isNotNull() & F.col("ending").isNotNull()

    def total(value, when=None):
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0))

    repeated_now, repeated_before = total(F.col("repeated_now")), total(F.col("repeated_before"))
    sums = series.groupBy("grain", "place").agg(
        (total(F.col("beginning")) + repeated_before).alias("beginning_subs"),
        total(F.col("connects"), both).alias("connects"), total(F.col("disconnects"), both).alias("disconnects"),
        total(F.col("ending"), F.col("beginning").isNull()).alias("joined_subs"),
        total(F.col("beginning"), F.col("ending").isNull()).alias("left_subs"),
        (repeated_now - repeated_before).alias("repeated_subs"), (total(F.col("ending")) + repeated_now).alias(STOCK))
    explained = F.expr("beginning_subs + connects - disconnects + joined_subs - left_subs + repeated_subs")
    closing = intervals.where("closes and place > 0").select("grain", "place", F.year("day").alias("year"), "period")
    return sums.withColumn("unexplained", F.col(STOCK) - explained).join(F.broadcast(closing), ["grain", "place"]).select("grain", "year", "period", *PARTS)
