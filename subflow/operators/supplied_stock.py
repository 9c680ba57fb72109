"""Roll-forward against an ending-stock table, by default the latest known stock.

The report of :mod:`subflow.operators.rollforward` reads stock on closing days, so a period counts only
once it is closed. Here stock comes from a table that the caller may supply. The default table takes
each section's latest day with stock in each period, so weeks and months still under way count too.

One aggregation of the raw rows serves flows and stock. A (year, month, Sunday-week) intersection has at
most seven days, each another day of the week, so a market's stock of every day fits into seven columns
that add up over markets like flows do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions.calendar import check_grain, day_of, period_of
from subflow.schema import FLOWS, GRAINS, PERIOD_KEYS, REPORT_COLUMNS, REPORT_KEYS, REPORT_SCHEMA, SECTION_KEYS, STOCK

STOCK_SCHEMA = T.StructType([REPORT_SCHEMA[c] for c in (*REPORT_KEYS, STOCK)])
_DAYS = tuple(f"stock_{i}" for i in range(1, 8))


def known_stock_periods(activity: DataFrame, grains: Iterable[str] = GRAINS) -> DataFrame:
    """Flows and latest known stock of every period with rows, for each market and the total.

    ``latest`` holds the stock of the last day in the period on which the section has any, added up over
    that day's rows; it is null for a period without one.
    """
    day = F.col("day")
    rows = activity.select(day_of("activity_date").alias("day"), "market", *FLOWS, STOCK).where(day.isNotNull())
    by_weekday = [F.sum(F.when(F.dayofweek(day) == i, F.col(STOCK))).alias(c) for i, c in enumerate(_DAYS, start=1)]
    parts = rows.groupBy("market", F.year(day).alias("year"), F.month(day).alias("month"), period_of("week", day).alias("week")).agg(
        *[F.sum(c).alias(c) for c in FLOWS], *by_weekday)
    when = ["year", "month", "week"]
    sections = parts.groupingSets([["market", *when], when], "market", *when).agg(
        *[F.sum(c).alias(c) for c in (*FLOWS, *_DAYS)], F.grouping("market").alias("rolled"))
    is_total = F.col("rolled") == 1
    latest = F.coalesce(*[F.when(F.col(c).isNotNull(), F.struct("month", "week", F.lit(i).alias("weekday"), F.col(c).alias(STOCK)))
                          for i, c in reversed(list(enumerate(_DAYS, start=1)))])
    period = {"week": F.col("week"), "month": F.col("month"), "quarter": F.ceil(F.col("month") / 3).cast("int")}
    spread = F.inline(F.array(*[F.struct(F.lit(check_grain(g)).alias("grain"), period[g].alias("period")) for g in grains]))
    return (
        sections.where(is_total | F.col("market").isNotNull())
        .select(is_total.alias("is_total"), "market", "year", *FLOWS, latest.alias("latest"), spread)
        .groupBy(*REPORT_KEYS)
        .agg(*[F.sum(c).alias(c) for c in FLOWS], F.max("latest").alias("latest"))
    )


def latest_stock(periods: DataFrame) -> DataFrame:
    """The default stock table: the latest known stock of every section and period that has any."""
    return periods.where(F.col("latest").isNotNull()).select(*REPORT_KEYS, F.col(f"latest.{STOCK}").alias(STOCK))


def report_from_stock(periods: DataFrame, stock: DataFrame | None = None) -> DataFrame:
    """Report rows for the periods that have both activity and a row in the stock table.

    ``stock`` has the report's key columns and total_subscribers, which is taken over unchanged, null
    included; without it, :func:`latest_stock` counts. A period begins with the stock of the section's
    previous row, across gaps and years.
    """
    if stock is None:
        known = periods.where(F.col("latest").isNotNull()).withColumn(STOCK, F.col(f"latest.{STOCK}"))
    else:
        # A null market is the total's; is_total keeps it apart from a market named ''.
        keyed = stock.select("grain", "is_total", F.coalesce("market", F.lit("")).alias("name"), *PERIOD_KEYS, STOCK)
        named = periods.withColumn("name", F.coalesce("market", F.lit("")))
        known = named.join(keyed, ["grain", "is_total", "name", *PERIOD_KEYS])
    section = Window.partitionBy(*SECTION_KEYS).orderBy(*PERIOD_KEYS)
    return known.select(
        *REPORT_KEYS, F.lag(STOCK).over(section).alias("beginning_subs"), *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"), STOCK,
    ).select(*REPORT_COLUMNS)
