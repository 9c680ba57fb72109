"""Incremental maintenance of a stored report after a batch of restatements.

The store keeps, beside the report, the statistics of every period of every
section, closed or not: row count, the sum and non-null count of each flow,
the closing-day stock sum and its non-null count, and the closing-row count.
Those statistics are additive, so a batch of updates becomes a signed delta:

* the activity rows of every updated key enter with sign -1,
* the winning upserts enter with sign +1,

aggregated per market and rolled up into the total exactly like the report.
Adding the delta to the stored statistics gives the new statistics, including
periods that appear, vanish or become (un)closed. Each touched section is then
recomputed only from its earliest changed period on: earlier rows cannot
change, and the first recomputed row takes its beginning stock from the
stored report. Only the (grain, year) partitions whose rows change are
rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subflow.functions.calendar import closes_period, day_of, period_of
from subflow.operators.rollforward import expand_periods, roll_forward
from subflow.schema import FLOWS, GRAINS, METRIC_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, STOCK

SECTION = ("grain", "is_total", "market")
PERIOD = SECTION + ("year", "period")
STAT_COLUMNS = (
    ("rows",)
    + tuple(f"s_{c}" for c in FLOWS)
    + tuple(f"n_{c}" for c in FLOWS)
    + ("s_stock", "n_stock", "closing_rows")
)
_OF_CLOSING_DAY = ("s_stock", "n_stock", "closing_rows")
STATS_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields[: len(PERIOD)] + [T.StructField(c, T.LongType()) for c in STAT_COLUMNS]
)


def _signed_intersections(rows: DataFrame, by: list[str]) -> DataFrame:
    """Signed sums per market and (year, month, Sunday-week) intersection, the stock once per grain's closing day."""
    sign, day = F.col("sign"), F.col("day")

    def signed(value: Column, when: Column) -> list[Column]:
        known = when & value.isNotNull()
        return [F.sum(F.when(known, sign * value)), F.sum(F.when(known, sign).otherwise(0))]

    aggs = [F.sum(sign).alias("rows")]
    for c in FLOWS:
        total, count = signed(F.col(c), F.lit(True))
        aggs += [total.alias(f"s_{c}"), count.alias(f"n_{c}")]
    for grain in GRAINS:
        close = closes_period(grain, day)
        total, count = signed(F.col(STOCK), close)
        aggs += [total.alias(f"s_{grain}"), count.alias(f"n_{grain}"), F.sum(F.when(close, sign).otherwise(0)).alias(f"closing_{grain}")]
    dated = rows.select(*by, day_of("activity_date").alias("day"), "market", *FLOWS, STOCK, "sign").where(day.isNotNull())
    return dated.groupBy(*by, "market", F.year(day).alias("year"), F.month(day).alias("month"), period_of("week", day).alias("week")).agg(*aggs)


def section_stats(rows: DataFrame, grains: Iterable[str] = GRAINS, by: Iterable[str] = ()) -> DataFrame:
    """Signed statistics per section and period: markets plus the total.

    Raw rows are aggregated once, before any shuffle of them; what is spread over the grains and summed
    into sections is a fraction of their number. ``by`` names columns that split every section further.
    """
    by = list(by)
    period = {"week": F.col("week"), "month": F.col("month"), "quarter": F.ceil(F.col("month") / 3).cast("int")}
    spread = F.inline(F.array(*[
        F.struct(F.lit(g).alias("grain"), period[g].alias("period"), F.col(f"s_{g}").alias("s_stock"), F.col(f"n_{g}").alias("n_stock"),
                 F.col(f"closing_{g}").alias("closing_rows"))
        for g in grains]))
    parts = _signed_intersections(rows, by).select(*by, "market", "year", *[c for c in STAT_COLUMNS if c not in _OF_CLOSING_DAY], spread)
    keys = [*by, "grain", "year", "period"]
    both = parts.groupingSets([[*keys, "market"], keys], *keys, "market").agg(
        *[F.sum(c).alias(c) for c in STAT_COLUMNS], F.grouping("market").alias("_rolled"))
    is_total = F.col("_rolled") == 1
    return both.where(is_total | F.col("market").isNotNull()).select(
        *by, "grain", is_total.alias("is_total"), "market", "year", "period", *STAT_COLUMNS
    )


def figure(name: str) -> Column:
    """A flow, or the stock, from its statistics: null when every value was null."""
    key = "stock" if name == STOCK else name
    return F.when(F.col(f"n_{key}") > 0, F.col(f"s_{key}"))


def reported_periods(stats: DataFrame) -> DataFrame:
    """Flows and closing-day stock of the periods that a report of these statistics has."""
    return stats.where(F.col("closing_rows") > 0).select(*PERIOD, *[figure(c).alias(c) for c in (*FLOWS, STOCK)], "closing_rows")


def report_of(stats: DataFrame) -> DataFrame:
    """The full report of complete statistics."""
    return roll_forward(reported_periods(stats)).select(*REPORT_COLUMNS)


def stream_section_stats(rows: DataFrame) -> DataFrame:
    """Section statistics in one aggregation, as a streaming query needs.

    Each dated row is expanded to its three grain periods and to its two
    sections (its market and the total) by generators, then aggregated once;
    a streaming query cannot chain the two aggregations of section_stats.
    """
    ex = expand_periods(rows.withColumn("sign", F.lit(1)), GRAINS, carry=["sign"])
    sections = F.array(
        F.struct(F.lit(False).alias("is_total"), F.col("market").alias("section_market")),
        F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("section_market")),
    )
    both = ex.select("*", F.inline(sections)).where(
        F.col("is_total") | F.col("section_market").isNotNull()
    ).drop("market").withColumnRenamed("section_market", "market")
    sign = F.col("sign")
    close = F.col("is_close")
    aggs = [F.sum(sign).alias("rows")]
    aggs += [F.sum(F.when(F.col(c).isNotNull(), sign * F.col(c))).alias(f"s_{c}") for c in FLOWS]
    aggs += [F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).alias(f"n_{c}") for c in FLOWS]
    aggs += [
        F.sum(F.when(close & F.col(STOCK).isNotNull(), sign * F.col(STOCK))).alias("s_stock"),
        F.sum(F.when(close & F.col(STOCK).isNotNull(), sign).otherwise(0)).alias("n_stock"),
        F.sum(F.when(close, sign).otherwise(0)).alias("closing_rows"),
    ]
    return both.groupBy(*PERIOD).agg(*aggs)


def ordinal() -> Column:
    """A period's position in time within its grain: year * 100 + period."""
    return F.col("year") * 100 + F.col("period")


def section_starts(touched_periods: DataFrame) -> DataFrame:
    """Per touched section, the ordinal of its earliest touched period."""
    return touched_periods.groupBy(*SECTION).agg(F.min(ordinal()).alias("_start"))


def last_rows(report: DataFrame) -> DataFrame:
    """The last reported row of every section."""
    row = F.struct(*[c for c in REPORT_COLUMNS if c not in SECTION])
    return report.groupBy(*SECTION).agg(F.max_by(row, ordinal()).alias("_last")).select(*SECTION, "_last.*").select(*REPORT_COLUMNS)


def row_versions(stats: DataFrame, report: DataFrame, starts: DataFrame) -> DataFrame:
    """Report rows as they are after a change, whether each is ``reported``, and whether it ``changed``.

    ``stats`` has the new statistics and ``report`` the stored rows, among them each section's last one
    before these statistics. Rows before a section's start are kept; later ones are rolled forward anew.
    Everything about a section meets in one shuffle, so that neither version is joined to the other.
    """
    fresh = reported_periods(stats).select(*PERIOD, F.struct(*FLOWS, STOCK).alias("fresh"))
    old = report.select(*PERIOD, F.struct(*METRIC_COLUMNS).alias("old"))
    begins = starts.select(*SECTION, F.floor(F.col("_start") / 100).cast("int").alias("year"), (F.col("_start") % 100).cast("int").alias("period"),
                           F.lit(True).alias("begins"))
    rows = fresh.unionByName(old, allowMissingColumns=True).unionByName(begins, allowMissingColumns=True).repartition(*SECTION)
    periods = rows.groupBy(*PERIOD).agg(*[F.max(c).alias(c) for c in ("fresh", "old", "begins")])

    section = Window.partitionBy(*SECTION).orderBy("year", "period")
    anew = F.max("begins").over(section.rowsBetween(Window.unboundedPreceding, Window.currentRow)).isNotNull()
    stock = F.when(F.col("anew"), F.when(F.col("fresh").isNotNull(), F.struct(F.col("fresh")[STOCK].alias(STOCK)))).when(
        F.col("old").isNotNull(), F.struct(F.col("old")[STOCK].alias(STOCK)))
    previous = F.last(stock, ignorenulls=True).over(section.rowsBetween(Window.unboundedPreceding, -1))[STOCK]
    figures = {c: F.col("fresh")[c] for c in (*FLOWS, STOCK)}
    figures |= {"beginning_subs": previous, "net_gain": figures["new_subscriptions"] - figures["total_disconnects"]}
    rolled = F.when(F.col("fresh").isNotNull(), F.struct(*[figures[c].alias(c) for c in METRIC_COLUMNS]))
    versions = periods.withColumn("anew", anew).select(*PERIOD, "old", F.when(F.col("anew"), rolled).otherwise(F.col("old")).alias("now"))
    return versions.select(*PERIOD, "now.*", F.col("now").isNotNull().alias("reported"), (~F.col("now").eqNullSafe(F.col("old"))).alias("changed"))
