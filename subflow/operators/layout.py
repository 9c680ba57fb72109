"""Report layouts and labels: long metric rows, matrices, sheets and sections.

All layouts start from the period table (one row per grain, section, year and
period) and only reshape it: nine metric rows per report row, labelled and
ordered; section keys, titles and sheet names; the section order on a sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import check_grain
from subflow.operators import ordering
from subflow.schema import (
    METRICS,
    REPORT_KEYS,
    SHEET_NAMES,
    TOTAL_KEY,
    TOTAL_TITLE,
)


def sheet_name(grain: Column) -> Column:
    """'Weekly Report', 'Monthly Report' or 'Quarterly Report' for a grain."""
    return F.create_map(*[F.lit(x) for kv in SHEET_NAMES.items() for x in kv])[grain]


def section_title(is_total: Column, market: Column) -> Column:
    """The market, or 'Aggregate' for the total section."""
    return F.when(is_total, F.lit(TOTAL_TITLE)).otherwise(market)


def section_key(is_total: Column, market: Column, grain: Column) -> Column:
    """Market text followed by the grain, 'aggregate' for the total: a label only."""
    return F.concat(F.when(is_total, F.lit(TOTAL_KEY)).otherwise(market), grain)


GRAIN_ORDER = {"week": 1, "month": 2, "quarter": 3}


def select_sections(report: DataFrame, grain: str | None = None, market: str | None = None,
                    total: bool | None = None) -> DataFrame:
    """Sections of a report by grain, by total or market (exact text), or both."""
    out = report
    if grain is not None:
        out = out.where(F.col("grain") == check_grain(grain))
    if total is not None:
        out = out.where(F.col("is_total") == F.lit(total))
    if market is not None:
        out = out.where(~F.col("is_total") & (F.col("market") == F.lit(market)))
    return out


def in_report_order(report: DataFrame) -> DataFrame:
    """Rows in publishing order: grain, the total first, markets by code point, then periods."""
    grain_rank = F.create_map(*[F.lit(x) for kv in GRAIN_ORDER.items() for x in kv])[F.col("grain")]
    return report.orderBy(grain_rank, F.desc("is_total"), F.asc("market"), "year", "period")


def metric_rows(report: DataFrame, keys=REPORT_KEYS) -> DataFrame:
    """Nine rows per report row, one per metric, null values kept."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("metric_order"),
                F.lit(label).alias("metric"),
                F.col(col).cast("bigint").alias("value"),
            )
            for i, (col, label) in enumerate(METRICS, start=1)
        ]
    )
    return report.select(*keys, F.inline(entries))


def sections(report: DataFrame) -> DataFrame:
    """Distinct (grain, is_total, market) sections present in a report."""
    return report.select("grain", "is_total", "market").distinct()


def section_labels(report: DataFrame) -> DataFrame:
    """Section key, title and sheet of each section of a report."""
    s = sections(report)
    return s.select(
        "grain", "is_total", "market",
        section_key(F.col("is_total"), F.col("market"), F.col("grain")).alias("section_key"),
        section_title(F.col("is_total"), F.col("market")).alias("title"),
        sheet_name(F.col("grain")).alias("sheet"),
    )


def section_positions(report: DataFrame, first: int = 1) -> DataFrame:
    """Position of each section on its sheet: the total first, then markets by code point.

    Binary string order is code-point order, so 'Zion' sorts before 'austin'
    and a leading space sorts first. Positions are computed over range
    partitions (see :mod:`subflow.operators.ordering`), so a sheet with
    millions of markets is not ranked by a single task.
    """
    order = [F.desc("is_total"), F.asc("market")]
    return ordering.positions(sections(report), "grain", order, first=first).select(
        "grain", "is_total", "market", "position"
    )


def inventory(report: DataFrame) -> DataFrame:
    """Sections, report rows and distinct periods per grain."""
    return report.groupBy("grain").agg(
        # Distinct markets skip the total, whose market is null; add it back.
        (F.count_distinct("market") + F.max(F.col("is_total").cast("int")))
        .cast("bigint").alias("sections"),
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("year", "period").alias("periods"),
    )


def sheets(report: DataFrame) -> DataFrame:
    """The sheet layout: sheet, section order and title, nine metric rows per period.

    Section positions (one row per section) are joined to the report rows
    before they are multiplied by nine, so the join moves the fewest rows.
    """
    positions = section_positions(report, first=0)
    placed = report.join(
        positions,
        (report["grain"] == positions["grain"])
        & (report["is_total"] == positions["is_total"])
        & report["market"].eqNullSafe(positions["market"]),
        "inner",
    ).select(report["*"], positions["position"].alias("section_order"))
    long = metric_rows(placed, keys=list(REPORT_KEYS) + ["section_order"])
    return long.select(
        sheet_name(F.col("grain")).alias("sheet"),
        "section_order",
        section_title(F.col("is_total"), F.col("market")).alias("section"),
        "is_total", "market", "year", "period", "metric_order", "metric", "value",
    )


def period_column(year: int, period: int) -> str:
    return f"{year:04d}_{period:02d}"


def matrix(report: DataFrame, grain: str, year: int) -> DataFrame:
    """One grain and year as a matrix: a row per section and metric, a column per period.

    The period columns are known from the calendar, so the pivot needs no
    extra job to discover them, and a period a section lacks stays null.
    """
    check_grain(grain)
    n = {"week": 53, "month": 12, "quarter": 4}[grain]
    first = 1
    cols = [period_column(year, p) for p in range(first, n + 1)]
    rows = report.where((F.col("grain") == grain) & (F.col("year") == year))
    long = metric_rows(rows).withColumn(
        "period_key", F.format_string("%04d_%02d", F.col("year"), F.col("period"))
    )
    return (
        long.groupBy("is_total", "market", "metric_order", "metric")
        .pivot("period_key", cols)
        .agg(F.first("value"))
    )


def reconciliation(report: DataFrame) -> DataFrame:
    """Each reported total period beside the sum of its market sections."""
    tot = F.col("is_total")
    agg = report.groupBy("grain", "year", "period").agg(
        F.count(F.when(tot, F.lit(1))).alias("_totals"),
        F.max(F.when(tot, F.col("new_subscriptions"))).alias("total_new_subscriptions"),
        F.sum(F.when(~tot, F.col("new_subscriptions"))).alias("market_new_subscriptions"),
        F.max(F.when(tot, F.col("total_subscribers"))).alias("total_ending"),
        F.sum(F.when(~tot, F.col("total_subscribers"))).alias("market_ending"),
    )
    return agg.where(F.col("_totals") > 0).select(
        "grain", "year", "period",
        "total_new_subscriptions", "market_new_subscriptions",
        (F.col("total_new_subscriptions") - F.col("market_new_subscriptions")).alias("new_gap"),
        "total_ending", "market_ending",
        (F.col("total_ending") - F.col("market_ending")).alias("ending_gap"),
    )


def balance_breaks(report: DataFrame) -> DataFrame:
    """Monthly and quarterly rows where beginning plus net gain is not ending."""
    gap = F.col("total_subscribers") - (F.col("beginning_subs") + F.col("net_gain"))
    rows = report.where(F.col("grain").isin("month", "quarter"))
    return rows.select(
        "grain", "is_total", "market", "year", "period",
        "beginning_subs", "net_gain", "total_subscribers", gap.alias("gap"),
    ).where(F.col("gap") != 0)


def week_labels(weekly: DataFrame, section_cols=("market", "year")) -> DataFrame:
    """Label reported weeks 'Week 1' to 'Week N' in week order within each section."""
    w = Window.partitionBy(*section_cols).orderBy("period")
    return weekly.select(
        "*",
        F.lpad(F.col("period").cast("string"), 2, "0").alias("week"),
        F.format_string("Week %d", F.row_number().over(w)).alias("label"),
    )
