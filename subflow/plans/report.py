"""Report jobs over a folder of tables: each takes (spark, base_dir).

``base_dir`` is a folder holding ``activity.parquet`` and the other tables.
Jobs whose output is a published table write it under the session's shared
checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.functions.calendar import before_year, check_grain, parse_year
from subflow.operators import comparison, layout, rates, regions, supplied_stock
from subflow.operators import rollforward as rf
from subflow.schema import FLOWS, METRIC_COLUMNS
from subflow.session import run_folder, write_and_reload
from subflow.sources.activity import activity_table, read_checked, regions_table
from subflow.sources.workbook_files import with_content, write_workbooks

DEFAULT_MARKET = "Harborview Metro"


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report table partitioned by grain and read it back."""
    return write_and_reload(report, path, partition_by=["grain"])


def full_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every market and the total by week, month and quarter, written by grain."""
    report = rf.full_report(activity_table(spark, base_dir))
    return write_report(report, out_path or run_folder(spark, "full_report"))


def rollforward_year(spark: SparkSession, base_dir: str, year=2020) -> DataFrame:
    """The full report over one calendar year's rows only."""
    return rf.full_report(activity_table(spark, base_dir), year=year)


def report_every_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year-filtered report for every year at once, each year restarted."""
    return rf.full_report(activity_table(spark, base_dir), restart_each_year=True)


def stored_periods(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Period statistics of every section, written once for jobs that branch on them."""
    periods = rf.section_periods(activity_table(spark, base_dir))
    return write_and_reload(periods, run_folder(spark, job) + "/periods")


def full_report_all_market_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report with market sections showing all-market flows."""
    return rf.shipped_report(stored_periods(spark, base_dir, "full_report_all_market_flows"))


def report_section_as_shipped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every market section with all-market flows beside its own stock."""
    return rf.shipped_markets(stored_periods(spark, base_dir, "report_section_as_shipped"))


def report_section(spark: SparkSession, base_dir: str, grain: str = "month",
                   market: str | None = DEFAULT_MARKET, year=2019) -> DataFrame:
    """One section for one grain, market (None for the total) and optional year."""
    check_grain(grain)
    return rf.section(activity_table(spark, base_dir), grain, market, year)


def _total_section(spark: SparkSession, base_dir: str, grain: str) -> DataFrame:
    report = rf.roll_forward(
        rf.section_periods(activity_table(spark, base_dir), grain, include_markets=False)
    )
    return report.select("year", "period", *METRIC_COLUMNS)


def rollforward_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly total section."""
    return _total_section(spark, base_dir, "week")


def rollforward_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly total section."""
    return _total_section(spark, base_dir, "month")


def rollforward_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarterly total section."""
    return _total_section(spark, base_dir, "quarter")


def rollforward_market(spark: SparkSession, base_dir: str, grain: str = "month") -> DataFrame:
    """Every market section at one grain, each from its own rows only."""
    periods = rf.section_periods(activity_table(spark, base_dir), grain, include_total=False)
    return rf.roll_forward(periods).select("market", "year", "period", *METRIC_COLUMNS)


def ending_stock_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each market's closing-day stock per grain and period."""
    periods = rf.section_periods(activity_table(spark, base_dir), include_total=False)
    return periods.where(F.col("closing_rows") > 0).select(
        "grain", "market", "year", "period", "total_subscribers",
        F.col("closing_rows").alias("rows"),
    )


def ending_stock_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market closing-day stock per grain and period."""
    periods = rf.section_periods(activity_table(spark, base_dir), include_markets=False)
    return periods.where(F.col("closing_rows") > 0).select(
        "grain", "year", "period", "total_subscribers",
        F.col("closing_markets").alias("markets"),
    )


def _period_flows(spark: SparkSession, base_dir: str, grain: str) -> DataFrame:
    periods = rf.section_periods(activity_table(spark, base_dir), grain, include_markets=False)
    return periods.select(
        "year", "period", *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"),
    )


def period_flows_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market flows per Sunday-based week, week 0 and unclosed weeks included."""
    return _period_flows(spark, base_dir, "week")


def period_flows_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market flows per calendar month, closed or not."""
    return _period_flows(spark, base_dir, "month")


def period_flows_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-market flows per calendar quarter, closed or not."""
    return _period_flows(spark, base_dir, "quarter")


def unclosed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods with rows but no closing-day row, which the report leaves out."""
    periods = rf.section_periods(activity_table(spark, base_dir))
    return periods.where(F.col("closing_rows") == 0).select(
        "grain", "is_total", "market", "year", "period", "rows",
        "new_subscriptions", "total_disconnects", "last_day",
    )



def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rf.full_report(activity_table(spark, base_dir))


def report_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report as nine labelled metric rows per report row."""
    return layout.metric_rows(_report(spark, base_dir))


def report_matrix(spark: SparkSession, base_dir: str, grain: str = "quarter", year=2020) -> DataFrame:
    """One grain and year as a section-by-metric matrix with a column per period."""
    year = parse_year(year)
    # Earlier rows are read for the first period's beginning stock, later ones never.
    activity = activity_table(spark, base_dir)
    return layout.matrix(rf.full_report(activity.where(before_year(activity, "activity_date", year + 1)), grain), grain, year)


def section_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each section on its sheet: total first, then markets."""
    return layout.section_positions(_report(spark, base_dir), first=1)


def section_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Section key, title and sheet of every report section."""
    return layout.section_labels(_report(spark, base_dir))


def section_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sections, report rows and periods per grain."""
    return layout.inventory(_report(spark, base_dir))


def write_sheets(report: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write a report in its sheet layout, partitioned by sheet, and read it back.

    Sort keys (section_order, year, period, metric_order) are columns, so a
    reader restores the sheet order with one sort.
    """
    # The layout reads the report twice (section order and rows): write it once.
    report = write_and_reload(report, folder + "_report")
    return write_and_reload(layout.sheets(report), folder, partition_by=["sheet"], fmt=fmt)


def report_sheets(spark: SparkSession, base_dir: str, out_path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """The published sheet layout, written partitioned by sheet (Parquet or CSV)."""
    return write_sheets(_report(spark, base_dir), out_path or run_folder(spark, "report_sheets"), fmt)


def market_workbooks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report as spreadsheet files, one for the total and one per market, with their content."""
    folder = out_dir or run_folder(spark, "market_workbooks")
    index = write_and_reload(write_workbooks(_report(spark, base_dir), f"{folder}/files"), f"{folder}/index")
    return with_content(index, f"{folder}/files")


def market_total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reported total period beside the sum of its market sections."""
    return layout.reconciliation(_report(spark, base_dir))


def stock_balance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and quarterly rows whose stock does not balance."""
    return layout.balance_breaks(rf.full_report(activity_table(spark, base_dir), ("month", "quarter")))


WEEKLY_LABELLED = ("week", "label") + METRIC_COLUMNS


def weekly_labelled_report(spark: SparkSession, base_dir: str, market: str = DEFAULT_MARKET,
                           year=2017) -> DataFrame:
    """One market's weeks of one year labelled Week 1 to Week N."""
    weekly = rf.section(activity_table(spark, base_dir), "week", market, year)
    return layout.week_labels(weekly, section_cols=()).select(*WEEKLY_LABELLED)


def weekly_labelled_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled weekly report of every market and year in one job.

    Beginning stock and labels restart in each market and year; both windows
    share the (market, year) partitioning, so they run after one exchange.
    """
    periods = rf.section_periods(activity_table(spark, base_dir), "week", include_total=False)
    weekly = rf.roll_forward(periods, section_cols=["market"], restart_each_year=True)
    return layout.week_labels(weekly, section_cols=("market", "year")).select(
        "market", "year", *WEEKLY_LABELLED
    )


def monthly_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly disconnect, connect and growth rates of every section."""
    return rates.monthly_rates(rf.full_report(activity_table(spark, base_dir), "month"))


def install_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Self-install share of connects per section and quarter, closed or not."""
    return rates.install_mix(rf.section_periods(activity_table(spark, base_dir), "quarter"))


def supplied_stock_report(spark: SparkSession, base_dir: str, stock_path: str | None = None) -> DataFrame:
    """The report against a stock table, by default the latest known stock, unfinished periods included.

    ``stock_path`` names a Parquet table with grain, is_total, market, year, period and total_subscribers.
    """
    periods = supplied_stock.known_stock_periods(activity_table(spark, base_dir))
    stock = read_checked(spark, stock_path, supplied_stock.STOCK_SCHEMA) if stock_path else None
    return supplied_stock.report_from_stock(periods, stock)


def year_over_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row beside the same period of the year before, with subscriber growth."""
    return comparison.year_over_year(_report(spark, base_dir))


def region_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The report by region and official market name beside the total, written by grain."""
    report = regions.region_report(activity_table(spark, base_dir), regions_table(spark, base_dir))
    return write_report(report, out_path or run_folder(spark, "region_report"))
