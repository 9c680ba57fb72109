"""Activity jobs over a folder of tables: each takes (spark, base_dir).

Slices, lists, profiles, data-quality checks, series analyses and estimates.
Jobs whose purpose is a written table (the typed load, the detail export)
write it under the session's shared checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subflow.functions.calendar import day_of, with_calendar
from subflow.operators import activity as act
from subflow.operators import bridge, estimates, outliers, quality, regions, series
from subflow.operators import rollforward as rf
from subflow.schema import METRIC_COLUMNS
from subflow.session import run_folder, write_and_reload
from subflow.sources.activity import activity_table, regions_table, write_detail, write_typed_activity

DEFAULT_MARKET = "Harborview Metro"


def calendar_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every activity row with its ten calendar columns."""
    return with_calendar(activity_table(spark, base_dir))


def activity_slice(spark: SparkSession, base_dir: str, market: str | None = DEFAULT_MARKET,
                   year=2019) -> DataFrame:
    """Rows of one market and one calendar year."""
    return act.slice_rows(activity_table(spark, base_dir), market, year)


def market_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct markets with their row counts."""
    return act.market_list(activity_table(spark, base_dir))


def market_list_for_year(spark: SparkSession, base_dir: str, year=2020) -> DataFrame:
    """Markets active in one calendar year with their first and last day."""
    return act.market_list_for_year(activity_table(spark, base_dir), year)


def activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, date range and distinct markets of the activity table."""
    return act.profile(activity_table(spark, base_dir))


def activity_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five rows in date and market order."""
    return act.preview(activity_table(spark, base_dir), 5)


def closing_rows_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on Sundays, where weekly ending stock is read."""
    return act.closing_rows(activity_table(spark, base_dir), "week")


def closing_rows_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on the last day of their month."""
    return act.closing_rows(activity_table(spark, base_dir), "month")


def closing_rows_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on 31 March, 30 June, 30 September or 31 December."""
    return act.closing_rows(activity_table(spark, base_dir), "quarter")


def weekly_flows_market_year(spark: SparkSession, base_dir: str, market: str = DEFAULT_MARKET,
                             year=2017) -> DataFrame:
    """One market's summed flows per week of one year."""
    return act.weekly_flows(activity_table(spark, base_dir), market, year)


def activity_load(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the typed activity table (day as a date) partitioned by year."""
    df = activity_table(spark, base_dir)
    return write_typed_activity(df, out_path or run_folder(spark, "activity_load"))


def detail_export(spark: SparkSession, base_dir: str, market: str = DEFAULT_MARKET, year=2017,
                  out_path: str | None = None) -> DataFrame:
    """Write one market's rows of one year with their calendar columns."""
    rows = act.slice_rows(activity_table(spark, base_dir), market, year)
    return write_detail(rows, out_path or run_folder(spark, "detail_export"))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every activity column."""
    return quality.null_audit(activity_table(spark, base_dir))


def flow_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose connect or disconnect totals disagree with their parts."""
    return quality.flow_consistency(activity_table(spark, base_dir))


def duplicate_activity_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market-days reported by more than one row."""
    return quality.duplicate_days(activity_table(spark, base_dir))


def repeated_activity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored more than once, identical in every column."""
    return quality.repeated_rows(activity_table(spark, base_dir))


def late_activity_rows(spark: SparkSession, base_dir: str, allowed_hours: int = 48) -> DataFrame:
    """Rows loaded later than the allowed delay after their day began."""
    return quality.late_rows(activity_table(spark, base_dir), allowed_hours)


def market_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market texts that differ only in case, spacing or Unicode form."""
    return quality.name_variants(activity_table(spark, base_dir))


def week_zero_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flows before each year's first Sunday, which no weekly column shows."""
    return quality.week_zero(activity_table(spark, base_dir))


def feed_coverage(spark: SparkSession, base_dir: str, lookback_days: int = 28) -> DataFrame:
    """Market-days on which a recently reporting feed stayed silent."""
    return quality.feed_coverage(activity_table(spark, base_dir), lookback_days)


def market_lifespans(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day, days present and days missing per market."""
    return series.lifespans(activity_table(spark, base_dir))


def activity_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing days inside each market's reporting range."""
    return series.gaps(activity_table(spark, base_dir))


def stock_flow_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days where a feed's stock does not move by its own flows."""
    return series.stock_drift(activity_table(spark, base_dir))


def stock_reconstruction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stock per market feed with missing values rolled forward."""
    return series.reconstruct_stock(activity_table(spark, base_dir))


def approx_market_count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct markets per calendar year."""
    return estimates.approx_markets_by_year(activity_table(spark, base_dir))


def daily_net_gain_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each market's daily net gain."""
    return estimates.daily_net_gain_quantiles(activity_table(spark, base_dir))


def ending_subs_forecast(spark: SparkSession, base_dir: str, horizon: int = 3) -> DataFrame:
    """Each market's ending subscribers forecast for the next months."""
    periods = rf.section_periods(activity_table(spark, base_dir), "month", include_total=False)
    history = rf.roll_forward(periods).select("market", "year", "period", *METRIC_COLUMNS)
    return estimates.ending_forecast(history, horizon=horizon)


def flow_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a feed's connects or disconnects are far off their usual level."""
    return outliers.flow_outliers(activity_table(spark, base_dir))


def unmapped_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market spellings that the region table lacks, with the name and region they belong to."""
    return regions.unmapped_markets(activity_table(spark, base_dir), regions_table(spark, base_dir))


def subscriber_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """What moved total subscribers from each closing day to the next."""
    activity = activity_table(spark, base_dir)
    days = activity.where("activity_date is not null").select(day_of("activity_date").alias("day")).distinct()
    days = write_and_reload(days, run_folder(spark, "subscriber_bridge"))
    return bridge.subscriber_bridge(activity, regions_table(spark, base_dir), days)
