"""Output schema of every job: column names, order and types."""

from __future__ import annotations

import pytest

from conftest import data_root
from subflow.plans.catalog import JOBS

SCHEMAS = {
    "full_report": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "rollforward_year": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "report_every_year": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "full_report_all_market_flows": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "report_section_as_shipped": (
        "grain string, market string, year int, period int, beginning_subs bigint, "
        "new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "report_section": (
        "year int, period int, beginning_subs bigint, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "rollforward_week": (
        "year int, period int, beginning_subs bigint, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "rollforward_month": (
        "year int, period int, beginning_subs bigint, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "rollforward_quarter": (
        "year int, period int, beginning_subs bigint, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "rollforward_market": (
        "market string, year int, period int, beginning_subs bigint, new_subscriptions bigint, "
        "self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint, net_gain bigint, total_subscribers "
        "bigint"
    ),
    "ending_stock_market": (
        "grain string, market string, year int, period int, total_subscribers bigint, rows bigint"
    ),
    "ending_stock_total": (
        "grain string, year int, period int, total_subscribers bigint, markets bigint"
    ),
    "period_flows_week": (
        "year int, period int, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, net_gain bigint"
    ),
    "period_flows_month": (
        "year int, period int, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, net_gain bigint"
    ),
    "period_flows_quarter": (
        "year int, period int, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, net_gain bigint"
    ),
    "unclosed_periods": (
        "grain string, is_total boolean, market string, year int, period int, rows bigint, "
        "new_subscriptions bigint, total_disconnects bigint, last_day date"
    ),
    "report_long": (
        "grain string, is_total boolean, market string, year int, period int, metric_order int, "
        "metric string, value bigint"
    ),
    "report_matrix": (
        "is_total boolean, market string, metric_order int, metric string, 2020_01 bigint, "
        "2020_02 bigint, 2020_03 bigint, 2020_04 bigint"
    ),
    "section_order": "grain string, is_total boolean, market string, position int",
    "section_keys": (
        "grain string, is_total boolean, market string, section_key string, title string, sheet "
        "string"
    ),
    "section_inventory": "grain string, sections bigint, report_rows bigint, periods bigint",
    "report_sheets": (
        "sheet string, section_order int, section string, is_total boolean, market string, year "
        "int, period int, metric_order int, metric string, value bigint"
    ),
    "market_total_reconciliation": (
        "grain string, year int, period int, total_new_subscriptions bigint, "
        "market_new_subscriptions bigint, new_gap bigint, total_ending bigint, market_ending "
        "bigint, ending_gap bigint"
    ),
    "stock_balance_check": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, net_gain bigint, total_subscribers bigint, gap bigint"
    ),
    "weekly_labelled_report": (
        "week string, label string, beginning_subs bigint, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "weekly_labelled_all": (
        "market string, year int, week string, label string, beginning_subs bigint, "
        "new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "monthly_churn_rate": (
        "is_total boolean, market string, year int, month int, beginning_subs bigint, "
        "new_subscriptions bigint, total_disconnects bigint, net_gain bigint, churn_rate double, "
        "connect_rate double, growth_rate double"
    ),
    "install_mix": (
        "is_total boolean, market string, year int, quarter int, self_install bigint, "
        "professional_install bigint, self_share double"
    ),
    "calendar_columns": (
        "activity_date timestamp_ntz, market string, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, total_subscribers bigint, feed string, loaded_at "
        "timestamp_ntz, date date, year int, month int, week string, dom int, day int, last_dom "
        "int, is_last_dom int, quarter int, is_last_day_of_quarter int"
    ),
    "activity_slice": (
        "activity_date timestamp_ntz, market string, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, total_subscribers bigint, feed string, loaded_at "
        "timestamp_ntz"
    ),
    "market_list": "market string, rows bigint",
    "market_list_for_year": "market string, first_day date, last_day date",
    "activity_profile": (
        "rows bigint, columns int, earliest_day date, latest_day date, markets bigint"
    ),
    "activity_preview": (
        "position int, activity_date timestamp_ntz, market string, new_subscriptions bigint, "
        "self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint, total_subscribers bigint, feed string, "
        "loaded_at timestamp_ntz"
    ),
    "closing_rows_week": (
        "activity_date timestamp_ntz, market string, total_subscribers bigint, feed string, "
        "loaded_at timestamp_ntz, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, year int, period int"
    ),
    "closing_rows_month": (
        "activity_date timestamp_ntz, market string, total_subscribers bigint, feed string, "
        "loaded_at timestamp_ntz, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, year int, period int"
    ),
    "closing_rows_quarter": (
        "activity_date timestamp_ntz, market string, total_subscribers bigint, feed string, "
        "loaded_at timestamp_ntz, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, year int, period int"
    ),
    "weekly_flows_market_year": (
        "week string, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint"
    ),
    "activity_load": (
        "activity_date date, market string, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, total_subscribers bigint, feed string, loaded_at timestamp_ntz"
    ),
    "detail_export": (
        "activity_date timestamp_ntz, market string, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, total_subscribers bigint, feed string, loaded_at "
        "timestamp_ntz, date date, year int, month int, week string, dom int, day int, last_dom "
        "int, is_last_dom int, quarter int, is_last_day_of_quarter int"
    ),
    "null_audit": "column string, nulls bigint, rows bigint",
    "flow_consistency_check": (
        "activity_date timestamp_ntz, market string, feed string, new_subscriptions bigint, "
        "self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint, connect_gap bigint, disconnect_gap "
        "bigint"
    ),
    "duplicate_activity_days": (
        "market string, day date, rows bigint, feeds bigint, exact_repeats bigint, "
        "total_subscribers bigint"
    ),
    "repeated_activity_rows": (
        "activity_date timestamp_ntz, market string, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, total_subscribers bigint, feed string, loaded_at "
        "timestamp_ntz, copies bigint"
    ),
    "late_activity_rows": (
        "activity_date timestamp_ntz, market string, feed string, loaded_at timestamp_ntz, "
        "delay_hours bigint"
    ),
    "market_name_variants": "canonical string, market string, rows bigint, variants bigint",
    "week_zero_flows": (
        "is_total boolean, market string, year int, days bigint, new_subscriptions bigint, "
        "self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint"
    ),
    "feed_coverage": (
        "market string, day date, feeds_present bigint, feeds_expected bigint, silent_feeds "
        "array<string>"
    ),
    "market_lifespans": (
        "market string, first_day date, last_day date, days_present bigint, days_missing bigint, "
        "rows bigint"
    ),
    "activity_gaps": "market string, gap_start date, gap_end date, gap_days int",
    "stock_flow_drift": "market string, feed string, day date, drift bigint",
    "stock_reconstruction": (
        "market string, feed string, day date, stock bigint, reconstructed boolean"
    ),
    "approx_market_count_by_year": "year int, markets_estimate double",
    "daily_net_gain_quantiles": "market string, days bigint, p50 double, p90 double",
    "ending_subs_forecast": (
        "market string, year int, month int, horizon int, forecast_subscribers double, "
        "monthly_trend double, last_ending bigint, months_used int, last_reported date"
    ),
    "request_validation": "request_id bigint, valid boolean, reason string",
    "requested_sections": (
        "request_id bigint, year int, period int, beginning_subs bigint, new_subscriptions "
        "bigint, self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint, net_gain bigint, total_subscribers "
        "bigint"
    ),
    "activity_merge": (
        "activity_date timestamp_ntz, market string, new_subscriptions bigint, self_install "
        "bigint, professional_install bigint, total_disconnects bigint, post_install_returns "
        "bigint, disconnects bigint, total_subscribers bigint, feed string, loaded_at "
        "timestamp_ntz"
    ),
    "merged_full_report": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "report_restatement_diff": (
        "grain string, is_total boolean, market string, year int, period int, status string, "
        "before_net_gain bigint, after_net_gain bigint, before_total_subscribers bigint, "
        "after_total_subscribers bigint"
    ),
    "incremental_report_refresh": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "workbook_inventory": (
        "path string, status string, first_sheet string, date_system int, data_rows int, "
        "missing_columns array<string>"
    ),
    "workbook_ingest": (
        "path string, row_number int, activity_date timestamp_ntz, market string, "
        "new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, "
        "total_subscribers bigint"
    ),
    "streaming_activity_ingest": (
        "activity_date date, market string, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, total_subscribers bigint, feed string, loaded_at timestamp_ntz"
    ),
    "streaming_period_flows": (
        "grain string, is_total boolean, market string, year int, period int, rows bigint, "
        "new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint"
    ),
    "streaming_rollforward": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "streaming_monthly_flows_watermark": (
        "is_total boolean, market string, year int, month int, new_subscriptions bigint, "
        "self_install bigint, professional_install bigint, total_disconnects bigint, "
        "post_install_returns bigint, disconnects bigint, dropped_rows bigint"
    ),
    "streaming_workbook_ingest": (
        "path string, row_number int, activity_date timestamp_ntz, market string, "
        "new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, "
        "total_subscribers bigint"
    ),
    "supplied_stock_report": (
        "grain string, is_total boolean, market string, year int, period int, beginning_subs "
        "bigint, new_subscriptions bigint, self_install bigint, professional_install bigint, "
        "total_disconnects bigint, post_install_returns bigint, disconnects bigint, net_gain "
        "bigint, total_subscribers bigint"
    ),
    "year_over_year_report": (
        "grain string, is_total boolean, market string, year int, period int, new_subscriptions"
        " bigint, prior_new_subscriptions bigint, total_disconnects bigint, "
        "prior_total_disconnects bigint, net_gain bigint, prior_net_gain bigint, "
        "total_subscribers bigint, prior_total_subscribers bigint, subscriber_growth double"
    ),
    "region_report": (
        "grain string, level string, region string, market string, year int, period int, "
        "beginning_subs bigint, new_subscriptions bigint, self_install bigint, "
        "professional_install bigint, total_disconnects bigint, post_install_returns bigint, "
        "disconnects bigint, net_gain bigint, total_subscribers bigint"
    ),
    "market_workbooks": (
        "is_total boolean, market string, weeks int, months int, quarters int, content binary"
    ),
    "flow_outliers": (
        "market string, feed string, day date, metric string, value bigint, usual double, "
        "spread double"
    ),
    "unmapped_markets": (
        "market string, canonical string, rows bigint, candidates bigint, proposed_name string,"
        " proposed_region string"
    ),
    "subscriber_bridge": (
        "grain string, year int, period int, beginning_subs bigint, connects bigint, "
        "disconnects bigint, joined_subs bigint, left_subs bigint, repeated_subs bigint, "
        "unexplained bigint, total_subscribers bigint"
    ),
    "report_revisions": (
        "cutoff date, is_total boolean, market string, year int, period int, status string, "
        "new_subscriptions bigint, total_disconnects bigint, total_subscribers bigint"
    ),
    "closed_month_ledger": (
        "is_total boolean, market string, year int, month int, metric string, booked bigint, "
        "adjustment bigint"
    ),
    "workbook_report": (
        "sheet string, section_order int, section string, is_total boolean, market string, year"
        " int, period int, metric_order int, metric string, value bigint"
    ),
}


def test_every_job_has_a_schema():
    assert set(SCHEMAS) == set(JOBS)


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, name):
    df = JOBS[name](spark, str(data_root() / "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
