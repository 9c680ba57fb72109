"""Every job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subflow.plans import activity, report, requests, restatements, streams, workbooks

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # The roll-forward report and its sections.
    "full_report": report.full_report,
    "rollforward_year": report.rollforward_year,
    "report_every_year": report.report_every_year,
    "full_report_all_market_flows": report.full_report_all_market_flows,
    "report_section_as_shipped": report.report_section_as_shipped,
    "report_section": report.report_section,
    "rollforward_week": report.rollforward_week,
    "rollforward_month": report.rollforward_month,
    "rollforward_quarter": report.rollforward_quarter,
    "rollforward_market": report.rollforward_market,
    "ending_stock_market": report.ending_stock_market,
    "ending_stock_total": report.ending_stock_total,
    "period_flows_week": report.period_flows_week,
    "period_flows_month": report.period_flows_month,
    "period_flows_quarter": report.period_flows_quarter,
    "unclosed_periods": report.unclosed_periods,
    # Layouts and labels.
    "report_long": report.report_long,
    "report_matrix": report.report_matrix,
    "section_order": report.section_order,
    "section_keys": report.section_keys,
    "section_inventory": report.section_inventory,
    "report_sheets": report.report_sheets,
    "market_total_reconciliation": report.market_total_reconciliation,
    "stock_balance_check": report.stock_balance_check,
    "weekly_labelled_report": report.weekly_labelled_report,
    "weekly_labelled_all": report.weekly_labelled_all,
    "monthly_churn_rate": report.monthly_churn_rate,
    "install_mix": report.install_mix,
    "supplied_stock_report": report.supplied_stock_report,
    "year_over_year_report": report.year_over_year_report,
    "region_report": report.region_report,
    "market_workbooks": report.market_workbooks,
    # Activity views, checks and estimates.
    "calendar_columns": activity.calendar_columns,
    "activity_slice": activity.activity_slice,
    "market_list": activity.market_list,
    "market_list_for_year": activity.market_list_for_year,
    "activity_profile": activity.activity_profile,
    "activity_preview": activity.activity_preview,
    "closing_rows_week": activity.closing_rows_week,
    "closing_rows_month": activity.closing_rows_month,
    "closing_rows_quarter": activity.closing_rows_quarter,
    "weekly_flows_market_year": activity.weekly_flows_market_year,
    "activity_load": activity.activity_load,
    "detail_export": activity.detail_export,
    "null_audit": activity.null_audit,
    "flow_consistency_check": activity.flow_consistency_check,
    "duplicate_activity_days": activity.duplicate_activity_days,
    "repeated_activity_rows": activity.repeated_activity_rows,
    "late_activity_rows": activity.late_activity_rows,
    "market_name_variants": activity.market_name_variants,
    "week_zero_flows": activity.week_zero_flows,
    "feed_coverage": activity.feed_coverage,
    "market_lifespans": activity.market_lifespans,
    "activity_gaps": activity.activity_gaps,
    "stock_flow_drift": activity.stock_flow_drift,
    "stock_reconstruction": activity.stock_reconstruction,
    "approx_market_count_by_year": activity.approx_market_count_by_year,
    "daily_net_gain_quantiles": activity.daily_net_gain_quantiles,
    "ending_subs_forecast": activity.ending_subs_forecast,
    "flow_outliers": activity.flow_outliers,
    "unmapped_markets": activity.unmapped_markets,
    "subscriber_bridge": activity.subscriber_bridge,
    # Requests.
    "request_validation": requests.request_validation,
    "requested_sections": requests.requested_sections,
    # Restatements.
    "activity_merge": restatements.activity_merge,
    "merged_full_report": restatements.merged_full_report,
    "report_restatement_diff": restatements.report_restatement_diff,
    "incremental_report_refresh": restatements.incremental_report_refresh,
    "report_revisions": restatements.report_revisions,
    "closed_month_ledger": restatements.closed_month_ledger,
    # Workbooks.
    "workbook_inventory": workbooks.workbook_inventory,
    "workbook_ingest": workbooks.workbook_ingest,
    "workbook_report": workbooks.workbook_report,
    # Streams.
    "streaming_activity_ingest": streams.streaming_activity_ingest,
    "streaming_period_flows": streams.streaming_period_flows,
    "streaming_rollforward": streams.streaming_rollforward,
    "streaming_monthly_flows_watermark": streams.streaming_monthly_flows_watermark,
    "streaming_workbook_ingest": streams.streaming_workbook_ingest,
}
