"""Plan shape: one scan, pushed filters, no Python in the report's hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_root
from subflow.operators import activity as act
from subflow.operators import incremental
from subflow.operators import rollforward as rf
from subflow.plans import report, restatements
from subflow.sources.activity import activity_table


def physical(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def base():
    return str(data_root() / "sf0.001")


def test_full_report_scans_once_and_stays_in_the_jvm(spark):
    plan = physical(rf.full_report(activity_table(spark, base())))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 3
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_full_report_prunes_columns(spark):
    plan = physical(rf.full_report(activity_table(spark, base())))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_slice_filters_reach_the_scan(spark):
    plan = physical(act.slice_rows(activity_table(spark, base()), "Harborview Metro", 2019))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "EqualTo(market,Harborview Metro)" in pushed
    assert "GreaterThanOrEqual(activity_date" in pushed and "LessThan(activity_date" in pushed


def test_year_filtered_report_pushes_the_year(spark):
    plan = physical(rf.full_report(activity_table(spark, base()), year=2020))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThanOrEqual(activity_date" in pushed


def test_matrix_reads_no_later_years_and_one_grain(spark):
    plan = physical(report.report_matrix(spark, base(), "quarter", 2020))
    assert "LessThan(activity_date,2021-01-01T00:00)" in plan.split("PushedFilters:")[1].split("]")[0]


def test_restated_report_joins_only_rows_that_updates_concern(spark, scratch):
    """With joins left to sorting, all activity is aggregated first or filtered by key before any shuffle."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        activity, changes = restatements.stored_changes(spark, base(), scratch)
        plan = physical(incremental.section_stats(activity.withColumn("sign", F.lit(1)).unionByName(changes)))
    finally:
        spark.conf.set(threshold, before)
    lines = plan.split("\n")
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert len(joins) == 1
    # The join's larger side is what the broadcast key filter lets through.
    side = "\n".join(lines[joins[0]:])
    assert side.index("BroadcastHashJoin") < side.index("FileScan parquet")
    assert "Exchange" not in side[side.index("BroadcastHashJoin"):side.index("FileScan parquet")]
