"""Sources and sinks: checked schemas, typed load, CSV input and partitioned outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from helpers import activity_frame
from subflow.schema import ACTIVITY_SCHEMA
from subflow.session import OPEN_FILES, OPEN_FILES_CONF
from subflow.sources.activity import (
    SchemaMismatch,
    read_activity,
    to_typed,
    write_detail,
    write_typed_activity,
)

# Made up for the test, with an outer space in a market name and null values.
ROWS = [
    (dt.date(2019, 12, 31), "Atlanta", 1, 1, 0, 0, 0, 0, 10),
    (dt.datetime(2020, 1, 1, 13, 30), "Atlanta", 2, 1, 1, 1, 0, 1, 11),
    (dt.date(2020, 1, 1), " atlanta", None, 1, 0, 0, 0, 0, None),
    (None, "Boston", 3, 1, 2, 0, 0, 0, 5),
]


def test_missing_column_fails_before_work(spark, scratch):
    path = os.path.join(scratch, "activity.parquet")
    activity_frame(spark, ROWS).drop("total_subscribers").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="total_subscribers"):
        read_activity(spark, path)


def test_retyped_column_fails(spark, scratch):
    path = os.path.join(scratch, "activity.parquet")
    activity_frame(spark, ROWS).withColumn("self_install", F.col("self_install").cast("string")) \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch, match="self_install"):
        read_activity(spark, path)


def test_typed_load_round_trip(spark, scratch):
    df = activity_frame(spark, ROWS)
    path = os.path.join(scratch, "typed")
    out = write_typed_activity(df, path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("activity_year="))
    assert folders == ["activity_year=2019", "activity_year=2020", "activity_year=__HIVE_DEFAULT_PARTITION__"]
    assert out.schema["activity_date"].dataType.simpleString() == "date"
    got = sorted(map(tuple, out.collect()), key=str)
    want = sorted(map(tuple, to_typed(df).collect()), key=str)
    assert got == want and len(got) == len(ROWS)


def test_csv_source_with_declared_schema(spark, scratch):
    df = activity_frame(spark, ROWS)
    path = os.path.join(scratch, "csv")
    (df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_activity(spark, path, fmt="csv")
    assert back.schema == ACTIVITY_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_detail_export_writes_calendar_columns(spark, scratch):
    out = write_detail(activity_frame(spark, ROWS[:2]), os.path.join(scratch, "detail"))
    assert out.columns[-10:] == ["date", "year", "month", "week", "dom", "day", "last_dom",
                                 "is_last_dom", "quarter", "is_last_day_of_quarter"]
    assert out.count() == 2


def test_csv_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "csv")
    activity_frame(spark, ROWS).drop("market").write.option("header", "true").csv(path)
    with pytest.raises(SchemaMismatch, match="market"):
        read_activity(spark, path, fmt="csv")


def test_catalog_table_source(spark):
    activity_frame(spark, ROWS).createOrReplaceTempView("activity_view_for_test")
    back = read_activity(spark, "activity_view_for_test", fmt="table")
    assert back.schema == ACTIVITY_SCHEMA and back.count() == len(ROWS)


def test_sheets_publish_as_csv(spark, scratch):
    from conftest import data_root
    from subflow.plans import report

    base = str(data_root() / "sf0.001")
    parquet = report.report_sheets(spark, base, os.path.join(scratch, "p"))
    csv = report.report_sheets(spark, base, os.path.join(scratch, "c"), fmt="csv")
    assert sorted(f for f in os.listdir(os.path.join(scratch, "c")) if f.startswith("sheet=")) == [
        "sheet=Monthly Report", "sheet=Quarterly Report", "sheet=Weekly Report"
    ]
    assert sorted(map(tuple, csv.collect()), key=repr) == sorted(map(tuple, parquet.collect()), key=repr)


def test_typed_table_feeds_the_report(spark, scratch):
    from subflow.operators import rollforward as rf

    df = activity_frame(spark, ROWS)
    typed_path = os.path.join(scratch, "typed")
    write_typed_activity(df, typed_path)
    back = read_activity(spark, typed_path)
    assert back.schema.simpleString() == ACTIVITY_SCHEMA.simpleString()
    got = sorted(map(tuple, rf.full_report(back).collect()), key=repr)
    assert got == sorted(map(tuple, rf.full_report(df).collect()), key=repr)


def test_typed_table_is_written_without_sorting_its_rows(spark, scratch):
    def open_files():
        return TaskContext.get().getLocalProperty(OPEN_FILES_CONF)

    before = spark.conf.get(OPEN_FILES_CONF)
    rows = activity_frame(spark, [(dt.date(2019 + i % 3, 1, 1), "Atlanta", 1, 1, 0, 0, 0, 0, i) for i in range(30)])
    out = write_typed_activity(rows.withColumn("feed", F.udf(open_files)()), os.path.join(scratch, "typed"))
    assert [(r.feed, r["count"]) for r in out.groupBy("feed").count().collect()] == [(str(OPEN_FILES), 30)]
    assert spark.conf.get(OPEN_FILES_CONF) == before
