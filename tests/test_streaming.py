"""Streaming jobs over files that land in stages, stopped and restarted between them.

Each job's final table must equal the batch answer over all rows, with late
rows (old days loaded long after) landing in the last file.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import activity_frame, as_bag
from subflow.operators import rollforward as rf
from subflow.schema import FLOWS, REPORT_COLUMNS
from subflow.sources.activity import to_typed
from subflow.sources.stores import read_report
from subflow.streaming import jobs
from subflow.streaming.sources import activity_stream


def made_up_rows():
    """Daily rows of three markets over four months, with nulls, repeats and late loads.

    All made up for the test.
    """
    rng = random.Random(7)
    rows = []
    for market in ("North", "South", " North"):
        stock = 100
        day = dt.date(2021, 1, 1)
        while day <= dt.date(2021, 4, 30):
            if rng.random() < 0.9:
                new, lost = rng.randint(0, 9), rng.randint(0, 7)
                stock += new - lost
                late = rng.random() < 0.1
                loaded = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=40 if late else 1)
                value = None if rng.random() < 0.05 else new
                rows.append((day, market, value, new, 0, lost, 0, lost, stock, "feed", loaded))
            day += dt.timedelta(days=1)
    rows.append(rows[5])
    rows.append((None, "North", 1, 1, 0, 0, 0, 0, 1, "feed", dt.datetime(2021, 5, 1)))
    rows.append((dt.date(2021, 3, 31), None, 4, 4, 0, 0, 0, 0, 9, "feed", dt.datetime(2021, 4, 1)))
    return rows


def land_in_stages(rows):
    """Three files by load time; the last holds the rows loaded latest."""
    ordered = sorted(rows, key=lambda r: r[10])
    n = len(ordered)
    return [ordered[: n // 3], ordered[n // 3: 2 * n // 3], ordered[2 * n // 3:]]


def run_in_stages(spark, scratch, start):
    rows = made_up_rows()
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate(land_in_stages(rows)):
        activity_frame(spark, part).write.parquet(os.path.join(landing, f"part{i}"))
        start(activity_stream(spark, landing + "/*", max_files_per_trigger=1))
    start(activity_stream(spark, landing + "/*"))
    return activity_frame(spark, rows)


def test_ingest_exactly_once(spark, scratch):
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    allrows = run_in_stages(spark, scratch, lambda s: jobs.ingest_activity(s, table, ck))
    got = spark.read.parquet(table).drop("activity_year")
    assert as_bag(got.collect()) == as_bag(to_typed(allrows).collect())


def test_running_period_flows(spark, scratch):
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    allrows = run_in_stages(spark, scratch, lambda s: jobs.maintain_period_flows(s, log, ck))
    got = jobs.read_period_flows(spark, log)
    want = rf.section_periods(allrows).select(
        "grain", "is_total", "market", "year", "period", "rows", *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"),
    )
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_rollforward_with_late_rows(spark, scratch):
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    allrows = run_in_stages(spark, scratch, lambda s: jobs.maintain_rollforward(s, store, ck))
    got = spark.read.parquet(os.path.join(store, "report")).select(*REPORT_COLUMNS)
    assert as_bag(got.collect()) == as_bag(rf.full_report(allrows).collect())


@pytest.mark.parametrize("first_day", [dt.date(2021, 2, 1), None])
def test_rollforward_starts_before_any_period_closes(spark, scratch, first_day):
    """The first file has a Monday inside a month, or only a row without a date; all made up."""
    first = [(first_day, "North", 1, 1, 0, 0, 0, 0, 10, "feed", dt.datetime(2021, 2, 2))]
    second = [(dt.date(2021, 2, 28), "North", 2, 2, 0, 1, 0, 1, 11, "feed", dt.datetime(2021, 3, 1))]
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    activity_frame(spark, first).write.parquet(os.path.join(landing, "activity.parquet", "part0"))
    reported = []
    for rows in (None, second):
        if rows:
            activity_frame(spark, rows).write.parquet(os.path.join(landing, "activity.parquet", "part1"))
        stream = activity_stream(spark, os.path.join(landing, "activity.parquet", "*"))
        jobs.maintain_rollforward(stream, f"{work}/store", f"{work}/checkpoint")
        reported.append(read_report(spark, f"{work}/store/report").collect())
    assert reported[0] == []
    assert as_bag(reported[1]) == as_bag(rf.full_report(activity_frame(spark, first + second)).collect())


def test_open_months_are_read_with_the_closed_ones(spark, scratch):
    rows = [(dt.date(2021, 5, 3), "North", 2, 2, 0, 1, 0, 1, 11, "feed", dt.datetime(2021, 5, 4))]  # made up
    landing, log = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    activity_frame(spark, rows).write.parquet(os.path.join(landing, "part0"))
    jobs.maintain_monthly_flows(activity_stream(spark, landing + "/*"), log, os.path.join(scratch, "ck"))
    assert jobs.closed_months(spark, log).count() == 0
    assert {(r.market, r.month, r.new_subscriptions) for r in jobs.monthly_flows(spark, log).collect()} == {("North", 5, 2), (None, 5, 2)}


def test_monthly_flows_close_by_load_time(spark, scratch):
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    run_in_stages(spark, scratch, lambda s: jobs.maintain_monthly_flows(s, log, ck))
    got = {(r.is_total, r.market, r.year, r.month): r for r in jobs.closed_months(spark, log).collect()}
    rows = made_up_rows()
    clock = max(r[10] for r in rows)
    want = {}
    for r in rows:
        if r[0] is None:
            continue
        first_next = (r[0].replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        close = dt.datetime.combine(first_next + dt.timedelta(days=3), dt.time())
        if close > clock:
            continue
        for key in ((False, r[1], r[0].year, r[0].month), (True, None, r[0].year, r[0].month)):
            if key[0] is False and key[1] is None:
                continue
            new, dropped = want.get(key, (None, 0))
            if r[10] < close:
                if r[2] is not None:
                    new = (new or 0) + r[2]
            else:
                dropped += 1
            want[key] = (new, dropped)
    assert {k: (v.new_subscriptions, v.dropped_rows) for k, v in got.items()} == want


def test_continuous_trigger_keeps_running(spark, scratch):
    landing = os.path.join(scratch, "landing")
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    rows = made_up_rows()
    activity_frame(spark, rows).write.parquet(os.path.join(landing, "part0"))
    query = jobs.maintain_period_flows(activity_stream(spark, landing + "/*"), log, ck, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = jobs.read_period_flows(spark, log)
    want = rf.section_periods(activity_frame(spark, rows)).select(
        "grain", "is_total", "market", "year", "period", "rows", *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"),
    )
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_period_flows_read_through_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 1)
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    allrows = run_in_stages(spark, scratch, lambda s: jobs.maintain_period_flows(s, log, ck))
    assert any(name.startswith("upto=") for name in os.listdir(log + "_snapshots"))
    got = jobs.read_period_flows(spark, log)
    want = rf.section_periods(allrows).select(
        "grain", "is_total", "market", "year", "period", "rows", *FLOWS,
        (F.col("new_subscriptions") - F.col("total_disconnects")).alias("net_gain"),
    )
    assert as_bag(got.collect()) == as_bag(want.collect())
