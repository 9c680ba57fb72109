"""Restatement merge semantics, in-place idempotence and the incremental refresh."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import activity_frame
from subflow.operators import incremental as inc
from subflow.operators import merge
from subflow.operators import rollforward as rf
from subflow.plans import restatements as rs
from subflow.schema import ACTIVITY_COLUMNS, REPORT_COLUMNS, UPDATES_SCHEMA
from subflow.sources import stores
from subflow.sources.stores import (
    create_activity_store,
    merge_into_activity_store,
    overwrite_partitions,
    read_activity_store,
)

D = dt.date
T = dt.datetime
ACTIVITY = [
    (D(2020, 1, 31), "Atlanta", 5, 3, 2, 1, 0, 1, 100, "f1", T(2020, 2, 1)),
    (D(2020, 1, 31), "Atlanta", 5, 3, 2, 1, 0, 1, 100, "f1", T(2020, 2, 1)),   # exact repeat
    (D(2020, 1, 31), "Atlanta", 2, 1, 1, 0, 0, 0, 40, "f2", T(2020, 2, 1)),
    (D(2020, 2, 29), "Atlanta", 1, 1, 0, 0, 0, 0, 101, "f1", T(2020, 3, 1)),
    (D(2020, 2, 29), "Boston", 4, 2, 2, 2, 1, 1, 60, "f1", T(2020, 3, 1)),
    (None, "Boston", 9, 9, 0, 0, 0, 0, 1, "f1", T(2020, 3, 1)),
    (D(2020, 3, 31), None, 7, 7, 0, 0, 0, 0, 3, "f1", T(2020, 4, 1)),
]


def updates_frame(spark, rows):
    """Update rows: activity tuple (11 values) plus change; made up for the test."""
    return spark.createDataFrame(
        [(T.combine(r[0], dt.time()) if r[0] else None, *r[1:]) for r in rows], UPDATES_SCHEMA
    )


UPDATES = [
    # Two restatements of (Atlanta, Jan 31, f1): the later one wins.
    (D(2020, 1, 31), "Atlanta", 50, 30, 20, 10, 0, 10, 150, "f1", T(2020, 2, 5), "upsert"),
    (D(2020, 1, 31), "Atlanta", 60, 30, 30, 10, 0, 10, 160, "f1", T(2020, 2, 9), "upsert"),
    # Delete Boston's Feb 29, with an exact repeat that counts once.
    (D(2020, 2, 29), "Boston", None, None, None, None, None, None, None, "f1", T(2020, 3, 3), "delete"),
    (D(2020, 2, 29), "Boston", None, None, None, None, None, None, None, "f1", T(2020, 3, 3), "delete"),
    # A new key, loaded earlier than the activity it sits beside: updates always win.
    (D(2020, 2, 29), "Atlanta", 3, 3, 0, 0, 0, 0, 30, "f3", T(2019, 1, 1), "upsert"),
    # Quarantined: null market, null date, unknown change, null change.
    (D(2020, 1, 31), None, 1, 1, 0, 0, 0, 0, 1, "f1", T(2020, 2, 9), "upsert"),
    (None, "Atlanta", 1, 1, 0, 0, 0, 0, 1, "f1", T(2020, 2, 9), "upsert"),
    (D(2020, 1, 31), "Atlanta", 1, 1, 0, 0, 0, 0, 1, "f2", T(2020, 2, 9), "Upsert"),
    (D(2020, 1, 31), "Atlanta", 1, 1, 0, 0, 0, 0, 1, "f2", T(2020, 2, 9), None),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*ACTIVITY_COLUMNS).collect()), key=repr)


def expected_merge():
    keep = [r for r in ACTIVITY if not (r[1] == "Atlanta" and r[0] == D(2020, 1, 31) and r[9] == "f1")
            and not (r[1] == "Boston" and r[0] == D(2020, 2, 29))]
    added = [UPDATES[1][:11], UPDATES[4][:11]]
    out = []
    for r in keep + added:
        out.append((T.combine(r[0], dt.time()) if r[0] else None, *r[1:]))
    return sorted(out, key=repr)


def test_merge_semantics(spark):
    act = activity_frame(spark, ACTIVITY)
    upd = updates_frame(spark, UPDATES)
    merged = merge.merge_updates(act, merge.winning_updates(upd))
    assert rows_of(merged) == expected_merge()
    assert merge.quarantined_updates(upd).count() == 4


def test_merge_joins_only_rows_that_an_update_may_concern(spark, scratch):
    store, updated = os.path.join(scratch, "activity"), os.path.join(scratch, "winners")
    act = create_activity_store(activity_frame(spark, ACTIVITY), store)
    merge.winning_updates(updates_frame(spark, UPDATES)).write.parquet(updated)
    merged = merge.merge_updates(act, spark.read.parquet(updated))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "_held" in plan
    assert rows_of(merged) == expected_merge()


def test_merge_in_place_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "activity")
    create_activity_store(activity_frame(spark, ACTIVITY), store)
    winners = merge.winning_updates(updates_frame(spark, UPDATES))
    merge_into_activity_store(spark, store, winners, os.path.join(scratch, "s1"))
    once = rows_of(read_activity_store(spark, store))
    merge_into_activity_store(spark, store, winners, os.path.join(scratch, "s2"))
    assert rows_of(read_activity_store(spark, store)) == once == expected_merge()


def report_of(df):
    return sorted((tuple(r) for r in df.select(*REPORT_COLUMNS).collect()), key=repr)


def test_incremental_refresh_equals_rebuild(spark, scratch):
    act = activity_frame(spark, ACTIVITY)
    upd = updates_frame(spark, UPDATES)
    activity_path = os.path.join(scratch, "activity")
    store = os.path.join(scratch, "store")
    stored = create_activity_store(act, activity_path)
    rs.build_report_store(stored, store)
    first = rs.refresh_report_store(spark, store, activity_path, upd, os.path.join(scratch, "b1"))
    assert first["report_partitions"] > 0
    rebuilt = rf.full_report(merge.merge_updates(act, merge.winning_updates(upd)))
    assert report_of(rs.read_report_store(spark, store)) == report_of(rebuilt)
    # The same updates again rewrite nothing.
    second = rs.refresh_report_store(spark, store, activity_path, upd, os.path.join(scratch, "b2"))
    assert second == {"report_partitions": 0, "activity_years": 0}
    # An empty batch rewrites nothing at all.
    empty = rs.refresh_report_store(spark, store, activity_path, upd.where(F.lit(False)),
                                    os.path.join(scratch, "b3"))
    assert empty == {"report_partitions": 0, "activity_years": 0}
    assert report_of(rs.read_report_store(spark, store)) == report_of(rebuilt)


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_interrupted_refresh_is_finished_by_running_it_again(spark, scratch, monkeypatch, stop_after):
    act, upd = activity_frame(spark, ACTIVITY), updates_frame(spark, UPDATES)
    activity_path, store, batch = (os.path.join(scratch, name) for name in ("activity", "store", "batch"))
    rs.build_report_store(create_activity_store(act, activity_path), store)
    writes = []

    def overwrite_then_stop(*args, **kwargs):
        overwrite_partitions(*args, **kwargs)
        writes.append(args[1])
        if len(writes) == stop_after:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(rs, "overwrite_partitions", overwrite_then_stop)
        patched.setattr(stores, "overwrite_partitions", overwrite_then_stop)
        with pytest.raises(InterruptedError):
            rs.refresh_report_store(spark, store, activity_path, upd, batch)
    rs.refresh_report_store(spark, store, activity_path, upd, batch)
    rebuilt = rf.full_report(merge.merge_updates(act, merge.winning_updates(upd)))
    assert report_of(rs.read_report_store(spark, store)) == report_of(rebuilt)
    assert rows_of(read_activity_store(spark, activity_path)) == expected_merge()
    nothing = {"report_partitions": 0, "activity_years": 0}
    assert rs.refresh_report_store(spark, store, activity_path, upd, batch) == nothing
    assert rs.refresh_report_store(spark, store, activity_path, upd, os.path.join(scratch, "later")) == nothing


def test_diff_statuses(spark):
    act = activity_frame(spark, [
        (D(2020, 1, 31), "Atlanta", 5, 3, 2, 1, 0, 1, 100, "f1", T(2020, 2, 1)),
        (D(2020, 1, 31), "Boston", 4, 2, 2, 2, 1, 1, 60, "f1", T(2020, 2, 1)),
        (D(2020, 1, 31), "Chicago", 1, 1, 0, 0, 0, 0, 10, "f1", T(2020, 2, 1)),
    ])
    winners = merge.winning_updates(updates_frame(spark, [
        (D(2020, 1, 31), "Atlanta", 6, 3, 3, 1, 0, 1, 101, "f1", T(2020, 2, 2), "upsert"),
        (D(2020, 1, 31), "Boston", None, None, None, None, None, None, None, "f1", T(2020, 2, 2), "delete"),
        (D(2020, 1, 31), "Dallas", 2, 2, 0, 0, 0, 0, 20, "f1", T(2020, 2, 2), "upsert"),
    ]))
    diff = merge.report_diff(act, merge.restated_changes(act, winners))
    months = {r.market: r.status for r in diff.where("grain = 'month'").collect()}
    assert months == {None: "changed", "Atlanta": "changed", "Boston": "removed", "Dallas": "added"}


def test_refresh_tail_edge_cases(spark, scratch):
    # Made-up monthly closing rows for two markets over three years.
    base = []
    for year in (2019, 2020, 2021):
        for month in range(1, 13):
            last = (D(year, month, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            for market, stock in (("East", 100), ("West", 500)):
                base.append((last, market, 2, 1, 1, 1, 0, 1, stock + year - 2019 + month, "f1",
                             T.combine(last, dt.time()) + dt.timedelta(days=1)))
    updates = [
        # December 2020 restated: January 2021's beginning stock changes (cross-year).
        (D(2020, 12, 31), "East", 9, 9, 0, 0, 0, 0, 999, "f1", T(2021, 2, 1), "upsert"),
        # West's March 2021 closing row deleted: March is no longer reported and
        # April's beginning reaches back to February.
        (D(2021, 3, 31), "West", 0, 0, 0, 0, 0, 0, 0, "f1", T(2021, 5, 1), "delete"),
        # A new mid-month row for East in June 2021.
        (D(2021, 6, 15), "East", 4, 4, 0, 0, 0, 0, None, "f9", T(2021, 7, 1), "upsert"),
    ]
    act = activity_frame(spark, base)
    upd = updates_frame(spark, updates)
    activity_path = os.path.join(scratch, "activity")
    store = os.path.join(scratch, "store")
    rs.build_report_store(create_activity_store(act, activity_path), store)
    untouched = os.path.join(store, "report", "grain=month", "year=2019")
    before = sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched))
    rs.refresh_report_store(spark, store, activity_path, upd, os.path.join(scratch, "b1"))
    rebuilt = rf.full_report(merge.merge_updates(act, merge.winning_updates(upd)))
    assert report_of(rs.read_report_store(spark, store)) == report_of(rebuilt)
    after = sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched))
    assert after == before
    west_april = [r for r in rebuilt.collect()
                  if r.grain == "month" and r.market == "West" and (r.year, r.period) == (2021, 4)]
    assert west_april[0].beginning_subs == 500 + 2 + 2


def test_deleting_a_whole_year_empties_its_partitions(spark, scratch):
    # Made-up rows for one market in 2020 and 2021; the updates delete all of 2021.
    rows = [(D(2020, m, 28), "East", 1, 1, 0, 0, 0, 0, 10 + m, "f1", T(2021, 1, 1)) for m in (1, 2)]
    rows += [(D(2021, 3, 31), "East", 1, 1, 0, 0, 0, 0, 20, "f1", T(2021, 4, 1)),
             (D(2021, 6, 30), "East", 1, 1, 0, 0, 0, 0, 21, "f1", T(2021, 7, 1))]
    rows[1] = (D(2020, 2, 29), *rows[1][1:])
    updates = [(r[0], "East", None, None, None, None, None, None, None, "f1", T(2022, 1, 1), "delete")
               for r in rows[2:]]
    act = activity_frame(spark, rows)
    upd = updates_frame(spark, updates)
    activity_path = os.path.join(scratch, "activity")
    store = os.path.join(scratch, "store")
    rs.build_report_store(create_activity_store(act, activity_path), store)
    rs.refresh_report_store(spark, store, activity_path, upd, os.path.join(scratch, "b1"))
    rebuilt = rf.full_report(merge.merge_updates(act, merge.winning_updates(upd)))
    assert report_of(rs.read_report_store(spark, store)) == report_of(rebuilt)
    assert all(r.year == 2020 for r in rebuilt.collect())
    assert read_activity_store(spark, activity_path).where("year(activity_date) = 2021").count() == 0


def test_old_and_new_report_rows_meet_in_one_shuffle(spark):
    # Made-up month ends of one market; the restated February also changes what March begins with.
    def rows(february):
        return activity_frame(spark, [(D(2021, m, d), "East", 2, 1, 1, 1, 0, 1, stock, "f1", T(2021, 5, 1))
                                      for m, d, stock in ((1, 31, 100), (2, 28, february), (3, 31, 120))])

    old, new = (inc.section_stats(rows(stock).withColumn("sign", F.lit(1)), ["month"]).localCheckpoint() for stock in (110, 115))
    report = inc.report_of(old).localCheckpoint()
    starts = inc.section_starts(new.where("period = 2")).localCheckpoint()
    versions = inc.row_versions(new, report, starts)
    market = {r.period: (r.beginning_subs, r.total_subscribers, r.reported, r.changed) for r in versions.where("not is_total").collect()}
    assert market == {1: (None, 100, True, False), 2: (100, 115, True, True), 3: (115, 120, True, True)}
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
