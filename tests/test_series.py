"""Series jobs against plain-Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa

from helpers import activity_frame
from subflow.operators import series
from subflow.schema import FLOWS

D = dt.date
# (day, market, new, self, pro, lost, returns, disc, stock, feed); made up for the test.
ROWS = [
    (D(2022, 1, 1), "East", 5, 5, 0, 2, 0, 2, 100, "a"),
    (D(2022, 1, 2), "East", 4, 4, 0, 1, 0, 1, None, "a"),
    (D(2022, 1, 2), "East", 1, 1, 0, 0, 0, 0, None, "a"),
    (D(2022, 1, 5), "East", 2, 2, 0, None, 0, 0, None, "a"),
    (D(2022, 1, 6), "East", 3, 3, 0, 1, 0, 1, 120, "a"),
    (D(2022, 1, 7), "East", None, 0, 0, 1, 0, 1, None, "a"),
    (D(2022, 1, 3), "East", 1, 1, 0, 0, 0, 0, None, "b"),
    (D(2022, 1, 4), "East", 2, 2, 0, 0, 0, 0, 50, "b"),
    (D(2022, 1, 5), "East", 1, 1, 0, 3, 0, 3, 49, "b"),
    (D(2022, 1, 9), "East", 1, 1, 0, 0, 0, 0, 60, "b"),
    (None, "East", 1, 1, 0, 0, 0, 0, 1, "a"),
    (D(2022, 1, 1), None, 1, 1, 0, 0, 0, 0, 1, "a"),
    (D(2022, 2, 1), "West", 1, 1, 0, 0, 0, 0, 10, "a"),
]


def per_day():
    out = defaultdict(lambda: {"stock": None, "new": None, "lost": None})
    for r in ROWS:
        if r[0] is None or r[1] is None:
            continue
        cell = out[(r[1], r[9], r[0])]
        for name, v in (("stock", r[8]), ("new", r[2]), ("lost", r[5])):
            if v is not None:
                cell[name] = (cell[name] or 0) + v
    return out


def brute_reconstruction():
    days = per_day()
    series_days = defaultdict(list)
    for (m, f, d) in days:
        series_days[(m, f)].append(d)
    out = []
    for (m, f), ds in series_days.items():
        d, last, stock = min(ds), max(ds), None
        while d <= last:
            cell = days.get((m, f, d), {"stock": None, "new": None, "lost": None})
            if cell["stock"] is not None:
                stock, rebuilt = cell["stock"], False
            else:
                rebuilt = True
                if stock is not None:
                    stock = stock + (cell["new"] or 0) - (cell["lost"] or 0)
            out.append((m, f, d, stock, rebuilt))
            d += dt.timedelta(days=1)
    return sorted(out)


def test_reconstruction_matches_python(spark):
    got = sorted(tuple(r) for r in series.reconstruct_stock(activity_frame(spark, ROWS)).collect())
    assert got == brute_reconstruction()


def test_drift_matches_python(spark):
    days = per_day()
    want = []
    for (m, f, d), cell in days.items():
        prev = days.get((m, f, d - dt.timedelta(days=1)))
        if prev is None:
            continue
        parts = (cell["stock"], prev["stock"], cell["new"], cell["lost"])
        if any(p is None for p in parts):
            continue
        drift = cell["stock"] - prev["stock"] - (cell["new"] - cell["lost"])
        if drift:
            want.append((m, f, d, drift))
    got = sorted(tuple(r) for r in series.stock_drift(activity_frame(spark, ROWS)).collect())
    assert got == sorted(want)


def test_gaps_and_lifespans(spark):
    df = activity_frame(spark, ROWS)
    gaps = sorted(tuple(r) for r in series.gaps(df).collect())
    assert gaps == [("East", D(2022, 1, 8), D(2022, 1, 8), 1)]
    spans = {r.market: tuple(r)[1:] for r in series.lifespans(df).collect()}
    assert spans["East"] == (D(2022, 1, 1), D(2022, 1, 9), 8, 1, 11)
    assert spans["West"] == (D(2022, 2, 1), D(2022, 2, 1), 1, 0, 1)


def test_feed_coverage_matches_python(spark):
    from subflow.operators import quality

    lookback = 3
    present = defaultdict(set)
    for r in ROWS:
        if r[0] is not None and r[1] is not None:
            present[(r[1], r[0])].add(r[9])
    feeds = defaultdict(set)
    for (m, d), fs in present.items():
        for f in fs:
            feeds[m].add((f, d))
    want = []
    data_end = max(d for (_, d) in present)
    all_days = sorted({d for (_, d) in present} | {d + dt.timedelta(days=k) for (_, d) in present
                                                     for k in range(1, lookback + 1)
                                                     if d + dt.timedelta(days=k) <= data_end})
    for m in {m for (m, _) in present}:
        for d in all_days:
            here = present.get((m, d), set())
            expected = {f for (f, day) in feeds[m] if 1 <= (d - day).days <= lookback} | here
            silent = sorted(expected - here)
            if silent:
                want.append((m, d, len(here), len(here) + len(silent), silent))
    got = sorted(tuple(r) for r in quality.feed_coverage(activity_frame(spark, ROWS), lookback).collect())
    assert got == sorted(want)


def test_feed_days_share_rows(spark):
    from subflow.operators import quality

    start = dt.date(1969, 11, 1)
    days = [start + dt.timedelta(days=i) for i in range(300) if i % 90 not in (5, 6, 7)]
    frame = activity_frame(spark, [(d, "Elm", 1, 1, 0, 0, 0, 0, 5, "billing") for d in days])
    assert quality.feed_days(frame).count() <= 300 // quality.BLOCK_DAYS + 2
    for lookback in (2, 64, 150):
        silent = {d for i in range(300) if (d := start + dt.timedelta(days=i)) not in days
                  and any(d - dt.timedelta(days=k) in days for k in range(1, lookback + 1))}
        assert {tuple(r) for r in quality.feed_coverage(frame, lookback).select("day", "feeds_present", "feeds_expected").collect()} == {
            (d, 0, 1) for d in silent}


def test_only_days_off_the_usual_level_get_their_spread(monkeypatch):
    from subflow.operators import outliers

    counted = []
    real = outliers.middle

    def middle(windows, *more):
        counted.append(len(windows))
        return real(windows, *more)

    monkeypatch.setattr(outliers, "middle", middle)
    start = dt.date(2020, 1, 1)
    flow = [10 + i % 3 for i in range(100)]
    flow[80] = 400
    daily = pa.table({"market": ["Elm"] * 100, "feed": ["billing"] * 100, "day": [start + dt.timedelta(days=i) for i in range(100)]}
                     | {c: flow if c == FLOWS[0] else pa.nulls(100, pa.int64()) for c in FLOWS})
    found = outliers._series_outliers(daily, 56, 28, 6.0).to_pylist()
    assert [(r["day"], r["metric"], r["value"], r["usual"]) for r in found] == [(start + dt.timedelta(days=80), FLOWS[0], 400, 11.0)]
    assert counted[:2] == [72, 1] and not any(counted[2:])
