"""Hand-checked report values on a twelve-row fixture, and rule variants.

The fixture pins the report's rules: weekly stock read on the week's Sunday,
week 0 dropped, unclosed periods dropped, beginning stock across gaps and
years, totals counting only markets with a closing-day row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import activity_frame
from subflow.operators import layout
from subflow.operators import rollforward as rf
from subflow.schema import REPORT_COLUMNS

D = dt.date
# The twelve fixture rows are made up for the test.
GOLDEN = [
    (D(2017, 12, 24), "Atlanta", 10, 6, 4, 3, 1, 2, 107),
    (D(2017, 12, 30), "Atlanta", 5, 3, 2, 1, 0, 1, 111),
    (D(2017, 12, 31), "Atlanta", 4, 1, 3, 2, 1, 1, 113),
    (D(2018, 1, 1), "Atlanta", 7, 4, 3, 2, 0, 2, 118),
    (D(2018, 1, 7), "Atlanta", 3, 2, 1, 1, 1, 0, 120),
    (D(2018, 1, 31), "Atlanta", 6, 3, 3, 4, 1, 3, 122),
    (D(2018, 2, 14), "Atlanta", 9, 5, 4, 1, 0, 1, 130),
    (D(2018, 3, 31), "Atlanta", 2, 1, 1, 5, 1, 4, 127),
    (D(2018, 4, 1), "Atlanta", 8, 4, 4, 2, 1, 1, 133),
    (D(2017, 12, 31), "Boston", 2, 2, 0, 1, 0, 1, 51),
    (D(2018, 1, 7), "Boston", 5, 1, 4, 2, 1, 1, 54),
    (D(2018, 3, 31), "Boston", 1, 0, 1, 0, 0, 0, 55),
]

# grain, section (None = total), year, period, beginning, new, self, pro, lost, returns, disc, net, ending
EXPECTED = [
    ("week", None, 2017, 52, None, 15, 9, 6, 4, 1, 3, 11, 107),
    ("week", None, 2017, 53, 107, 6, 3, 3, 3, 1, 2, 3, 164),
    ("week", None, 2018, 1, 164, 8, 3, 5, 3, 2, 1, 5, 174),
    ("week", None, 2018, 13, 174, 8, 4, 4, 2, 1, 1, 6, 133),
    ("week", "Atlanta", 2017, 52, None, 15, 9, 6, 4, 1, 3, 11, 107),
    ("week", "Atlanta", 2017, 53, 107, 4, 1, 3, 2, 1, 1, 2, 113),
    ("week", "Atlanta", 2018, 1, 113, 3, 2, 1, 1, 1, 0, 2, 120),
    ("week", "Atlanta", 2018, 13, 120, 8, 4, 4, 2, 1, 1, 6, 133),
    ("week", "Boston", 2017, 53, None, 2, 2, 0, 1, 0, 1, 1, 51),
    ("week", "Boston", 2018, 1, 51, 5, 1, 4, 2, 1, 1, 3, 54),
    ("month", None, 2017, 12, None, 21, 12, 9, 7, 2, 5, 14, 164),
    ("month", None, 2018, 1, 164, 21, 10, 11, 9, 3, 6, 12, 122),
    ("month", None, 2018, 3, 122, 3, 1, 2, 5, 1, 4, -2, 182),
    ("month", "Atlanta", 2017, 12, None, 19, 10, 9, 6, 2, 4, 13, 113),
    ("month", "Atlanta", 2018, 1, 113, 16, 9, 7, 7, 2, 5, 9, 122),
    ("month", "Atlanta", 2018, 3, 122, 2, 1, 1, 5, 1, 4, -3, 127),
    ("month", "Boston", 2017, 12, None, 2, 2, 0, 1, 0, 1, 1, 51),
    ("month", "Boston", 2018, 3, 51, 1, 0, 1, 0, 0, 0, 1, 55),
    ("quarter", None, 2017, 4, None, 21, 12, 9, 7, 2, 5, 14, 164),
    ("quarter", None, 2018, 1, 164, 33, 16, 17, 15, 4, 11, 18, 182),
    ("quarter", "Atlanta", 2017, 4, None, 19, 10, 9, 6, 2, 4, 13, 113),
    ("quarter", "Atlanta", 2018, 1, 113, 27, 15, 12, 13, 3, 10, 14, 127),
    ("quarter", "Boston", 2017, 4, None, 2, 2, 0, 1, 0, 1, 1, 51),
    ("quarter", "Boston", 2018, 1, 51, 6, 1, 5, 2, 1, 1, 4, 55),
]


def expected_rows():
    return sorted(
        (g, m is None, m, y, p, *rest) for g, m, y, p, *rest in EXPECTED
    )


def report_rows(df):
    return sorted(tuple(r) for r in df.select(*REPORT_COLUMNS).collect())


def test_golden_full_report(spark):
    report = rf.full_report(activity_frame(spark, GOLDEN))
    assert report_rows(report) == expected_rows()


def test_all_market_flows_for_a_market(spark):
    rows = rf.all_market_flows(activity_frame(spark, GOLDEN), "month").where("market = 'Boston'")
    got = sorted((r.year, r.period, r.beginning_subs, r.new_subscriptions, r.net_gain, r.total_subscribers)
                 for r in rows.collect())
    assert got == [(2017, 12, None, 21, 14, 51), (2018, 3, 51, 3, -2, 55)]


@pytest.mark.parametrize("year", [2018, "2018"])
def test_year_filter_restarts_beginning(spark, year):
    rows = rf.section(activity_frame(spark, GOLDEN), "month", "Atlanta", year).collect()
    got = sorted((r.period, r.beginning_subs) for r in rows)
    assert got == [(1, None), (3, 122)]


def test_repeated_closing_row_is_summed(spark):
    rows = GOLDEN + [GOLDEN[-1]]
    report = rf.full_report(activity_frame(spark, rows), "month").where("market = 'Boston' AND period = 3")
    (r,) = report.collect()
    assert (r.new_subscriptions, r.total_subscribers) == (2, 110)


def test_totals_are_not_recomputed_from_parts(spark):
    rows = GOLDEN[:-1] + [(D(2018, 3, 31), "Boston", 1, 99, 1, 0, 0, 0, 55)]
    report = rf.full_report(activity_frame(spark, rows), "month").where("market = 'Boston' AND period = 3")
    (r,) = report.collect()
    assert (r.self_install, r.new_subscriptions, r.net_gain) == (99, 1, 1)


def test_market_named_aggregate_stays_a_market(spark):
    rows = [r if r[1] != "Boston" else (r[0], "Aggregate", *r[2:]) for r in GOLDEN]
    report = rf.full_report(activity_frame(spark, rows))
    assert report.count() == 24
    assert report.where("market = 'Aggregate' AND NOT is_total").count() == 6


def test_null_stock_keeps_the_period(spark):
    rows = [r if r[0] != D(2018, 1, 31) else (*r[:8], None) for r in GOLDEN]
    report = rf.full_report(activity_frame(spark, rows), "month").where("market = 'Atlanta'")
    got = {(r.year, r.period): (r.beginning_subs, r.total_subscribers) for r in report.collect()}
    assert got[(2018, 1)] == (113, None)
    assert got[(2018, 3)] == (None, 127)


def test_null_market_counts_only_in_the_total(spark):
    rows = [r if r[1] != "Boston" else (r[0], None, *r[2:]) for r in GOLDEN]
    report = rf.full_report(activity_frame(spark, rows))
    assert report.count() == 18
    totals = sorted(r for r in report_rows(report.where("is_total")))
    assert totals == [r for r in expected_rows() if r[1]]


def test_null_date_changes_nothing(spark):
    rows = GOLDEN + [(None, "Atlanta", 100, 50, 50, 1, 1, 0, 999)]
    assert report_rows(rf.full_report(activity_frame(spark, rows))) == expected_rows()


def test_long_layout_keeps_nulls(spark):
    long = layout.metric_rows(rf.full_report(activity_frame(spark, GOLDEN)))
    assert long.count() == 216
    assert long.where("value IS NULL").count() == 9
    assert dict(long.dtypes)["value"] == "bigint"


def test_unknown_grain_fails_before_work(spark):
    with pytest.raises(ValueError):
        rf.section(activity_frame(spark, GOLDEN), "day")


def test_weekly_labels_follow_position(spark):
    weekly = rf.section(activity_frame(spark, GOLDEN), "week", "Atlanta", 2018)
    labelled = layout.week_labels(weekly, section_cols=())
    got = sorted((r.week, r.label) for r in labelled.collect())
    assert got == [("01", "Week 1"), ("13", "Week 2")]


@pytest.mark.parametrize("market", [None, "Nowhere"])
def test_empty_input_or_unknown_market(spark, market):
    df = activity_frame(spark, GOLDEN)
    if market is None:
        df = df.limit(0)
        out = rf.full_report(df)
    else:
        out = rf.section(df, "month", market)
    assert out.count() == 0


def test_roll_forward_against_supplied_stock(spark):
    df = activity_frame(spark, GOLDEN)
    stock = rf.section_periods(df, "month", include_total=False).where(
        "market = 'Atlanta' AND closing_rows > 0"
    ).select("year", "period", "total_subscribers")
    got = sorted(tuple(r) for r in rf.roll_forward_from_stock(df, stock, "month", "Atlanta").collect())
    want = sorted(tuple(r) for r in rf.section(df, "month", "Atlanta").collect())
    assert got == want


def test_select_sections_and_order(spark):
    report = rf.full_report(activity_frame(spark, GOLDEN))
    boston = layout.select_sections(report, grain="quarter", market="Boston")
    assert boston.count() == 2
    ordered = [(r.grain, r.market, r.year, r.period) for r in layout.in_report_order(
        layout.select_sections(report, grain="month")).collect()]
    assert ordered[0] == ("month", None, 2017, 12)
    assert ordered[-1] == ("month", "Boston", 2018, 3)
