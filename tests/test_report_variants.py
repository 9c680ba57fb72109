"""Reports against supplied stock, by region and year over year, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from helpers import activity_frame
from subflow.operators import comparison, regions, supplied_stock
from subflow.operators import rollforward as rf

D = dt.date
ROWS = [
    (D(2019, 1, 10), "Elm", 5, 5, 0, 1, 0, 1, 100),
    (D(2019, 1, 20), "Elm", 5, 5, 0, 1, 0, 1, 104),
    (D(2019, 1, 20), "Elm", 0, 0, 0, 0, 0, 0, 6, "feed_b"),
    (D(2019, 1, 25), "Elm", 1, 1, 0, 0, 0, 0, None),
    (D(2019, 1, 22), "Oak", 2, 2, 0, 0, 0, 0, 50),
    (D(2019, 2, 3), "Elm", 3, 3, 0, 0, 0, 0, 113),
    (D(2019, 3, 9), "Elm", 4, 4, 0, 2, 0, 2, 115),
    (D(2019, 3, 11), "", 7, 7, 0, 0, 0, 0, None),
]


def months(report):
    rows = report.where("grain = 'month'").orderBy("is_total", "market", "year", "period").collect()
    return [(r.market, r.period, r.beginning_subs, r.net_gain, r.total_subscribers) for r in rows]


def test_latest_stock_stands_in_for_closing_days(spark):
    periods = supplied_stock.known_stock_periods(activity_frame(spark, ROWS))
    assert months(supplied_stock.report_from_stock(periods)) == [
        ("Elm", 1, None, 9, 110), ("Elm", 2, 110, 3, 113), ("Elm", 3, 113, 2, 115), ("Oak", 1, None, 2, 50),
        # The total's last day with stock in January is that of Oak alone.
        (None, 1, None, 11, 50), (None, 2, 50, 3, 113), (None, 3, 113, 9, 115)]


def test_supplied_stock_decides_which_periods_are_reported(spark):
    periods = supplied_stock.known_stock_periods(activity_frame(spark, ROWS))
    default = supplied_stock.latest_stock(periods)
    same = supplied_stock.report_from_stock(periods, default)
    assert sorted(map(tuple, same.collect()), key=str) == sorted(map(tuple, supplied_stock.report_from_stock(periods).collect()), key=str)
    without_february = default.where("period <> 2 or is_total")
    extra = spark.createDataFrame([("month", False, "", 2019, 3, None), ("month", False, "Elm", 2018, 3, 9)], supplied_stock.STOCK_SCHEMA)
    report = supplied_stock.report_from_stock(periods, without_february.unionByName(extra))
    assert months(report) == [
        ("", 3, None, 7, None), ("Elm", 1, None, 9, 110), ("Elm", 3, 110, 2, 115), ("Oak", 1, None, 2, 50),
        (None, 1, None, 11, 50), (None, 2, 50, 3, 113), (None, 3, 113, 9, 115)]


def test_a_skipped_year_has_no_older_one_in_its_place(spark):
    rows = [(D(y, 3, 31), "Elm", y - 2000, 0, 0, 0, 0, 0, stock) for y, stock in ((2015, 10), (2017, 20), (2018, 30), (2019, 0), (2020, 5))]
    compared = comparison.year_over_year(rf.full_report(activity_frame(spark, rows)))
    found = compared.where("grain = 'quarter' and market = 'Elm'").orderBy("year").collect()
    assert [(r.year, r.prior_new_subscriptions, r.prior_total_subscribers, r.subscriber_growth) for r in found] == [
        (2015, None, None, None), (2017, None, None, None), (2018, 17, 20, 0.5), (2019, 18, 30, -1.0), (2020, 19, 0, None)]


def test_regions_join_all_spellings_and_the_total_stays(spark):
    names = ("Elm", "elm ", "Oak", "Ash", None)
    rows = [(D(2019, 3, 31), m, 1, 0, 0, 0, 0, 0, 10 * i) for i, m in enumerate(names, start=1)]
    table = [("Elm", "Elm", "R1"), ("elm ", "Elm", "R1"), ("Oak", "Oak", None), ("Fir", "Fir", "R2")]
    activity = activity_frame(spark, rows)
    report = regions.region_report(activity, spark.createDataFrame(table, "market string, market_name string, region string"))
    found = {(r.level, r.region, r.market): (r.new_subscriptions, r.total_subscribers) for r in report.where("grain = 'month'").collect()}
    assert found == {("total", None, None): (5, 150), ("region", "R1", None): (2, 30), ("market", None, "Elm"): (2, 30), ("market", None, "Oak"): (1, 30)}
    total = report.where("level = 'total'").drop("level", "region").collect()
    assert sorted(total) == sorted(rf.full_report(activity).where("is_total").drop("is_total").collect())
