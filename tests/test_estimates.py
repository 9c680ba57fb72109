"""Approximate statistics within their stated error, and the forecast on exact trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_root
from helpers import activity_frame
from subflow.functions.calendar import day_of
from subflow.operators import estimates
from subflow.sources.activity import activity_table


def table(spark):
    return activity_table(spark, str(data_root() / "sf0.01"))


def test_distinct_markets_within_five_percent(spark):
    df = table(spark)
    exact = {
        r.year: r.n
        for r in df.where(F.col("activity_date").isNotNull())
        .groupBy(F.year(day_of("activity_date")).alias("year"))
        .agg(F.count_distinct("market").alias("n"))
        .collect()
    }
    est = {r.year: r.markets_estimate for r in estimates.approx_markets_by_year(df).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark):
    df = table(spark)
    q = {r.market: r for r in estimates.daily_net_gain_quantiles(df).collect()}
    both = F.col("new_subscriptions").isNotNull() & F.col("total_disconnects").isNotNull()
    nets = (
        df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
        .groupBy("market", day_of("activity_date").alias("day"))
        .agg(F.sum(F.when(both, F.col("new_subscriptions") - F.col("total_disconnects"))).alias("net"))
        .where(F.col("net").isNotNull())
        .groupBy("market").agg(F.sort_array(F.collect_list("net")).alias("nets"))
        .collect()
    )
    assert set(q) == {r.market for r in nets}
    for r in nets:
        values, n = r.nets, len(r.nets)
        assert q[r.market].days == n
        for target, got in ((0.5, q[r.market].p50), (0.9, q[r.market].p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be one of the values"
            assert min(abs(rank - target * n) for rank in ranks) <= max(0.01 * n, 1)


def test_forecast_extends_an_exact_line(spark):
    # A made-up market whose stock grows by exactly 10 a month.
    rows = []
    for i in range(14):
        month = dt.date(2020 + (i // 12), i % 12 + 1, 1)
        last = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        rows.append((last, "Line", 0, 0, 0, 0, 0, 0, 1000 + 10 * i))
    history = activity_frame(spark, rows).select(
        "market", F.year(day_of("activity_date")).alias("year"),
        F.month(day_of("activity_date")).alias("period"), "total_subscribers",
    )
    out = sorted(tuple(r)[:5] for r in estimates.ending_forecast(history, horizon=2, damping=1.0).collect())
    assert out == [("Line", 2021, 3, 1, 1140.0), ("Line", 2021, 4, 2, 1150.0)]
    damped = sorted(r.forecast_subscribers for r in estimates.ending_forecast(history, horizon=2, damping=0.5).collect())
    assert damped == [1135.0, 1137.5]


def test_forecast_held_out_accuracy(spark):
    """Forecasts of three months that the history ends before are no further off than with a trend."""
    from subflow.operators import rollforward as rf

    periods = rf.section_periods(table(spark), "month", include_total=False)
    m = F.col("year") * 12 + F.col("period") - 1
    history = rf.roll_forward(periods).where("total_subscribers IS NOT NULL").select(
        "market", "year", "period", "total_subscribers", m.alias("m")).cache()
    last = history.agg(F.max("m")).first()[0]
    errors = {0.0: [], 0.5: []}
    for end in range(last - 3, last - 48, -6):
        for damping, found in errors.items():
            rows = estimates.ending_forecast(history.where(F.col("m") <= end), damping=damping).withColumn("m", F.lit(end) + F.col("horizon"))
            for r in rows.join(history.select("market", "m", F.col("total_subscribers").alias("actual")), ["market", "m"]).collect():
                found.append(abs(r.forecast_subscribers - r.actual) / r.actual)
    assert len(errors[0.0]) >= 100
    assert sum(errors[0.0]) <= sum(errors[0.5])
