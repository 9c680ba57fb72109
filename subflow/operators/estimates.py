"""Estimates: approximate distinct markets, daily net-gain quantiles and an
ending-subscribers forecast.

The approximations use mergeable sketches (HyperLogLog++ and the Greenwald-
Khanna quantile summary behind ``percentile_approx``), so partial results
combine across tasks without moving rows, and a hot market costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.functions.calendar import day_of


def approx_markets_by_year(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null markets per calendar year (HyperLogLog++)."""
    d = day_of("activity_date")
    return (
        df.where(F.col("activity_date").isNotNull())
        .groupBy(F.year(d).alias("year"))
        .agg(F.approx_count_distinct("market", rsd).cast("double").alias("markets_estimate"))
    )


def daily_net_gain_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each market's daily net gain.

    Rank error is at most days / accuracy, well inside one percent.
    """
    both = F.col("new_subscriptions").isNotNull() & F.col("total_disconnects").isNotNull()
    net = F.when(both, F.col("new_subscriptions") - F.col("total_disconnects"))
    per_day = (
        df.where(F.col("market").isNotNull() & F.col("activity_date").isNotNull())
        .groupBy("market", day_of("activity_date").alias("day"))
        .agg(F.sum(net).alias("net"))
        .where(F.col("net").isNotNull())
    )
    return per_day.groupBy("market").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("net", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("net", 0.9, accuracy).cast("double").alias("p90"),
    )


def ending_forecast(market_months: DataFrame, horizon: int = 3, fading: float = 0.8, damping: float = 0.0) -> DataFrame:
    """Forecast of each market's ending subscribers for the months after the last one reported by any market.

    ``market_months`` is a monthly market report (market, year, period and
    ending subscribers). The trend is the mean monthly change over a market's
    whole history, in which each month counts ``fading`` times as much as the
    next. The forecast starts from the market's last reported value and adds the
    trend, damped by ``damping`` for each month since: last + trend * (d + d^2 + ...).
    By default the last value is carried on and the trend only reported: on months
    held out of the history, no trend came closer.
    ``last_reported`` is the market's own last month.
    """
    month_index = F.col("year") * 12 + F.col("period") - 1
    hist = market_months.where(F.col("total_subscribers").isNotNull()).select(
        "market", month_index.alias("m"), "total_subscribers",
    )
    latest = hist.agg(F.max("m")).first()[0] or 0
    earlier = Window.partitionBy("market").orderBy("m")
    months = F.col("m") - F.lag("m").over(earlier)
    change = (F.col("total_subscribers") - F.lag("total_subscribers").over(earlier)) / months
    weight = F.when(change.isNotNull(), F.pow(F.lit(fading), F.lit(latest) - F.col("m")))
    fit = hist.select("*", (change * weight).alias("change"), weight.alias("weight")).groupBy("market").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.max("m").alias("last_m"),
        F.max_by("total_subscribers", "m").alias("last_ending"),
        F.coalesce(F.sum("change") / F.sum("weight"), F.lit(0.0)).alias("slope"),
    )
    h = F.col("horizon")
    since = F.lit(latest) - F.col("last_m") + h
    steps = since.cast("double") if damping == 1.0 else F.lit(damping) * (1 - F.pow(F.lit(damping), since)) / (1 - damping)
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target = F.lit(latest) + h
    return ahead.select(
        "market",
        F.floor(target / 12).cast("int").alias("year"),
        (target % 12 + 1).cast("int").alias("month"),
        h.cast("int").alias("horizon"),
        F.round(F.col("last_ending") + F.col("slope") * steps, 1).alias("forecast_subscribers"),
        F.col("slope").alias("monthly_trend"),
        "last_ending",
        F.col("months_used").cast("int").alias("months_used"),
        F.make_date(F.floor(F.col("last_m") / 12).cast("int"), (F.col("last_m") % 12 + 1).cast("int"), F.lit(1)).alias("last_reported"),
    )
