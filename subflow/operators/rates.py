"""Rates derived from the report: churn and growth per month, install mix per quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: str, den: str) -> Column:
    """num / den as a double; null when either is null or the denominator is 0."""
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))


def monthly_rates(monthly_report: DataFrame) -> DataFrame:
    """Disconnect, connect and net growth rates against the month's beginning stock."""
    return monthly_report.select(
        "is_total", "market", "year", F.col("period").alias("month"),
        "beginning_subs", "new_subscriptions", "total_disconnects", "net_gain",
        _ratio("total_disconnects", "beginning_subs").alias("churn_rate"),
        _ratio("new_subscriptions", "beginning_subs").alias("connect_rate"),
        _ratio("net_gain", "beginning_subs").alias("growth_rate"),
    )


def install_mix(quarter_periods: DataFrame) -> DataFrame:
    """Self and professional installs per section and quarter, with the self share."""
    total = F.col("self_install") + F.col("professional_install")
    return quarter_periods.select(
        "is_total", "market", "year", F.col("period").alias("quarter"),
        "self_install", "professional_install",
        F.when(total != 0, F.col("self_install").cast("double") / total).alias("self_share"),
    )
