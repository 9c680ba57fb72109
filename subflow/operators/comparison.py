"""Report rows beside the same period of the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subflow.schema import REPORT_KEYS, SECTION_KEYS, STOCK

COMPARED = ("new_subscriptions", "total_disconnects", "net_gain", STOCK)


def year_over_year(report: DataFrame) -> DataFrame:
    """Each report row with the same section's values for the same period number one year earlier.

    The window frame is exactly one year wide, so a year that the section skipped gives nulls and never
    an older year. It is partitioned like the report's own window and adds no shuffle.
    """
    place = F.col("year") * 100 + F.col("period")
    year_before = Window.partitionBy(*SECTION_KEYS).orderBy(place).rangeBetween(-100, -100)
    pairs = [c for m in COMPARED for c in (F.col(m), F.first(m).over(year_before).alias(f"prior_{m}"))]
    prior = F.col(f"prior_{STOCK}")
    growth = F.when(prior != 0, (F.col(STOCK) - prior) / prior)
    return report.select(*REPORT_KEYS, *pairs).withColumn("subscriber_growth", growth)
