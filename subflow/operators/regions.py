"""The roll-forward report by sales region and by official market name.

Activity names markets as its feeds spell them. A region table gives each spelling its official name and
region; it is joined to the statistics per spelling, never to raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.operators import rollforward as rf
from subflow.operators.quality import canonical_market
from subflow.schema import GRAINS, METRIC_COLUMNS

LEVELS = ("total", "region", "market")
SECTION = ("grain", "level", "region", "market")


def region_report(activity: DataFrame, regions: DataFrame, grains: Iterable[str] = GRAINS) -> DataFrame:
    """Report sections for the total, for every region and for every official market name.

    ``regions`` has market (exact spelling, unique), market_name and region. Rows whose spelling has no
    region, or no name, join no section of that level; all rows count in the total.
    """
    stats = rf.intersections(activity).join(regions.select("market", "market_name", "region"), "market", "left")
    rows = rf.grain_rows(stats.drop("market").withColumnRenamed("market_name", "market"), tuple(grains), ["region"])
    period = ["grain", "year", "period"]
    sections = rows.groupingSets([period, [*period, "region"], [*period, "market"]], *period, "region", "market").agg(
        *rf.summed_stats(), F.grouping("region").alias("no_region"), F.grouping("market").alias("no_market"))
    level = F.when(F.col("no_region") == 0, "region").when(F.col("no_market") == 0, "market").otherwise("total")
    named = (level == "total") | F.coalesce("region", "market").isNotNull()
    report = rf.roll_forward(sections.where(named).withColumn("level", level), section_cols=SECTION)
    return report.select(*SECTION, "year", "period", *METRIC_COLUMNS)


def unmapped_markets(activity: DataFrame, regions: DataFrame) -> DataFrame:
    """Market spellings that the region table lacks, with the name and region they most plainly belong to.

    A spelling is matched to the table by its canonical form, so that case, white space and Unicode form
    don't matter and nothing else is guessed. With several official names of that form, or none, nothing
    is proposed; with several regions for the name, no region is.
    """
    texts = activity.where("market is not null").groupBy("market").agg(F.count(F.lit(1)).alias("rows"))
    unknown = texts.join(regions.select("market"), "market", "left_anti").withColumn("canonical", canonical_market("market"))
    named = regions.where("market_name is not null")
    spellings = named.select("market_name", F.explode(F.array("market", "market_name")).alias("spelling")).distinct()
    names = spellings.select("market_name", canonical_market("spelling").alias("canonical")).distinct()
    by_form = names.groupBy("canonical").agg(F.count(F.lit(1)).alias("candidates"), F.max("market_name").alias("name"))
    region = named.groupBy(F.col("market_name").alias("proposed_name")).agg(
        F.when(F.min("region") == F.max("region"), F.max("region")).alias("proposed_region"))
    matched = unknown.join(by_form, "canonical", "left").withColumn("proposed_name", F.when(F.col("candidates") == 1, F.col("name")))
    return matched.join(region, "proposed_name", "left").select(
        "market", "canonical", "rows", F.coalesce("candidates", F.lit(0)).alias("candidates"), "proposed_name", "proposed_region")
