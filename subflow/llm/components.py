"""Connected components of a table of links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.session import run_folder, write_and_reload


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace links of each node by links to the smallest node around it."""
    if larger_only:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of a link (a, b).

    Alternates between linking larger neighbours and smaller neighbours of each node to the smallest
    one, which halves long chains each time, until nothing changes. A node's links never grow, and
    each step is written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links = links.where("a <> b").select("a", "b")
    before = None
    for step in range(100):
        links = write_and_reload(_towards_smallest(_towards_smallest(links, True), False), f"{folder}/{step}")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
    raise RuntimeError("components did not settle within 100 steps")
