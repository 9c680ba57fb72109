"""Positions in a sorted order without funnelling a group through one task.

A window such as ``row_number() over (partition by grain order by market)``
sends every row of a grain to a single task; with millions of markets that
task becomes the whole job. Instead the rows are range-partitioned on the
sort key and sorted within each slice. ``monotonically_increasing_id`` then
encodes each row's slice and its index inside the slice, with no further
shuffle. The tagged rows are checkpointed once. The row count of every slice (one row per slice, a bound set by the
partition count rather than the data) gives each slice's offset, and the
first position of each group (one row per group) turns global indices into
positions within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subflow.session import shared_root

_LOCAL_BITS = 33


def positions(df: DataFrame, group: str, order: list[Column], first: int = 1,
              slices: int | None = None, name: str = "position") -> DataFrame:
    """Add ``name``: the row's place within its ``group`` in ``order``, from ``first``.

    Rows that tie on the whole order get distinct consecutive positions; the
    order should therefore be a key (here: a section's grain and market).
    """
    spark = df.sparkSession
    shared_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*",
        F.shiftright("_mid", _LOCAL_BITS).alias("_slice"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _LOCAL_BITS), _LOCAL_BITS)).alias("_local"),
    )
    # The tagged rows feed three branches (rows, slice counts, group starts).
    # A reliable checkpoint computes them once, so every branch sees the same
    # range bounds and ids, and the input is not recomputed per branch.
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_slice").withColumn(
        "_index", F.col("_offset") + F.col("_local")
    )
    starts = indexed.groupBy(group).agg(F.min("_index").alias("_start"))
    out = indexed.join(F.broadcast(starts), group).withColumn(
        name, (F.col("_index") - F.col("_start") + F.lit(first)).cast("int")
    )
    return out.drop("_mid", "_slice", "_local", "_offset", "_index", "_start")
