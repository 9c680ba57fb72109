"""Stored tables that jobs maintain in place: activity by year, report by grain and year.

In-place changes use Spark's dynamic partition overwrite: the new content of
the touched partitions is first written to a staging folder and read back, so
the final write never reads the table it replaces, and partitions that the
change does not touch are left as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.functions.key_filter import where_key_is_surely_not_in, where_key_may_be_in
from subflow.operators import incremental as inc
from subflow.operators.merge import merge_updates, replaced_rows
from subflow.schema import ACTIVITY_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from subflow.session import path_exists, unsorted_partitions, write_and_reload, write_once

YEAR_PARTITION = "activity_year"
REPORT_PARTITIONS = ["grain", "year"]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         expected: DataFrame | None = None) -> None:
    """Replace only the partitions present in ``df``; keep all others.

    ``expected`` lists the partitions being replaced. One that ``df`` leaves
    without rows (every row of it was removed) is overwritten with an empty
    file, which dynamic overwrite alone would not do. The lists used here
    hold at most a few partitions per calendar year, so they are fetched to
    the driver.
    """
    with unsorted_partitions(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    if expected is None:
        return
    present = {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    emptied = [tuple(r) for r in expected.select(*partition_by).distinct().collect()
               if tuple(r) not in present]
    if emptied:
        empty = df.sparkSession.createDataFrame([], df.drop(*partition_by).schema)
        for key in emptied:
            folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, key))
            empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def create_activity_store(activity: DataFrame, path: str) -> DataFrame:
    """Write raw activity partitioned by year of its day and read it back."""
    stored = activity.select(*ACTIVITY_COLUMNS, F.year("activity_date").alias(YEAR_PARTITION))
    with unsorted_partitions(activity.sparkSession):
        stored.write.mode("overwrite").partitionBy(YEAR_PARTITION).parquet(path)
    return read_activity_store(activity.sparkSession, path)


def read_activity_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored activity rows with the activity columns, in table order."""
    return spark.read.parquet(path).select(*ACTIVITY_COLUMNS)


def merge_into_activity_store(spark: SparkSession, path: str, winners: DataFrame,
                              staging: str) -> int:
    """Apply winning updates to the stored activity in place.

    Only the years in which an update changes a row are merged and rewritten.
    The set of years is bounded by the calendar, so it is broadcast and
    prunes the store's year partitions. Returns the number of years rewritten.
    Applying the same winners again rewrites nothing; with the same ``staging``
    folder, it repeats an interrupted rewrite from the rows staged there.
    """
    old, new = updated_rows(spark, path, winners), upserted_rows(winners)
    signed = old.withColumn("sign", F.lit(-1)).unionByName(new.withColumn("sign", F.lit(1)))
    changes = signed.groupBy(*ACTIVITY_COLUMNS).agg(F.sum("sign").alias("sign")).where(F.col("sign") != 0)
    years = write_once(changes.select(F.year("activity_date").alias(YEAR_PARTITION)).distinct(), f"{staging}/years")
    n_years = years.count()
    if n_years:
        current = spark.read.parquet(path).join(F.broadcast(years), YEAR_PARTITION, "left_semi").select(*ACTIVITY_COLUMNS)
        in_years = winners.join(F.broadcast(years), F.year("day") == years[YEAR_PARTITION], "left_semi")
        merged = merge_updates(current, in_years).withColumn(YEAR_PARTITION, F.year("activity_date"))
        with unsorted_partitions(spark):
            staged = write_once(merged, f"{staging}/rows", partition_by=[YEAR_PARTITION])
        overwrite_partitions(staged, path, [YEAR_PARTITION], expected=years)
    return n_years


def upserted_rows(winners: DataFrame) -> DataFrame:
    """The activity rows that winning updates put in place of earlier ones."""
    return winners.where(F.col("change") == "upsert").select(*ACTIVITY_COLUMNS)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A stored report, which may have no rows or no folder yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Stored period statistics, which may have no rows yet."""
    return spark.read.schema(inc.STATS_SCHEMA).parquet(path).select(*inc.PERIOD, *inc.STAT_COLUMNS)


def updated_rows(spark: SparkSession, store_path: str, winners: DataFrame) -> DataFrame:
    """Current stored activity rows of every key that has a winning update.

    Only the year partitions holding an updated key are read: the set of
    years is bounded by the calendar, so it is broadcast and prunes the store.
    """
    years = winners.select(F.year("day").alias(YEAR_PARTITION)).distinct()
    store = spark.read.parquet(store_path).join(F.broadcast(years), YEAR_PARTITION, "left_semi")
    return replaced_rows(store, winners)


def refresh_tails(spark: SparkSession, report_path: str, stats_path: str,
                  touched_periods: DataFrame, work: str,
                  stage: Callable[..., DataFrame] = write_and_reload) -> int:
    """Recompute touched sections from their earliest touched period on.

    ``stats_path`` already holds the new statistics. Rows before a section's
    earliest touched period keep their values; the first recomputed row takes
    its beginning stock from the stored report's previous row of the section
    (a read, not a recomputation). Only statistics and report partitions from
    the earliest touched year on are read, and only (grain, year) partitions
    whose rows change are rewritten. Returns the number rewritten. ``stage``
    writes intermediate results under ``work``; with ``write_once``, running
    again after an interruption applies the results staged before it.
    """
    starts = stage(inc.section_starts(touched_periods), f"{work}/starts")
    first = starts.agg(F.min(F.floor(F.col("_start") / 100))).first()[0]
    if first is None:
        return 0
    recent = F.col("year") >= F.lit(int(first))
    report = read_report(spark, report_path)
    section = list(inc.SECTION)

    def touched(rows: DataFrame) -> DataFrame:
        return where_key_may_be_in(rows, starts, section)

    stored = touched(report.where(recent)).unionByName(inc.last_rows(touched(report.where(~recent))))
    versions = inc.row_versions(touched(read_stats(spark, stats_path).where(recent)), stored, starts)
    versions = stage(versions.where(recent), f"{work}/versions")
    parts = stage(versions.where("changed").select(*REPORT_PARTITIONS).distinct(), f"{work}/parts")
    n_parts = parts.count()
    if n_parts:
        # The changed (grain, year) pairs number at most three per calendar
        # year: broadcast, they prune the stored report's partitions.
        others = where_key_is_surely_not_in(report.where(recent), starts, section)
        others = stage(others.join(F.broadcast(parts), REPORT_PARTITIONS, "left_semi"), f"{work}/others")
        fresh = versions.where("reported").join(F.broadcast(parts), REPORT_PARTITIONS, "left_semi")
        overwrite_partitions(fresh.select(*REPORT_COLUMNS).unionByName(others), report_path, REPORT_PARTITIONS, expected=parts)
    return n_parts
