"""Restatement jobs: merge updates into activity, rebuild, diff and refresh reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.operators import incremental as inc
from subflow.operators import merge, revisions
from subflow.session import path_exists, run_folder, write_and_reload, write_once
from subflow.sources.activity import activity_table, updates_table
from subflow.sources.stores import (
    REPORT_PARTITIONS,
    create_activity_store,
    merge_into_activity_store,
    overwrite_partitions,
    read_activity_store,
    read_report,
    read_stats,
    refresh_tails,
    updated_rows,
    upserted_rows,
)


def stored_changes(spark: SparkSession, base_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Activity, and the signed changes that the updates make to it; the winning updates are written first."""
    activity = activity_table(spark, base_dir)
    winners = write_and_reload(merge.winning_updates(updates_table(spark, base_dir)), f"{work}/winners")
    return activity, merge.restated_changes(activity, winners)


def apply_updates(spark: SparkSession, store_path: str, updates: DataFrame, work: str) -> DataFrame:
    """Quarantine bad updates, then merge the rest into a stored activity table in place."""
    write_and_reload(merge.quarantined_updates(updates), f"{work}/quarantine")
    winners = write_and_reload(merge.winning_updates(updates), f"{work}/winners")
    merge_into_activity_store(spark, store_path, winners, f"{work}/staged")
    return read_activity_store(spark, store_path)


def activity_merge(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the updates into a stored copy of activity, in place, and return it.

    Without ``store_path`` the job first copies activity into a fresh store
    under the shared folder (the source tables are never modified).
    """
    work = run_folder(spark, "activity_merge")
    if store_path is None:
        store_path = f"{work}/activity"
        create_activity_store(activity_table(spark, base_dir), store_path)
    return apply_updates(spark, store_path, updates_table(spark, base_dir), f"{work}/batch")


def merged_full_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The full report over activity after the updates, written by grain."""
    work = run_folder(spark, "merged_full_report")
    activity, changes = stored_changes(spark, base_dir, f"{work}_updates")
    stats = inc.section_stats(activity.withColumn("sign", F.lit(1)).unionByName(changes))
    return write_and_reload(inc.report_of(stats), out_path or work, partition_by=["grain"])


def report_restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows that the updates add, remove or change."""
    return merge.report_diff(*stored_changes(spark, base_dir, run_folder(spark, "report_restatement_diff")))


def build_report_store(activity: DataFrame, store: str) -> None:
    """Write the report and its period statistics, partitioned by grain and year."""
    stats = write_and_reload(inc.section_stats(activity.withColumn("sign", F.lit(1))), f"{store}/stats", REPORT_PARTITIONS)
    inc.report_of(stats).write.mode("overwrite").partitionBy(*REPORT_PARTITIONS).parquet(f"{store}/report")


def read_report_store(spark: SparkSession, store: str) -> DataFrame:
    return read_report(spark, f"{store}/report")


def refresh_report_store(spark: SparkSession, store: str, activity_path: str,
                         updates: DataFrame, work: str) -> dict:
    """Bring a stored report up to date with a batch of updates.

    Computes the signed delta of the updated keys, adds it to the statistics
    partitions it touches, recomputes each touched section from its earliest
    changed period on, rewrites only the (grain, year) report partitions whose
    rows change, and merges the updates into the stored activity. Returns
    counts of what was rewritten.

    ``work`` is the batch's own folder. Every result is staged there before the
    table it came from changes, so a batch that was interrupted is finished by
    running it again with the same folder, before any later batch. A finished
    batch that is run again does nothing.
    """
    finished = f"{work}/finished"
    if path_exists(spark, f"{finished}/_SUCCESS"):
        return {"report_partitions": 0, "activity_years": 0}
    winners = write_once(merge.winning_updates(updates), f"{work}/winners")
    write_once(merge.quarantined_updates(updates), f"{work}/quarantine")
    old = updated_rows(spark, activity_path, winners).withColumn("sign", F.lit(-1))
    new = upserted_rows(winners).withColumn("sign", F.lit(1))
    delta = inc.section_stats(old.unionByName(new))
    nonzero = F.lit(False)
    for c in inc.STAT_COLUMNS:
        nonzero = nonzero | (F.coalesce(F.col(c), F.lit(0)) != 0)
    delta = write_once(delta.where(nonzero), f"{work}/delta")

    # The delta's (grain, year) partitions of the statistics become the sum of
    # their current rows and the delta; all other partitions are untouched.
    stats_path = f"{store}/stats"
    n_parts = 0
    if not delta.isEmpty():
        parts = delta.select(*REPORT_PARTITIONS).distinct()
        current = read_stats(spark, stats_path).join(F.broadcast(parts), REPORT_PARTITIONS, "left_semi")
        summed = current.unionByName(delta.select(*inc.PERIOD, *inc.STAT_COLUMNS)).groupBy(
            *inc.PERIOD
        ).agg(*[F.sum(c).alias(c) for c in inc.STAT_COLUMNS]).where(F.col("rows") != 0)
        staged = write_once(summed, f"{work}/staged_stats", partition_by=REPORT_PARTITIONS)
        overwrite_partitions(staged, stats_path, REPORT_PARTITIONS, expected=parts)
        n_parts = refresh_tails(spark, f"{store}/report", stats_path, delta.select(*inc.PERIOD),
                                f"{work}/report", stage=write_once)

    years = 0
    if not winners.isEmpty():
        years = merge_into_activity_store(spark, activity_path, winners, f"{work}/staged_activity")
    done = {"report_partitions": n_parts, "activity_years": years}
    spark.createDataFrame([done]).write.mode("overwrite").parquet(finished)
    return done


def incremental_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the report of activity, then refresh it with the batch of updates.

    The stored report ends equal to the report of the merged activity while
    only the report partitions whose rows change are rewritten.
    """
    work = run_folder(spark, "incremental_report_refresh")
    activity_path = f"{work}/activity"
    store = f"{work}/store"
    activity = create_activity_store(activity_table(spark, base_dir), activity_path)
    build_report_store(activity, store)
    refresh_report_store(spark, store, activity_path, updates_table(spark, base_dir), f"{work}/batch1")
    return read_report_store(spark, store)


def _known_changes(spark: SparkSession, base_dir: str, work: str, known: Callable[[Column], Column]) -> DataFrame:
    history = write_and_reload(revisions.update_history(updates_table(spark, base_dir), known), f"{work}/updates")
    return revisions.dated_changes(activity_table(spark, base_dir), history, known)


def report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the monthly report that late and restated activity changed after publication, by month end."""
    work = run_folder(spark, "report_revisions")
    return revisions.monthly_revisions(_known_changes(spark, base_dir, work, revisions.month_end_after))


def closed_month_ledger(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Flows booked month by month, with what became known later as adjustments of the month then open."""
    work = run_folder(spark, "closed_month_ledger")
    ledger = revisions.closed_ledger(_known_changes(spark, base_dir, f"{work}_updates", revisions.month_still_open))
    return write_and_reload(ledger, out_path or work)
