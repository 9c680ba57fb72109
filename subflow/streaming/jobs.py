"""Structured Streaming jobs over activity and workbook files.

Every job keeps its progress (files read, aggregation state) in a checkpoint
folder, so it can be stopped and restarted without losing or repeating rows.
``run`` starts a query with the available-now trigger: it processes what has
landed, in as many micro-batches as needed, then stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subflow.functions.calendar import day_of
from subflow.operators import incremental as inc
from subflow.schema import FLOWS
from subflow.session import unsorted_partitions, write_and_reload
from subflow.sources import workbooks as wb
from subflow.sources.activity import to_typed
from subflow.session import path_exists
from subflow.sources.stores import REPORT_PARTITIONS, overwrite_partitions, read_stats, refresh_tails
from subflow.streaming.sources import latest_rows, snapshot_log, write_batch

# Every this many micro-batches a result log gets a snapshot of its latest rows.
SNAPSHOT_EVERY = 50


def _log_batch(df: DataFrame, log_path: str, keys: list[str], batch_id: int) -> None:
    """Log a micro-batch and, every SNAPSHOT_EVERY batches, snapshot the log."""
    write_batch(df, log_path, batch_id)
    if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
        snapshot_log(df.sparkSession, log_path, keys, log_path + "_snapshots", batch_id)


def run(writer: DataStreamWriter, interval: str | None = None) -> StreamingQuery | None:
    """Start a streaming query.

    Without ``interval`` the query processes everything that has landed (in
    as many micro-batches as needed) and stops: the mode for scheduled runs.
    With an interval such as "1 minute" it keeps running and the started
    query is returned to the caller.
    """
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


# Typed activity ingestion -------------------------------------------------

def ingest_activity(stream: DataFrame, table_path: str, checkpoint: str,
                    interval: str | None = None) -> StreamingQuery | None:
    """Append arriving activity rows to the typed table, partitioned by year.

    The file sink commits each micro-batch in its own log, so readers see
    every row exactly once even when a batch is retried after a failure.
    """
    typed = to_typed(stream).withColumn("activity_year", F.year("activity_date"))
    # The query keeps the settings of its start.
    with unsorted_partitions(stream.sparkSession):
        return run(
            typed.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", table_path)
            .partitionBy("activity_year")
            .outputMode("append"),
            interval,
        )


# Running period flows -----------------------------------------------------

PERIOD_FLOW_KEYS = ["grain", "is_total", "market", "year", "period"]


def running_period_flows(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of flows per grain, section and period, closed or not."""
    stats = inc.stream_section_stats(stream)
    return stats.select(
        *PERIOD_FLOW_KEYS,
        F.col("rows").cast("bigint").alias("rows"),
        *[F.when(F.col(f"n_{c}") > 0, F.col(f"s_{c}")).alias(c) for c in FLOWS],
    ).withColumn("net_gain", F.col("new_subscriptions") - F.col("total_disconnects"))


def maintain_period_flows(stream: DataFrame, log_path: str, checkpoint: str,
                          interval: str | None = None) -> StreamingQuery | None:
    """Keep running flow totals; each micro-batch logs the periods it updated."""
    flows = running_period_flows(stream)
    return run(
        flows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _log_batch(df, log_path, PERIOD_FLOW_KEYS, batch_id)),
        interval,
    )


def read_period_flows(spark: SparkSession, log_path: str) -> DataFrame:
    """Current running totals: the latest logged row of every period."""
    return latest_rows(spark, log_path, PERIOD_FLOW_KEYS, log_path + "_snapshots")


# Continuous roll-forward report -------------------------------------------

def _upsert_stats(spark: SparkSession, stats_path: str, updated: DataFrame, work: str) -> None:
    if not path_exists(spark, stats_path):
        updated.write.mode("overwrite").partitionBy(*REPORT_PARTITIONS).parquet(stats_path)
        return
    parts = updated.select(*REPORT_PARTITIONS).distinct()
    in_parts = read_stats(spark, stats_path).join(F.broadcast(parts), REPORT_PARTITIONS, "left_semi")
    cond = reduce(lambda a, b: a & b, [in_parts[k].eqNullSafe(updated[k]) for k in inc.PERIOD])
    kept = in_parts.join(updated, cond, "left_anti")
    staged = write_and_reload(kept.unionByName(updated), f"{work}/stats",
                              partition_by=REPORT_PARTITIONS)
    overwrite_partitions(staged, stats_path, REPORT_PARTITIONS)


def _refresh_report(spark: SparkSession, store: str, updated: DataFrame, batch_id: int) -> None:
    work = f"{store}/_work/batch_id={batch_id}"
    updated = write_and_reload(updated, f"{work}/updated")
    stats_path = f"{store}/stats"
    _upsert_stats(spark, stats_path, updated, work)
    refresh_tails(spark, f"{store}/report", stats_path, updated.select(*inc.PERIOD), f"{work}/report")


def maintain_rollforward(stream: DataFrame, store: str, checkpoint: str,
                         interval: str | None = None) -> StreamingQuery | None:
    """Keep the full report current while activity arrives.

    The checkpointed aggregation holds every section's period statistics; each
    micro-batch replaces the updated periods in the stored statistics and
    recomputes each touched section from its earliest updated period on,
    rewriting only changed partitions.
    A late row updates its period, the next period's beginning stock and
    whether its period is reported.
    """
    spark = stream.sparkSession
    stats = inc.stream_section_stats(stream)
    return run(
        stats.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _refresh_report(spark, store, df, batch_id)),
        interval,
    )


# Monthly flows with a closing delay -----------------------------------------

MONTHLY_KEYS = ["is_total", "market", "year", "month"]


def monthly_flows_with_close(stream: DataFrame, close_days: int = 3) -> DataFrame:
    """Streaming monthly flows per section, split into counted and too-late rows.

    A row counts for its month when it was loaded before midnight starting
    day ``close_days + 1`` of the next month; otherwise it is dropped and only
    counted in dropped_rows. Lateness is judged on loaded_at, so the result
    does not depend on the order in which rows arrive.
    """
    d = day_of("activity_date")
    month_start = F.trunc(d, "month")
    close_at = F.date_add(F.add_months(month_start, 1), close_days).cast("timestamp_ntz")
    rows = stream.where(F.col("activity_date").isNotNull()).select(
        F.year(d).alias("year"), F.month(d).alias("month"), "market", "loaded_at",
        close_at.alias("close_at"), *FLOWS,
    )
    sections = F.array(
        F.struct(F.lit(False).alias("is_total"), F.col("market").alias("section_market")),
        F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("section_market")),
    )
    both = rows.select("*", F.inline(sections)).where(
        F.col("is_total") | F.col("section_market").isNotNull()
    ).drop("market").withColumnRenamed("section_market", "market")
    counted = F.col("loaded_at") < F.col("close_at")
    return both.groupBy(*MONTHLY_KEYS).agg(
        *[F.sum(F.when(counted, F.col(c))).alias(c) for c in FLOWS],
        F.count(F.when(~counted, F.lit(1))).alias("dropped_rows"),
        F.max("close_at").alias("close_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def maintain_monthly_flows(stream: DataFrame, log_path: str, checkpoint: str,
                           close_days: int = 3,
                           interval: str | None = None) -> StreamingQuery | None:
    """Keep monthly flows per section; each micro-batch logs the months it updated."""
    flows = monthly_flows_with_close(stream, close_days)
    return run(
        flows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _log_batch(df, log_path, MONTHLY_KEYS, batch_id)),
        interval,
    )


def closed_months(spark: SparkSession, log_path: str) -> DataFrame:
    """Months whose close time the stream has passed, as last logged.

    The stream's clock is the latest loaded_at it has seen; a month is
    published once that clock reaches its close time, and its dropped_rows
    keep counting rows that arrive later.
    """
    latest = latest_rows(spark, log_path, MONTHLY_KEYS, log_path + "_snapshots")
    clock = latest.agg(F.max("last_loaded_at")).scalar()
    return latest.where(F.col("close_at") <= clock).select(*MONTHLY_KEYS, *FLOWS, "dropped_rows")


def monthly_flows(spark: SparkSession, log_path: str) -> DataFrame:
    """All months seen so far, closed or still open, as last logged."""
    latest = latest_rows(spark, log_path, MONTHLY_KEYS, log_path + "_snapshots")
    return latest.select(*MONTHLY_KEYS, *FLOWS, "dropped_rows")


# Workbook ingestion -------------------------------------------------------

def _ingest_workbook_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    packages = write_and_reload(wb.open_packages(df), f"{out_dir}/packages/batch_id={batch_id}")
    rows, bad_rows, bad_files = wb.ingest(packages)
    write_batch(bad_rows, f"{out_dir}/bad_rows", batch_id)
    write_batch(bad_files, f"{out_dir}/bad_files", batch_id)
    write_batch(rows, f"{out_dir}/rows", batch_id)


def ingest_workbooks(listing_stream: DataFrame, out_dir: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery | None:
    """Ingest each newly landed workbook once, with the batch quarantine rules."""
    return run(
        listing_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _ingest_workbook_batch(df, out_dir, batch_id)),
        interval,
    )


def read_ingested_workbooks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select(*wb.INGESTED_COLUMNS)
