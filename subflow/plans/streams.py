"""Streaming jobs over a folder of tables: each takes (spark, base_dir).

Each job reads its table as a stream of files, runs until everything that has
landed is processed, and returns its result table. State and progress live in
a checkpoint under the session's shared folder, so running the job again with
the same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subflow.schema import TYPED_ACTIVITY_SCHEMA
from subflow.session import run_folder
from subflow.sources.stores import read_report
from subflow.streaming import jobs
from subflow.streaming.sources import activity_stream, table_glob, workbook_listing_stream


def streaming_activity_ingest(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Typed activity table appended from the activity stream, exactly once."""
    work = work or run_folder(spark, "streaming_activity_ingest")
    stream = activity_stream(spark, table_glob(base_dir, "activity"))
    jobs.ingest_activity(stream, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*TYPED_ACTIVITY_SCHEMA.fieldNames())


def streaming_period_flows(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running flow totals per grain, section and period from the activity stream."""
    work = work or run_folder(spark, "streaming_period_flows")
    stream = activity_stream(spark, table_glob(base_dir, "activity"))
    jobs.maintain_period_flows(stream, f"{work}/results", f"{work}/checkpoint")
    return jobs.read_period_flows(spark, f"{work}/results")


def streaming_rollforward(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The full report maintained from the activity stream, late rows included."""
    work = work or run_folder(spark, "streaming_rollforward")
    stream = activity_stream(spark, table_glob(base_dir, "activity"))
    jobs.maintain_rollforward(stream, f"{work}/store", f"{work}/checkpoint")
    return read_report(spark, f"{work}/store/report")


def streaming_monthly_flows_watermark(spark: SparkSession, base_dir: str,
                                      work: str | None = None) -> DataFrame:
    """Monthly flows per section, counting rows loaded within three days of the month's end.

    All input has been processed when this returns, so months still open are in the result too.
    """
    work = work or run_folder(spark, "streaming_monthly_flows_watermark")
    stream = activity_stream(spark, table_glob(base_dir, "activity"))
    jobs.maintain_monthly_flows(stream, f"{work}/results", f"{work}/checkpoint")
    return jobs.monthly_flows(spark, f"{work}/results")


def streaming_workbook_ingest(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Activity rows of every landed workbook, each file ingested once."""
    work = work or run_folder(spark, "streaming_workbook_ingest")
    stream = workbook_listing_stream(spark, table_glob(base_dir, "workbooks"))
    jobs.ingest_workbooks(stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.read_ingested_workbooks(spark, f"{work}/out")
