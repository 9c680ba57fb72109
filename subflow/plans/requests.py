"""Request jobs: validate analyst requests and answer the valid ones in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.operators import requests as req
from subflow.session import run_folder, write_and_reload
from subflow.sources.activity import activity_table, requests_table


def write_quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Write the invalid requests with their reason and return them read back."""
    bad = checked.where(~F.col("valid")).drop("valid")
    return write_and_reload(bad, path)


def request_validation(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Each distinct request with whether it can run and, if not, why."""
    checked = req.validate(requests_table(spark, base_dir))
    folder = quarantine_path or run_folder(spark, "request_quarantine")
    stored = write_and_reload(checked, folder + "_checked")
    write_quarantine(stored, folder)
    return stored.select("request_id", "valid", "reason")


def requested_sections(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Answer every valid request with its section, written partitioned by request.

    Invalid requests go to a quarantine table beside the answers.
    """
    folder = out_path or run_folder(spark, "requested_sections")
    checked = write_and_reload(req.validate(requests_table(spark, base_dir)), folder + "/requests")
    write_quarantine(checked, folder + "/quarantine")
    report = write_and_reload(req.answerable_report(activity_table(spark, base_dir)), folder + "/report")
    answers = write_and_reload(req.answer(checked, report), folder + "/rows")
    # One task per request writes its partition: one file per request folder
    # instead of one per task and request. A request holds at most one
    # section's periods, so no task receives more than that.
    answers.repartition("request_id").write.mode("overwrite").partitionBy("request_id").parquet(folder + "/answers")
    # The same rows from a few files, not from one per request.
    return answers
