"""Workbook jobs: inventory of landed files and bulk ingestion into activity rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subflow.operators import rollforward as rf
from subflow.plans.report import write_sheets
from subflow.session import run_folder, write_and_reload
from subflow.sources import workbooks as wb
from subflow.sources.activity import workbooks_table


def workbook_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, first sheet, date system, data rows and missing columns of every file."""
    return wb.inventory(wb.open_packages(workbooks_table(spark, base_dir)))


def ingest_listing(listing: DataFrame, out_dir: str) -> DataFrame:
    """Ingest a listing of workbook files into out_dir and return the ingested rows.

    Writes ``rows`` (the activity rows), ``bad_rows`` and ``bad_files``. The
    packages are opened once and kept as a written table, so the three
    outputs do not each re-read and re-parse the files.
    """
    packages = write_and_reload(wb.open_packages(listing), f"{out_dir}/packages")
    rows, bad_rows, bad_files = wb.ingest(packages)
    write_and_reload(bad_rows, f"{out_dir}/bad_rows")
    write_and_reload(bad_files, f"{out_dir}/bad_files")
    return write_and_reload(rows, f"{out_dir}/rows")


def workbook_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-ingest the landed workbooks, quarantining bad files and rows."""
    return ingest_listing(workbooks_table(spark, base_dir), out_dir or run_folder(spark, "workbook_ingest"))


def workbook_folder_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-ingest every .xlsx file found under a landing folder."""
    return ingest_listing(wb.read_landing_folder(spark, folder),
                          out_dir or run_folder(spark, "workbook_ingest"))


def workbook_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """From landed workbooks to the published report: ingest them all, then write it by sheet.

    Bad files and rows are quarantined beside the ingested rows and never stop the report for the rest.
    """
    folder = out_dir or run_folder(spark, "workbook_report")
    rows = workbook_ingest(spark, base_dir, f"{folder}/ingest")
    return write_sheets(rf.full_report(rows), f"{folder}/report")
