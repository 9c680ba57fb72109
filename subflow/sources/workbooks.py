"""Bulk ingestion of activity workbooks landed in a folder.

Plan: the listing (path, content) is read as a table or as ``binaryFile``;
``mapInArrow`` opens each package once (see :mod:`subflow.sources.xlsx`) and
returns its header cells and data rows as arrays; everything after that is a
narrow projection: header names are matched to column positions with
higher-order array functions, rows are exploded, serial dates decoded, and
whole numbers checked. No step shuffles, so ingestion scales with the number
of files and tasks. A workbook cannot be split, so one file is one unit of
work and must fit in a task's memory; a task's other files take none meanwhile.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subflow.functions.shipping import ship_by_value
from subflow.schema import FLOWS, REQUIRED_COLUMNS, STOCK
from subflow.sources import xlsx

ship_by_value(__name__)
ship_by_value(xlsx.__name__)

NUMERIC_COLUMNS = FLOWS + (STOCK,)
CELL = "struct<col:int,kind:string,text:string>"
PACKAGE_SCHEMA = (
    "path string, error string, first_sheet string, date_system int, "
    f"header array<{CELL}>, rows array<struct<row:int,cells:array<{CELL}>>>"
)
INGESTED_COLUMNS = ("path", "row_number", "activity_date", "market") + NUMERIC_COLUMNS

_CELL_TYPE = pa.struct([("col", pa.int32()), ("kind", pa.string()), ("text", pa.string())])
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("error", pa.string()),
        ("first_sheet", pa.string()),
        ("date_system", pa.int32()),
        ("header", pa.list_(_CELL_TYPE)),
        ("rows", pa.list_(pa.struct([("row", pa.int32()), ("cells", pa.list_(_CELL_TYPE))]))),
    ]
)


def _cells(cells):
    return [{"col": c, "kind": k, "text": t} for c, k, t in cells]


def _open_packages(batches):
    """mapInArrow body: one output row per input file.

    Each file's cells are sent on before the next file is opened, so that a worker never holds
    more than one file's cells, however many files its task has.
    """
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            try:
                if not content.is_valid:
                    raise xlsx.UnreadableWorkbook("no content")
                sheet = xlsx.read_first_sheet(content.as_py())
                found = {
                    "error": None,
                    "first_sheet": sheet["first_sheet"],
                    "date_system": sheet["date_system"],
                    "header": _cells(sheet["header"]),
                    "rows": [{"row": n, "cells": _cells(c)} for n, c in sheet["rows"]],
                }
            except xlsx.UnreadableWorkbook as exc:
                found = {"error": str(exc) or "unreadable"}
            yield pa.RecordBatch.from_pylist([{"path": path.as_py()} | found], schema=_ARROW_SCHEMA)


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """List workbook files of a folder tree as (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def open_packages(listing: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per file: error (null when readable), first sheet, date system, cells.

    Parsing is CPU work per file, while a listing table may hold many files in
    one split, so the files are first spread over ``tasks`` tasks (default:
    the cluster's parallelism). An explicit count is used because byte-based
    coalescing would pack small files back into a few tasks.
    """
    n = tasks or listing.sparkSession.sparkContext.defaultParallelism
    spread = listing.select("path", "content").repartition(n)
    return spread.mapInArrow(_open_packages, PACKAGE_SCHEMA)


def _header_position(name: str) -> Column:
    """Column index of the first header cell named exactly ``name``, else null."""
    hits = F.filter("header", lambda h: h["text"] == F.lit(name))
    return F.array_min(F.transform(hits, lambda h: h["col"]))


def inventory(packages: DataFrame) -> DataFrame:
    """Status, first sheet, date system, data rows and missing columns per file."""
    names = F.transform("header", lambda h: h["text"])
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), names))
    readable = F.col("error").isNull()
    status = (
        F.when(~readable, F.lit("unreadable"))
        .when(F.size(missing) > 0, F.lit("missing_column"))
        .otherwise(F.lit("ok"))
    )
    return packages.select(
        "path",
        status.alias("status"),
        F.when(readable, F.col("first_sheet")).alias("first_sheet"),
        F.when(readable, F.col("date_system")).alias("date_system"),
        F.when(readable, F.size("rows")).cast("int").alias("data_rows"),
        F.when(readable, missing).alias("missing_columns"),
    )


def _serial_to_timestamp(serial: Column, date_system: Column) -> Column:
    """Decode a spreadsheet serial day number, a fraction giving the time of day."""
    base = F.when(date_system == 1904, F.expr("TIMESTAMP_NTZ '1904-01-01 00:00:00'")).otherwise(
        F.expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'")
    )
    # Serial numbers beyond the year 9999 are no dates.
    serial = F.when((serial >= 0) & (serial < 2_958_466), serial)
    micros = F.round(serial * F.lit(86_400_000_000.0)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, base)


def _whole_number(cell: Column) -> Column:
    """The cell as a whole number, or null: number cells, and text that is nothing but digits."""
    text = cell["text"]
    plain = (cell["kind"] == "n") | ((cell["kind"] == "s") & text.rlike(r"^\s*-?[0-9]+\s*\z"))
    # Decimals keep all digits of large numbers, which doubles would round.
    d = F.when(plain, F.trim(text).try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def _cell_at(position: Column) -> Column:
    """The cell of the current row in the given column, or null when omitted."""
    return F.try_element_at(F.filter("r.cells", lambda x: x["col"] == position), F.lit(1))


def cell_rows(packages: DataFrame) -> DataFrame:
    """One row per data row of every readable file with all required columns.

    Columns: path, row_number, date_system, and for each required column the
    matched cell's kind and text (null when the cell is omitted).
    """
    positions = {c: _header_position(c) for c in REQUIRED_COLUMNS}
    complete = F.lit(True)
    for pos in positions.values():
        complete = complete & pos.isNotNull()
    located = packages.where(F.col("error").isNull()).select(
        "path", "date_system", "rows",
        *[pos.alias(f"_pos_{c}") for c, pos in positions.items()],
    ).where(complete)
    exploded = located.select(
        "path", "date_system", *[f"_pos_{c}" for c in REQUIRED_COLUMNS],
        F.explode("rows").alias("r"),
    )
    picked = [_cell_at(F.col(f"_pos_{c}")).alias(f"_cell_{c}") for c in REQUIRED_COLUMNS]
    return exploded.select(
        "path", F.col("r.row").alias("row_number"), "date_system", *picked
    )


def decode_rows(cells: DataFrame) -> DataFrame:
    """Typed activity values and the list of columns that failed to decode."""
    def text(c):
        return F.col(f"_cell_{c}.text")

    values = {}
    bad = []
    for c in NUMERIC_COLUMNS:
        v = _whole_number(F.col(f"_cell_{c}"))
        values[c] = v
        bad.append(F.when(text(c).isNotNull() & v.isNull(), F.lit(c)))
    # The number behind a true or false cell is no day.
    serial = F.when(F.col("_cell_activity_date.kind").isin("n", "s"), text("activity_date").try_cast("double"))
    iso = F.col("_cell_activity_date.kind") == "d"
    iso_value = F.try_to_timestamp(text("activity_date")).cast("timestamp_ntz")
    values["activity_date"] = F.when(iso, iso_value).otherwise(
        _serial_to_timestamp(serial, F.col("date_system"))
    )
    bad.append(F.when(text("activity_date").isNotNull() & values["activity_date"].isNull(),
                      F.lit("activity_date")))
    values["market"] = text("market")
    failed = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return cells.select(
        "path", "row_number",
        *[values[c].alias(c) for c in ("activity_date", "market") + NUMERIC_COLUMNS],
        failed.alias("bad_columns"),
    )


def ingest(packages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split workbook content into (rows, bad rows, bad files).

    rows: ingested activity rows keyed by path and sheet row number.
    bad rows: rows with a value that is not a number where one is required.
    bad files: unreadable files and files missing a required column, with reason.
    """
    decoded = decode_rows(cell_rows(packages))
    ok = decoded.where(F.size("bad_columns") == 0).select(*INGESTED_COLUMNS)
    bad_rows = decoded.where(F.size("bad_columns") > 0).select(
        "path", "row_number", F.lit("non-numeric value").alias("reason"), "bad_columns"
    )
    inv = inventory(packages)
    bad_files = inv.where(F.col("status") != "ok").select(
        "path", "status",
        F.when(F.col("status") == "unreadable", F.lit("package or first sheet unreadable"))
        .otherwise(F.concat(F.lit("missing "), F.array_join("missing_columns", ", ")))
        .alias("reason"),
    )
    return ok, bad_rows, bad_files
