"""The report as spreadsheet files: one workbook per section with a sheet per grain.

A section's periods are bounded by the calendar, so each is one row of arrays by the time a task turns it
into a file. Tasks write the files themselves, to any file system that Arrow can open; rows never pass
through the Spark driver. A task that is run again writes the same file again.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zipfile
from collections.abc import Iterator
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.functions.shipping import ship_by_value
from subflow.schema import GRAINS, METRIC_COLUMNS, METRICS, PERIOD_KEYS, SHEET_NAMES, TOTAL_TITLE

ship_by_value(__name__)

COUNTS = {"week": "weeks", "month": "months", "quarter": "quarters"}
INDEX_SCHEMA = "is_total boolean, market string, weeks int, months int, quarters int, file string"
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
#: Characters that XML cannot hold, and the carriage return, which it would change.
_NOT_IN_XML = re.compile("[\x00-\x08\x0b-\x1f￾￿]")


def _cell(column: int, row: int, value: int | str | None) -> str:
    letters = ""
    while column:
        column, rest = divmod(column - 1, 26)
        letters = chr(65 + rest) + letters
    if value is None:
        return ""
    if isinstance(value, str):
        text = _NOT_IN_XML.sub(lambda m: f"_x{ord(m[0]):04X}_", value)
        return f'<c r="{letters}{row}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
    return f'<c r="{letters}{row}"><v>{value}</v></c>'


def _sheet(title: str, grain: str, periods: list[dict]) -> str:
    """Title in A1; from row 3 on, labels and a column of numbers per period."""
    rows = [(1, [title])]
    if periods:
        labels = [("year", "Year"), ("period", grain.capitalize()), *METRICS]
        rows += [(at, [label, *(p[key] for p in periods)]) for at, (key, label) in enumerate(labels, start=3)]
    cells = [f'<row r="{at}">{"".join(_cell(i, at, v) for i, v in enumerate(values, start=1))}</row>' for at, values in rows]
    return f'{_HEAD}<worksheet xmlns="{_MAIN}"><sheetData>{"".join(cells)}</sheetData></worksheet>'


def workbook(title: str, sheets: dict[str, list[dict]]) -> bytes:
    """An .xlsx file with a sheet per grain; ``sheets`` holds each grain's report rows in order."""
    ids = dict(enumerate(sheets, start=1))
    listed = "".join(f'<sheet name="{SHEET_NAMES[g]}" sheetId="{i}" r:id="rId{i}"/>' for i, g in ids.items())
    links = "".join(f'<Relationship Id="rId{i}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in ids)
    types = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_TYPE}.worksheet+xml"/>' for i in ids)
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">'
                               '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                               f'<Override PartName="/xl/workbook.xml" ContentType="{_TYPE}.sheet.main+xml"/>{types}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">'
                       f'<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets>{listed}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">{links}</Relationships>',
    }
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for name, xml in parts.items():
            z.writestr(zipfile.ZipInfo(name), _HEAD + xml, zipfile.ZIP_DEFLATED)
        for i, grain in ids.items():
            z.writestr(zipfile.ZipInfo(f"xl/worksheets/sheet{i}.xml"), _sheet(title, grain, sheets[grain]), zipfile.ZIP_DEFLATED)
    return packed.getvalue()


def file_name(market: str | None) -> str:
    """A name that any file system takes and no other market has; the total's is 'total.xlsx'."""
    if market is None:
        return "total.xlsx"
    readable = re.sub(r"[^A-Za-z0-9]+", "-", market).strip("-").lower()[:60]
    return f"market-{readable}-{hashlib.sha256(market.encode()).hexdigest()[:16]}.xlsx"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as Spark writes it, such as file:/shared or hdfs://host/shared."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_workbooks(report: DataFrame, folder: str) -> DataFrame:
    """Write a workbook per section of a full report into a folder; returns a row per file.

    Evaluate the result once, by writing it as a table: every evaluation writes the files again.
    """
    sections = report.groupBy("is_total", "market").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("grain") == g, F.struct(*PERIOD_KEYS, *METRIC_COLUMNS)))).alias(g) for g in GRAINS])

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root)
        for batch in batches:
            written = []
            for at in range(batch.num_rows):
                section = batch.slice(at, 1).to_pylist()[0]
                sheets = {g: section[g] for g in GRAINS}
                name = file_name(None if section["is_total"] else section["market"])
                unfinished = f"{root}/.{uuid.uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(workbook(TOTAL_TITLE if section["is_total"] else section["market"], sheets))
                files.move(unfinished, f"{root}/{name}")
                written.append({"is_total": section["is_total"], "market": section["market"], "file": name}
                               | {COUNTS[g]: len(sheets[g]) for g in GRAINS})
            yield pa.RecordBatch.from_pylist(written, index)

    index = pa.schema([("is_total", pa.bool_()), ("market", pa.string()), *((c, pa.int32()) for c in COUNTS.values()), ("file", pa.string())])
    return sections.mapInArrow(on_batches, INDEX_SCHEMA)


def with_content(index: DataFrame, folder: str, file: str = "file") -> DataFrame:
    """Replace the file names of a table by the files' content."""
    schema = index.drop(file).withColumn("content", F.lit(b"")).schema

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                content = []
                for name in part.column(file).to_pylist():
                    with files.open_input_stream(f"{root}/{name}") as held:
                        content.append(held.read())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in schema.names[:-1]), pa.array(content, pa.binary())], schema.names)

    return index.mapInArrow(on_batches, schema)
