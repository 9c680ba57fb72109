"""Workbook inventory and ingestion on small made-up packages, batch and streaming."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pyarrow as pa
import pytest

from subflow.operators import rollforward as rf
from subflow.plans.workbooks import workbook_report
from subflow.schema import METRICS, WORKBOOKS_SCHEMA
from subflow.sources import workbooks as wb
from subflow.sources.workbook_files import with_content, write_workbooks
from subflow.sources.xlsx import UnreadableWorkbook, _sheet_rows, read_first_sheet
from subflow.streaming import jobs
from subflow.streaming.sources import workbook_listing_stream
from helpers import activity_frame
from xlsx_maker import make_xlsx

HEADER = ["activity_date", "market", "new_subscriptions", "self_install", "professional_install",
          "total_disconnects", "post_install_returns", "disconnects", "total_subscribers"]

# Reordered columns plus an extra one; an omitted cell; text where a number belongs.
REORDERED = ["total_subscribers", "market", "region_code", "activity_date", "new_subscriptions",
             "self_install", "professional_install", "total_disconnects", "post_install_returns",
             "disconnects"]
FILE_A = [
    REORDERED,
    [100, "Alpha Town", "R1", 43831, 5, 3, 2, 1, 0, 1],
    [101, "Alpha Town", "R1", 43832.5, 6, None, 6, 2, 1, 1],
    [102, "Alpha Town", "R1", 43833, "n/a", 1, 1, 0, 0, 0],
]
FILE_B = [HEADER, [1462, " Beta  City", 7, 4, 3, 2, 1, 1, 500]]          # 1904 system
FILE_C = [HEADER[:-1], [43831, "Gamma", 1, 1, 0, 0, 0, 0]]               # no stock column
FILES = {
    "/landing/a.xlsx": make_xlsx(FILE_A, notes_first_file=True),
    "/landing/b.xlsx": make_xlsx(FILE_B, date1904=True, use_shared=False),
    "/landing/c.xlsx": make_xlsx(FILE_C),
    "/landing/d.xlsx": make_xlsx(FILE_A)[:200],                            # truncated
}


def listing(spark, files=FILES):
    rows = [(p, dt.datetime(2024, 1, 1), len(b), b) for p, b in files.items()]
    return spark.createDataFrame(rows, WORKBOOKS_SCHEMA)


def test_reader_follows_workbook_order():
    sheet = read_first_sheet(FILES["/landing/a.xlsx"])
    assert sheet["first_sheet"] == "Activity"
    assert [t for _, _, t in sheet["header"]] == REORDERED
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(FILES["/landing/d.xlsx"])


def test_inventory(spark):
    inv = {r.path: r for r in wb.inventory(wb.open_packages(listing(spark))).collect()}
    assert (inv["/landing/a.xlsx"].status, inv["/landing/a.xlsx"].data_rows) == ("ok", 3)
    assert inv["/landing/b.xlsx"].date_system == 1904
    assert inv["/landing/c.xlsx"].status == "missing_column"
    assert inv["/landing/c.xlsx"].missing_columns == ["total_subscribers"]
    d = inv["/landing/d.xlsx"]
    assert (d.status, d.first_sheet, d.data_rows, d.missing_columns) == ("unreadable", None, None, None)


EXPECTED = [
    ("/landing/a.xlsx", 2, dt.datetime(2020, 1, 1), "Alpha Town", 5, 3, 2, 1, 0, 1, 100),
    ("/landing/a.xlsx", 3, dt.datetime(2020, 1, 2, 12), "Alpha Town", 6, None, 6, 2, 1, 1, 101),
    ("/landing/b.xlsx", 2, dt.datetime(1908, 1, 2), " Beta  City", 7, 4, 3, 2, 1, 1, 500),
]


def test_each_file_is_sent_on_before_the_next_is_opened():
    files = pa.RecordBatch.from_pylist([{"path": p, "content": b} for p, b in FILES.items()] + [{"path": "/landing/e.xlsx", "content": None}])
    opened = list(wb._open_packages([files]))
    assert [b.column("path").to_pylist() for b in opened] == [[p] for p in [*FILES, "/landing/e.xlsx"]]
    assert opened[-1].column("error").to_pylist() == ["no content"]


def test_ingest_rows_and_quarantine(spark):
    rows, bad_rows, bad_files = wb.ingest(wb.open_packages(listing(spark)))
    assert sorted(tuple(r) for r in rows.collect()) == EXPECTED
    assert [(r.path, r.row_number, r.bad_columns) for r in bad_rows.collect()] == [
        ("/landing/a.xlsx", 4, ["new_subscriptions"])
    ]
    assert sorted((r.path, r.status) for r in bad_files.collect()) == [
        ("/landing/c.xlsx", "missing_column"), ("/landing/d.xlsx", "unreadable")
    ]


def test_streaming_ingest_processes_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    items = list(FILES.items())
    listing(spark, dict(items[:2])).write.parquet(os.path.join(landing, "part1"))
    jobs.ingest_workbooks(workbook_listing_stream(spark, landing + "/*"), out, ck)
    listing(spark, dict(items[2:])).write.parquet(os.path.join(landing, "part2"))
    jobs.ingest_workbooks(workbook_listing_stream(spark, landing + "/*"), out, ck)
    jobs.ingest_workbooks(workbook_listing_stream(spark, landing + "/*"), out, ck)
    got = sorted(tuple(r) for r in jobs.read_ingested_workbooks(spark, out).collect())
    assert got == EXPECTED


def test_iso_date_cells(spark):
    # Rewrite one made-up package so its first date cell is an ISO date cell.
    data = io.BytesIO(FILES["/landing/b.xlsx"])
    out = io.BytesIO()
    with zipfile.ZipFile(data) as src, zipfile.ZipFile(out, "w") as dst:
        for name in src.namelist():
            body = src.read(name)
            if name == "xl/worksheets/sheet1.xml":
                body = body.replace(b'<c r="A2"><v>1462</v></c>', b'<c r="A2" t="d"><v>2021-03-04T06:30:00</v></c>')
            dst.writestr(name, body)
    rows, bad_rows, _ = wb.ingest(wb.open_packages(listing(spark, {"/landing/iso.xlsx": out.getvalue()})))
    (row,) = rows.collect()
    assert row.activity_date == dt.datetime(2021, 3, 4, 6, 30)
    assert bad_rows.count() == 0


def test_rich_text_and_phonetic_runs():
    from xml.etree import ElementTree

    from subflow.sources.xlsx import _text_of

    # A made-up shared string item with two rich-text runs and a phonetic run.
    item = ElementTree.fromstring(
        '<si xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<r><t>Harbor</t></r><r><t xml:space="preserve">view Metro</t></r>'
        "<rPh><t>hidden</t></rPh></si>"
    )
    assert _text_of(item) == "Harborview Metro"


def test_only_numbers_and_dates_are_taken_as_such(spark):
    good = [43831, "Delta", 1, 1, 0, 0, 0, 0, 9007199254740993]
    odd = [[43831, "Delta", x, 1, 0, 0, 0, 0, 5] for x in (True, "5d", "1e3", 1.5, 12.00000000001)]
    odd += [[4045551234, *good[1:]], [True, *good[1:]], [*good[:2], "12", *good[3:]]]
    rows, bad_rows, _ = wb.ingest(wb.open_packages(listing(spark, {"/landing/e.xlsx": make_xlsx([HEADER, good, *odd])})))
    assert [(r.new_subscriptions, r.total_subscribers) for r in rows.orderBy("row_number").collect()] == [(1, 9007199254740993), (12, 9007199254740993)]
    assert [r.bad_columns for r in bad_rows.orderBy("row_number").collect()] == [["new_subscriptions"]] * 5 + [["activity_date"]] * 2


def test_every_section_is_a_workbook_of_its_own(spark, scratch):
    days = [dt.date(2019, 1, 31), dt.date(2019, 3, 31), dt.date(2020, 3, 31)]
    markets = ["Elm & <Oak>", " elm ", "a/../b\r", "Aggregate", "日本" * 60]
    rows = [(d, m, i, None, 0, 1, 0, 0, 100 * i) for i, d in enumerate(days, start=1) for m in markets] + [(days[1], None, 1, 0, 0, 0, 0, 0, 7)]
    report = rf.full_report(activity_frame(spark, rows)).cache()
    write_workbooks(report, f"file:{scratch}/files").write.parquet(f"{scratch}/index")
    assert len([f for f in os.listdir(f"{scratch}/files") if f.endswith(".xlsx") and not f.startswith(".")]) == len(markets) + 1
    written = with_content(spark.read.parquet(f"{scratch}/index"), f"{scratch}/files").collect()
    assert {r.market for r in written} == {*markets, None}
    for row in written:
        own = [r for r in report.collect() if (r.is_total, r.market) == (row.is_total, row.market)]
        first = read_first_sheet(row.content)
        assert first["first_sheet"] == "Weekly Report"
        assert first["header"] == [(1, "s", ("Aggregate" if row.is_total else row.market).replace("\r", "_x000D_"))]
        with zipfile.ZipFile(io.BytesIO(row.content)) as z:
            sheets = [dict(_sheet_rows(z.read(f"xl/worksheets/sheet{i}.xml"), [])) for i in (1, 2, 3)]
        for grain, count, sheet in zip(("week", "month", "quarter"), (row.weeks, row.months, row.quarters), sheets, strict=True):
            periods = sorted((r for r in own if r.grain == grain), key=lambda r: (r.year, r.period))
            assert count == len(periods) and (len(sheet) == 1) == (not periods)
            for at, (key, label) in enumerate([("year", "Year"), ("period", grain.capitalize()), *METRICS], start=3):
                values = [(i, "n", str(r[key])) for i, r in enumerate(periods, start=2) if r[key] is not None]
                assert not periods or sheet[at] == [(1, "s", label), *values]


def test_report_from_workbooks_spans_files(spark, scratch):
    day = dt.date(1899, 12, 30).toordinal()
    ends = [dt.date(2019, 12, 31).toordinal() - day, dt.date(2020, 1, 31).toordinal() - day]
    files = {f"/landing/{name}.xlsx": make_xlsx([HEADER, [end, "Elm", 1, 1, 0, 0, 0, 0, stock], [end, None, 1, 1, 0, 0, 0, 0, 1], [None, "Elm", *[9] * 7],
                                                 [end, "Elm", "n/a", *[9] * 6]])
             for name, end, stock in (("z", ends[0], 50), ("a", ends[1], 60), ("b", ends[1], 5))}
    listing(spark, files | {"/landing/bad.xlsx": b"no package"}).write.parquet(f"{scratch}/workbooks.parquet")
    report = workbook_report(spark, scratch, f"{scratch}/out").where("sheet = 'Monthly Report' and metric_order in (1, 9)")
    found = [(r.section, r.year, r.metric, r.value) for r in report.orderBy("section", "year", "metric_order").collect()]
    assert found == [("Aggregate", 2019, "Beginning Subscribers", None), ("Aggregate", 2019, "Ending Subs", 51), ("Aggregate", 2020, "Beginning Subscribers", 51),
                     ("Aggregate", 2020, "Ending Subs", 67), ("Elm", 2019, "Beginning Subscribers", None), ("Elm", 2019, "Ending Subs", 50),
                     ("Elm", 2020, "Beginning Subscribers", 50), ("Elm", 2020, "Ending Subs", 65)]
