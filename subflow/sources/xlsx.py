"""Read the cells of a spreadsheet package's first sheet (the per-file step).

This is the only per-file Python in workbook ingestion. It opens the .xlsx
package (a zip of XML parts), finds the first sheet in workbook order through
the workbook's relationships, resolves shared and inline strings, and returns
the header row and the data rows as plain cell lists. Column matching, date
decoding, number checks and quarantine happen afterwards in Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

REL_OFFICE_DOCUMENT = "officeDocument"
REL_SHARED_STRINGS = "sharedStrings"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class UnreadableWorkbook(Exception):
    """The package or its first sheet cannot be read."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el, name: str) -> str | None:
    """Attribute by local name, whatever its namespace."""
    for k, v in el.attrib.items():
        if _local(k) == name:
            return v
    return None


def _rels(z: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type suffix, absolute target) of a package part."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", name + ".rels")
    if rels_path not in z.namelist():
        return {}
    out = {}
    root = ElementTree.fromstring(z.read(rels_path))
    for rel in root:
        target = rel.get("Target", "")
        if target.startswith("/"):
            absolute = target.lstrip("/")
        else:
            absolute = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (rel.get("Type", "").rsplit("/", 1)[-1], absolute)
    return out


def _text_of(el) -> str:
    """Text of a string item: its own <t>, or its rich-text runs; phonetic runs skipped."""
    parts = []
    for child in el:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def read_first_sheet(content: bytes) -> dict:
    """Name, date system, header cells and data rows of the first sheet.

    Cells are (column index from 1, kind, text) with kind 's' for text, 'n'
    for a number, 'd' for an ISO 8601 date, 'b' for a boolean and 'e' for an
    error value. Cells without a value are omitted. Raises UnreadableWorkbook
    when the package or its first sheet cannot be read.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
        workbook_part = "xl/workbook.xml"
        for kind, target in _rels(z, "").values():
            if kind == REL_OFFICE_DOCUMENT:
                workbook_part = target
        if workbook_part not in names:
            raise UnreadableWorkbook("no workbook part")
        wb = ElementTree.fromstring(z.read(workbook_part))
        date1904 = False
        first = None
        for el in wb.iter():
            tag = _local(el.tag)
            if tag == "workbookPr":
                date1904 = (el.get("date1904") or "").lower() in ("1", "true")
            elif tag == "sheet" and first is None:
                first = el
        if first is None:
            raise UnreadableWorkbook("workbook lists no sheet")
        rels = _rels(z, workbook_part)
        rid = _attr(first, "id")
        if rid not in rels:
            raise UnreadableWorkbook("first sheet has no relationship")
        sheet_part = rels[rid][1]
        if sheet_part not in names:
            raise UnreadableWorkbook("first sheet part is missing")
        shared: list[str] = []
        for kind, target in rels.values():
            if kind == REL_SHARED_STRINGS and target in names:
                sst = ElementTree.fromstring(z.read(target))
                shared = [_text_of(si) for si in sst if _local(si.tag) == "si"]
        rows = _sheet_rows(z.read(sheet_part), shared)
    except UnreadableWorkbook:
        raise
    except Exception as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    header = []
    data = []
    for number, cells in rows:
        if number == 1:
            header = cells
        elif number > 1 and cells:
            data.append((number, cells))
    return {
        "first_sheet": first.get("name"),
        "date_system": 1904 if date1904 else 1900,
        "header": header,
        "rows": data,
    }


def _sheet_rows(xml: bytes, shared: list[str]) -> list[tuple[int, list[tuple[int, str, str]]]]:
    out = []
    next_row = 1
    for _, el in ElementTree.iterparse(io.BytesIO(xml), events=("end",)):
        if _local(el.tag) != "row":
            continue
        r = el.get("r")
        number = int(r) if r else next_row
        next_row = number + 1
        cells = []
        next_col = 1
        for c in el:
            if _local(c.tag) != "c":
                continue
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            t = c.get("t", "n")
            value = None
            inline = None
            for child in c:
                tag = _local(child.tag)
                if tag == "v":
                    value = child.text
                elif tag == "is":
                    inline = _text_of(child)
            if t == "s":
                if value is None:
                    continue
                cells.append((col, "s", shared[int(value)]))
            elif t == "inlineStr":
                if inline is None:
                    continue
                cells.append((col, "s", inline))
            elif t == "str":
                if value is None:
                    continue
                cells.append((col, "s", value))
            elif value is None or value == "":
                continue
            else:
                cells.append((col, t if t in ("b", "e", "d") else "n", value))
        out.append((number, cells))
        el.clear()
    return out
