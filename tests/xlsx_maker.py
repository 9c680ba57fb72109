"""Build small .xlsx packages with the standard library, for ingestion tests.

Everything written here is made up for the tests: sheet contents, market
names, file paths and the notes sheet.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared: list[str], use_shared: bool) -> str:
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for i, row in enumerate(rows, start=1):
        out.append(f'<row r="{i}">')
        for j, value in enumerate(row, start=1):
            ref = f"{_col(j)}{i}"
            if value is None:
                continue
            if isinstance(value, str):
                if use_shared:
                    if value not in shared:
                        shared.append(value)
                    out.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
                else:
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
            elif isinstance(value, bool):
                out.append(f'<c r="{ref}" t="b"><v>{int(value)}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{value!r}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def make_xlsx(data_rows, notes_rows=(("note",), ("made up",)), date1904=False,
              notes_first_file=False, use_shared=True) -> bytes:
    """A workbook whose first sheet (in workbook order) holds ``data_rows``.

    With ``notes_first_file`` the notes sheet is stored as sheet1.xml and the
    data sheet as sheet2.xml, so only the workbook's relationships tell which
    sheet comes first.
    """
    shared: list[str] = []
    data_xml = _sheet_xml(data_rows, shared, use_shared)
    notes_xml = _sheet_xml(notes_rows, shared, False)
    data_file, notes_file = ("sheet2.xml", "sheet1.xml") if notes_first_file else ("sheet1.xml", "sheet2.xml")
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
        '<sheet name="Activity" sheetId="1" r:id="rId7"/>'
        '<sheet name="Notes" sheetId="2" r:id="rId8"/></sheets></workbook>'
    )
    rels = (
        f'<Relationships xmlns="{PKG}">'
        f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="worksheets/{data_file}"/>'
        f'<Relationship Id="rId8" Type="{REL}/worksheet" Target="worksheets/{notes_file}"/>'
        f'<Relationship Id="rId9" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>"
    )
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    root_rels = (
        f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
        f'Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr(f"xl/worksheets/{data_file}", data_xml)
        z.writestr(f"xl/worksheets/{notes_file}", notes_xml)
    return buf.getvalue()
