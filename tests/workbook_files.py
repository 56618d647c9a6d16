"""Builds small workbook files (Office Open XML) in memory for the ingest tests.

All sheet content here is made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from covermap.sources.workbooks import SHEET_COLUMNS


def column_letter(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value, strings: list[str], shared: bool) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = str(value)
    if shared:
        if text not in strings:
            strings.append(text)
        return f'<c r="{ref}" t="s"><v>{strings.index(text)}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def workbook_bytes(rows: list[list], sheet_name: str = "Data", shared: bool = True) -> bytes:
    """A workbook whose ``sheet_name`` sheet holds the header and ``rows`` (None = no cell)."""
    strings: list[str] = []
    header = [name for name, _ in SHEET_COLUMNS]
    xml_rows = []
    for r, values in enumerate([header] + rows, start=1):
        cells = "".join(_cell(f"{column_letter(i)}{r}", v, strings, shared) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    notes = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData/></worksheet>'
    book = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns} {rel_ns}><sheets>'
            f'<sheet name="Notes" sheetId="1" r:id="rId2"/><sheet name="{sheet_name}" sheetId="2" r:id="rId1"/>'
            '</sheets></workbook>')
    rels = ('<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
    sst = (f'<?xml version="1.0" encoding="UTF-8"?><sst {ns}>'
           + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/worksheets/sheet2.xml", notes)
        if shared:
            zf.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def visit_row(serial, region, site, survey, covers, status="Visited", comments=None):
    """Sheet values in column order; covers are the 14 cover cells."""
    return [serial, region, site, status, "3", survey, 2020, "Wet", "26.60030", "-80.40070", 1.5,
            *covers, "AB/CD", comments]
