"""Workbooks and the lasting archive, on small made-up files and on the test tables."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

import oracle
import pytest
from pyspark.sql import functions as F
from changeaudit.functions import workbook_cells
from changeaudit.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: str = "") -> bytes:
    """A workbook whose first sheet in tab order isn't the first file in it."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="b" r:id="r2"/><sheet name="a" r:id="r1"/></sheets></workbook>')
        kinds = "".join(f'<Relationship Id="r{n}" Target="worksheets/sheet{n}.xml"/>' for n in (1, 2))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{kinds}</Relationships>')
    return out.getvalue()


def inline(*values: str) -> str:
    return "<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' if v else "<c/>" for v in values) + "</row>"


def test_like_named_headers_keep_their_values(spark):
    headers = inline("Owner", "Status ", "Owner", "Owner.1", "Owner", "Status", "Version Number")
    shared = "<si><r><t>Wo</t></r><r><t>n</t></r><rPh><t>guide</t></rPh></si>"
    row = '<row r="2">' + "".join(f'<c r="{c}2" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in (("A", "first"), ("C", "second"), ("E", "third")))
    row += '<c r="F2" t="s"><v>0</v></c><c r="G2"><v>3.0</v></c></row>'
    files = spark.createDataFrame([("x/a.xlsx", workbook(headers + row, shared)), ("x/none.xlsx", workbook(""))], "path string, content binary")
    records = workbooks.workbook_records(files)
    manifest = {r.snapshot: (r.headers, r.columns) for r in workbooks.report_manifest(records).collect()}
    names = ["Owner", "Status ", "Owner.2", "Owner.1", "Owner.3", "Status", "Version Number"]
    assert manifest == {"a.xlsx": (names, ["owner", "Status ", "Owner.2", "Owner.1", "Owner.3", "status", "version_number"]), "none.xlsx": ([], [])}
    assert [(r.row_idx, r.owner, r.status, r.version_number, r.part_number) for r in workbooks.typed_rows(records).collect()] == [(1, "first", "Won", 3, None)]


def test_long_sheet_is_read_in_pieces():
    content = workbook(inline("A", "B") + inline("some text", "more text") * 100_000)
    tracemalloc.start()
    assert sum(1 for _ in workbook_cells.sheet_rows(content)) == 100_001
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
