"""Cells of the first sheet of an .xlsx workbook: the Python step of report ingest.

``workbook_row_batches`` runs inside ``DataFrame.mapInArrow`` over
``(path, content)`` rows of workbook files. A workbook is a zip of XML parts;
the first sheet in tab order is found through the workbook part and its
relationships. Its XML is read as a stream of events and given out a few
thousand rows at a time, so a very long sheet needs no more memory than its
file and its shared texts.

The first row has the headers. A header that repeats an earlier one gets a
number ('Owner', 'Owner.1'), so that every column keeps its values. Each file
gives one header record (``row_idx`` 0, ``columns``), also if its sheet is
empty, and one record per later row with a map from header to cell text.
Typing happens in Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA_DDL = "path STRING, row_idx BIGINT, cells MAP<STRING, STRING>, columns ARRAY<STRING>"
ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("row_idx", pa.int64()),
        ("cells", pa.map_(pa.string(), pa.string())),
        ("columns", pa.list_(pa.string())),
    ]
)

# Rows given out together.
_ROWS_PER_BATCH = 4096


def _column_number(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    """Text of a string item: its own or that of its runs, without phonetic guides."""
    runs = [node, *node.iter(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """Each ``tag`` element of an XML part, dropped from memory once it was used."""
    with z.open(part) as stream:
        events = ET.iterparse(stream, events=("start", "end"))
        _, root = next(events)
        parents = [root]
        for event, node in events:
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == _MAIN + tag:
                yield node
                parents[-1].remove(node)


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column number: text}) for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        number = 0
        for row in _elements(z, _first_sheet(z), "row"):
            number = int(row.get("r", number + 1))
            cells: dict[int, str] = {}
            col = 0
            for c in row.iter(f"{_MAIN}c"):
                col = _column_number(c.get("r")) if c.get("r") else col + 1
                kind, v = c.get("t"), c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    if node is not None:
                        cells[col] = _text(node)
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    cells[col] = shared[int(v.text)]
                elif kind == "b":
                    cells[col] = "true" if v.text.strip() == "1" else "false"
                else:
                    cells[col] = v.text
            if cells:
                yield number, cells


def unique_names(headers: dict[int, str]) -> dict[int, str]:
    """Names by column number, in which each repeated header has a number from 1."""
    names: dict[int, str] = {}
    taken = set(headers.values())
    seen: dict[str, int] = {}
    for col in sorted(headers):
        name = header = headers[col]
        if header in seen:
            while name in taken:
                seen[header] += 1
                name = f"{header}.{seen[header]}"
            taken.add(name)
        else:
            seen[header] = 0
        names[col] = name
    return names


def _records(content: bytes) -> Iterator[tuple]:
    """``(row_idx, cells, columns)`` of one workbook, the header record first."""
    rows = sheet_rows(content)
    top, headers = next(rows, (0, {}))
    names = unique_names(headers)
    yield 0, None, [names[c] for c in sorted(names)]
    for number, cells in rows:
        yield number - top, [(names[c], v) for c, v in cells.items() if c in names], None


def workbook_row_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: workbook files to a header record and row records."""
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*out), ARROW_SCHEMA)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for record in _records(content.as_py()):
                out.append((path.as_py(), *record))
                if len(out) == _ROWS_PER_BATCH:
                    yield flush()
    if out:
        yield flush()
