"""Table structure of one HTML page: the only Python step of page extraction.

``page_table_batches`` runs inside ``DataFrame.mapInArrow``. For each page it
walks the markup once with a small tokenizer (tags, text, comments; entities
decoded with the standard library's ``html.unescape``) and emits one row per
``<table>`` element with what the Spark side needs to classify
tables and read change rows:

* ``cells``: every descendant ``td``/``th`` in document order, as
  (page-wide 1-based index, tag, descendant text, whether this table is the
  cell's innermost table);
* ``nested_idx``: the first descendant table, if any;
* ``nested_headers``: descendant ``th`` texts of that nested table;
* ``nested_rows``: for each descendant ``tr`` of that nested table, its
  descendant ``td`` texts.

Texts are raw: entities decoded, tags dropped without separator. Cleaning,
classification and numbering are Spark column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa

_TRACKED = ("table", "tr", "td", "th")

TABLE_SCHEMA_DDL = (
    "path STRING, source_id STRING, table_idx BIGINT, has_tr BOOLEAN, "
    "cells ARRAY<STRUCT<cell_idx: BIGINT, tag: STRING, text: STRING, own: BOOLEAN>>, "
    "nested_idx BIGINT, nested_headers ARRAY<STRING>, nested_rows ARRAY<ARRAY<STRING>>"
)

_CELL = pa.struct(
    [("cell_idx", pa.int64()), ("tag", pa.string()), ("text", pa.string()), ("own", pa.bool_())]
)
ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("source_id", pa.string()),
        ("table_idx", pa.int64()),
        ("has_tr", pa.bool_()),
        ("cells", pa.list_(_CELL)),
        ("nested_idx", pa.int64()),
        ("nested_headers", pa.list_(pa.string())),
        ("nested_rows", pa.list_(pa.list_(pa.string()))),
    ]
)

# An output batch ends after this many tables, or once its cells hold this many characters.
_ROWS_PER_BATCH, _CHARACTERS_PER_BATCH = 4096, 8_000_000


# Markup tokens: comments, declarations and processing instructions (skipped),
# end tags (group 1) and start tags (group 2, group 3 is "/" when
# self-closing). Attribute values may hold ">" inside quotes.
_TOKEN = re.compile(
    r"<(?:/\s*([a-zA-Z][^\s/>]*)[^>]*>"
    r"|([a-zA-Z][^\s/>]*)(?:[^>\"']|\"[^\"]*\"|'[^']*')*?(/?)>"
    r"|!--.*?(?:-->|\Z)|![^>]*>|\?[^>]*>)",
    re.S,
)
# Elements whose content is raw text, not markup.
_RAW_TEXT = ("script", "style")


class _TableWalker:
    """Collects tables, rows and cells with their nesting, in one pass.

    What an element holds lies between its start and its end on the page, so
    each one notes only how many cells, rows, tables and texts came before both.
    The end is None while an element is open.
    """

    def __init__(self) -> None:
        self.tables: list[list] = []  # [first cell, end, first row, end, end of the tables in it]
        self.rows: list[list] = []  # [first cell, end]
        self.cells: list[list] = []  # [tag, innermost table, first text, end]
        self.parts: list[str] = []  # texts inside cells
        self._open: list[tuple[str, list]] = []
        self._open_tables: list[int] = []
        self._open_cells = 0

    def feed(self, html: str) -> None:
        pos, n, search = 0, len(html), _TOKEN.search
        while pos < n:
            m = search(html, pos)
            if m is None:
                self.text(html[pos:])
                break
            start, stop = m.span()
            if start > pos and self._open_cells:
                self.text(html[pos:start])
            pos = stop
            closed, opened, itself = m.groups()
            if closed is not None:
                self.end(closed.lower())
            elif opened is not None:
                tag = opened.lower()
                self.start(tag)
                if itself:
                    self.end(tag)
                elif tag in _RAW_TEXT:
                    close = re.compile(rf"</{tag}\s*>", re.I).search(html, pos)
                    stop = close.start() if close else n
                    self.text(html[pos:stop])
                    pos = stop

    def start(self, tag: str) -> None:
        if tag in ("td", "th"):
            element = [tag, self._open_tables[-1] if self._open_tables else None, len(self.parts), None]
            self.cells.append(element)
            self._open_cells += 1
        elif tag == "tr":
            element = [len(self.cells), None]
            self.rows.append(element)
        elif tag == "table":
            element = [len(self.cells), None, len(self.rows), None, None]
            self._open_tables.append(len(self.tables))
            self.tables.append(element)
        else:
            return
        self._open.append((tag, element))

    def end(self, tag: str) -> None:
        if tag not in _TRACKED or not self._open or (self._open[-1][0] != tag and all(t != tag for t, _ in self._open)):
            return
        while self._open:
            top, element = self._open.pop()
            if top == "table":
                self._open_tables.pop()
                element[1], element[3], element[4] = len(self.cells), len(self.rows), len(self.tables)
            elif top == "tr":
                element[1] = len(self.cells)
            else:
                self._open_cells -= 1
                element[3] = len(self.parts)
            if top == tag:
                break

    def text(self, raw: str) -> None:
        if self._open_cells:
            self.parts.append(unescape(raw) if "&" in raw else raw)


def page_tables(html: str) -> Iterator[tuple]:
    """Rows ``(table_idx, has_tr, cells, nested_idx, nested_headers, nested_rows)``, made one at a time.

    An outer table repeats the texts of the tables in it, so all rows of a
    deeply nested page together can be far larger than the page.
    """
    walker = _TableWalker()
    walker.feed(html)
    texts = [(n, tag, "".join(walker.parts[start:end]), table) for n, (tag, table, start, end) in enumerate(walker.cells, start=1)]
    for idx, (first, end, first_row, end_row, end_tables) in enumerate(walker.tables):
        cells = [(n, tag, text, table == idx) for n, tag, text, table in texts[first:end]]
        nested = headers = rows = None
        if idx + 1 < (len(walker.tables) if end_tables is None else end_tables):
            nested = idx + 2
            start, stop, top, bottom, _ = walker.tables[idx + 1]
            headers = [text for _, tag, text, _ in texts[start:stop] if tag == "th"]
            rows = [[text for _, tag, text, _ in texts[a:b] if tag == "td"] for a, b in walker.rows[top:bottom]]
        yield idx + 1, first_row < (len(walker.rows) if end_row is None else end_row), cells, nested, headers, rows


def page_table_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: pages (path, source_id, html) to table rows."""
    names = ARROW_SCHEMA.names
    buf: dict[str, list] = {n: [] for n in names}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(buf, schema=ARROW_SCHEMA)
        for n in names:
            buf[n] = []
        return batch

    held = 0
    for batch in batches:
        for path, source_id, html in zip(*[batch.column(c) for c in ("path", "source_id", "html")]):
            for row in page_tables(html.as_py() or ""):
                buf["path"].append(path.as_py())
                buf["source_id"].append(source_id.as_py())
                for name, value in zip(names[2:], row):
                    buf[name].append(value)
                held += sum(len(text) for _, _, text, _ in row[2])
                if len(buf["path"]) >= _ROWS_PER_BATCH or held >= _CHARACTERS_PER_BATCH:
                    yield flush()
                    held = 0
    if buf["path"]:
        yield flush()
