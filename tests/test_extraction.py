"""Page extraction on small made-up pages with expected rows written by hand."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changeaudit.functions import html_tables
from changeaudit.operators import extraction as X
from changeaudit.plans import history as H
from changeaudit.sources.pages import NoPagesError, pages_from_files

# Page fragments below are made up for the tests.
META = '<table><tr><td>User:</td><td>u1</td><td>Action Date:</td><td>{}</td></tr></table>'
HEAD = "<tr><th>Attribute</th><th>Original Value</th><th>New Value</th></tr>"


def changes(*rows, wrap=1):
    body = "<table>" + HEAD + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"
    for _ in range(wrap):
        body = f"<table><tr><td>{body}</td></tr></table>"
    return body


def run(spark, html, dialect="A", path="p/1.htm"):
    files = spark.createDataFrame([(path, html.encode("utf-8"))], "path string, content binary").withColumn(
        "modified_at", F.lit("2024-01-01 00:00:00").cast("timestamp")
    )
    rows = H.change_rows(pages_from_files(files), dialect).orderBy("record_idx").collect()
    return [(r.action_date, r.attribute, r.original_value, r.new_value) for r in rows]


def test_changes_need_a_wrapper(spark):
    assert run(spark, META.format("2024-01-02 03:04") + changes(("A", "1", "2"), wrap=0)) == []


def test_double_wrapper_emits_twice(spark):
    got = run(spark, META.format("d1") + changes(("A", "1", "2"), wrap=2))
    assert got == [("d1", "A", "1", "2"), ("d1", "A", "1", "2")]


def test_short_and_long_rows(spark):
    got = run(spark, changes(("Qty",), ("A", "1", "2", "extra"), ("", " ", "&nbsp;")))
    assert got == [(None, "Qty", None, None), (None, "A", "1", "2")]


def test_metadata_table_holding_changes_emits_nothing_itself(spark):
    inner = META.format("d1") + changes(("A", "1", "2"), wrap=0)
    html = f"<table><tr><td>{inner}</td></tr></table>"
    assert run(spark, html) == []


def test_layout_table_with_both_labels_keeps_descendants(spark):
    inner = META.format("d1") + changes(("A", "1", "2"))
    html = f"<table><tr><td>{inner}</td></tr></table>"
    assert run(spark, html) == [("d1", "A", "1", "2")]


def test_date_after_empty_cell_and_missing_date(spark):
    meta_gap = '<table><tr><td>User:</td><td>u</td><td>Action Date:</td><td> </td><td>d2</td></tr></table>'
    meta_none = '<table><tr><td>User:</td><td>u</td><td>Action Date:</td></tr></table>'
    html = META.format("d1") + changes(("A", "1", "2")) + meta_gap + changes(("B", "1", "2")) + meta_none + changes(("C", "1", "2"))
    assert [r[0] for r in run(spark, html, "A")] == ["d1", "d2", "d2"]
    assert [r[0] for r in run(spark, html, "B")] == ["d1", "d2", None]


def test_cell_text_joins_without_separator(spark):
    got = run(spark, changes(("a<br>b", "a&nbsp; b", "x &amp; y")))
    assert got == [(None, "ab", "a b", "x & y")]


def test_bracket_unescape_per_dialect(spark):
    html = changes(("A", "\\&lt;b\\&gt;", "\\&amp;lt;i\\&amp;gt;"))
    assert run(spark, html, "A") == [(None, "A", "\\<b\\>", "&lt;i&gt;")]
    assert run(spark, html, "B") == [(None, "A", "<b>", "\\&lt;i\\&gt;")]


def test_no_changes_block_yields_nothing(spark):
    html = META.format("d1") + '<table><tr><td><div>No changes recorded for this action</div></td></tr></table>'
    assert run(spark, html, "A") == [] and run(spark, html, "B") == []


def test_invalid_utf8_bytes_are_dropped(spark):
    html = changes(("A", "café", "x"))
    raw = html.encode("utf-8").replace(b"x", b"x\xff\xfe")
    files = spark.createDataFrame([("p/2.html", raw)], "path string, content binary").withColumn(
        "modified_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    pages = pages_from_files(files)
    assert pages.first().html == raw.decode("utf-8", "ignore")
    assert pages.first().source_id == "2"


def test_no_page_file_fails(spark):
    files = spark.createDataFrame([("p/readme.txt", b"x")], "path string, content binary").withColumn(
        "modified_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    with pytest.raises(NoPagesError):
        pages_from_files(files)


def test_table_and_cell_numbering(spark):
    html = META.format("d1") + changes(("A", "1", "2"))
    files = spark.createDataFrame([("p/1.htm", html.encode())], "path string, content binary").withColumn(
        "modified_at", F.lit("2024-01-01 00:00:00").cast("timestamp"))
    tables = X.page_tables(pages_from_files(files))
    t = [(r.table_idx, r.cells, r.nested_headers) for r in X.explode_page_tables(tables).orderBy("table_idx").collect()]
    assert t[0] == (1, ["User:", "u1", "Action Date:", "d1"], None)
    assert t[1][0] == 2 and t[1][2] == ["Attribute", "Original Value", "New Value"]
    assert t[2] == (3, ["Attribute", "Original Value", "New Value", "A", "1", "2"], None)
    cells = X.page_cells(tables).orderBy("cell_idx").collect()
    assert [c.cell_idx for c in cells] == list(range(1, 12))


def test_scanned_pages_decode_like_python(spark, odd):
    from changeaudit import jobs

    want = {}
    for r in pq.read_table(f"{odd}/history_pages.parquet").to_pylist():
        if r["path"].endswith((".htm", ".html")):
            want[r["path"]] = (r["path"].rsplit("/", 1)[-1].rsplit(".", 1)[0], r["content"].decode("utf-8", "ignore"))
    got = {r.path: (r.source_id, r.html) for r in jobs.scan_history_pages(spark, odd).collect()}
    assert got == want


def test_deeply_nested_page_is_given_out_in_pieces():
    page = "<table><tr><td>" * 60 + "x" * 1_000_000 + "</td></tr></table>" * 60
    rows = pa.RecordBatch.from_pydict({"path": ["a"], "source_id": ["1"], "html": [page]})
    sizes = [b.num_rows for b in html_tables.page_table_batches(iter([rows]))]
    assert sum(sizes) == 60 and max(sizes) <= 8


def test_deeply_nested_tables_take_memory_in_proportion():
    page = "<table><tr><td>x" * 3000
    tracemalloc.start()
    html_tables._TableWalker().feed(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000
