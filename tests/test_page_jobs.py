"""History jobs over a small data folder whose pages and results are written by hand.

All ids, names and pages are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from changeaudit import jobs

DAY = datetime(2024, 2, 1)
AT = datetime(2024, 1, 2, 3, 4)
CUT = "a" * 38 + "…[TRUNCATED]"


def entry(date: str, *rows: tuple[str, str, str]) -> str:
    """One saved action: who and when, then the changed fields in a table of their own."""
    fields = "".join("<tr><td>%s</td><td>%s</td><td>%s</td></tr>" % r for r in rows)
    return (
        f"<table><tr><td>User:</td><td>ann</td><td>Action Date:</td><td>{date}</td></tr></table>"
        "<table><tr><td><table><tr><th>Attribute</th><th>Original Value</th><th>New Value</th></tr>"
        f"{fields}</table></td></tr></table>"
    )


PAGES = {
    "p/11.htm": entry(
        "2024-01-02 03:04", ("Status", "Draft", "Won"), ("Price", "5", " 5.0 "), ("Note", "-nothing-", "0.00"), ("Memo", "_-nothing-_", "revertToDefault")
    )
    + entry("pending", ("Owner", "Ann<br>e", "B&amp;b")),
    "p/11.html": entry("1/2/2024 3:04", ("Status", "Draft", "Won")),
    "p/12.htm": entry("2024-01-05", ("Qty", "1,000", "1e3"), ("Text", "a" * 60, "short")),
    "p/13.htm": entry("2024-01-02T10:00:00", ("Status", "x", "y")),
    "p/14.txt": entry("2024-01-02 03:04", ("Status", "x", "y")),
    "p/15.htm": "",
    "p/16.htm": "no table \udcff",
}
# path, place in the page, date text, attribute, old, new
EXTRACTED = {
    ("p/11.htm", 1, "2024-01-02 03:04", "Status", "Draft", "Won"),
    ("p/11.htm", 2, "2024-01-02 03:04", "Price", "5", "5.0"),
    ("p/11.htm", 3, "2024-01-02 03:04", "Note", "-nothing-", "0.00"),
    ("p/11.htm", 4, "2024-01-02 03:04", "Memo", None, "revertToDefault"),
    ("p/11.htm", 5, "pending", "Owner", "Anne", "B&b"),
    ("p/11.html", 1, "1/2/2024 3:04", "Status", "Draft", "Won"),
    ("p/12.htm", 1, "2024-01-05", "Qty", "1,000", "1e3"),
    ("p/12.htm", 2, "2024-01-05", "Text", "a" * 60, "short"),
    ("p/13.htm", 1, "2024-01-02T10:00:00", "Status", "x", "y"),
}
TIMES = {
    "2024-01-02 03:04": AT, "1/2/2024 3:04": AT, "pending": None,
    "2024-01-05": datetime(2024, 1, 5), "2024-01-02T10:00:00": datetime(2024, 1, 2, 10),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pages"))
    tables = {
        "history_pages": (
            [(p, DAY, bytearray(t.encode("utf-8", "surrogateescape"))) for p, t in PAGES.items()],
            "path string, modified_at timestamp_ntz, content binary",
        ),
        "report_files": ([("r", DAY, DAY)], "path string, modified_at timestamp_ntz, created_at timestamp_ntz"),
        "key_report": (
            [("r", 1, " 11", "Sales", "Q1", "O1", "Ann", 1), ("r", 2, "12", "Sales", "Q2", None, "Bob", 2), ("r", 3, "13", "Service", "Q3", "O3", "Cy", 1)],
            "report_file string, row_idx bigint, transaction_bsid string, quote_classification string, quote_number string, "
            "opportunity_number string, owner string, version_number bigint",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_extracted_rows(spark, folder):
    got = jobs.extract_change_rows(spark, folder)
    assert rows(got, "path", "record_idx", "action_date", "attribute", "original_value", "new_value") == sorted(EXTRACTED, key=repr)


def test_dates_of_metadata_tables(spark, folder):
    want = [("p/11.htm", 1, "2024-01-02 03:04"), ("p/11.htm", 4, "pending"), ("p/11.html", 1, "1/2/2024 3:04"),
            ("p/12.htm", 1, "2024-01-05"), ("p/13.htm", 1, "2024-01-02T10:00:00")]
    assert rows(jobs.extract_action_dates(spark, folder), "path", "table_idx", "action_date") == want


def test_times_and_what_no_format_reads(spark, folder):
    pages_read = {t: at if t in ("2024-01-02 03:04", "1/2/2024 3:04") else None for t, at in TIMES.items()}
    want = sorted(((p, i, pages_read[d], None if pages_read[d] else d) for p, i, d, *_ in EXTRACTED), key=repr)
    assert rows(jobs.parse_action_timestamps(spark, folder), "path", "record_idx", "changed_at", "ts_unparsed") == want
    want = sorted(((p, i, TIMES[d]) for p, i, d, *_ in EXTRACTED), key=repr)
    assert rows(jobs.coerce_timestamps(spark, folder), "path", "record_idx", "changed_at") == want
    assert [tuple(r) for r in jobs.unparsed_timestamp_report(spark, folder).collect()] == [("pending", 1, 1)]


def test_long_values_are_cut(spark, folder):
    got = {r.original_value for r in jobs.truncate_values(spark, folder).where("attribute = 'Text'").collect()}
    assert got == {CUT}


def test_clean_history(spark, folder):
    first, second = ("Q1", "Ann", "O1", 1), ("Q2", "Bob", None, 2)
    want = [
        (AT, "Price", 5.0, None, 5.0, None, *first),
        (AT, "Status", None, "Draft", None, "Won", *first),
        (datetime(2024, 1, 5), "Qty", None, "1,000", None, "1e3", *second),
        (datetime(2024, 1, 5), "Text", None, CUT, None, "short", *second),
        (None, "Owner", None, "Anne", None, "B&b", *first),
    ]
    columns = ["changed_at", "attribute", "original_num", "original_text", "new_num", "new_text", "quote_number", "owner", "opportunity_number", "version"]
    history = jobs.change_history(spark, folder)
    assert rows(history, *columns) == sorted(want, key=repr)
    assert [r.changed_at for r in history.collect()] == [r[0] for r in want]
    counts = {r.rule: r.rows for r in jobs.cleaning_drop_counts(spark, folder).collect()}
    assert counts == {"unknown_id": 1, "noise": 1, "nothing_to_zero": 1, "duplicate": 1}


def test_counts_per_page(spark, folder):
    per_page = {"p/11.htm": 5, "p/11.html": 1, "p/12.htm": 2, "p/13.htm": 1, "p/15.htm": 0, "p/16.htm": 0}
    want = {(p, n, 1) for p, n in per_page.items()} | {(None, 9, 6)}
    assert {tuple(r) for r in jobs.extraction_counts(spark, folder).collect()} == want


def test_pages_set_aside(spark, folder):
    want = {
        ("p/13.htm", "unknown_id"), ("p/14.txt", "unknown_id"), ("p/14.txt", "bad_extension"),
        ("p/15.htm", "unknown_id"), ("p/15.htm", "empty"), ("p/15.htm", "no_table"),
        ("p/16.htm", "unknown_id"), ("p/16.htm", "invalid_utf8"), ("p/16.htm", "no_table"),
    }
    assert {tuple(r) for r in jobs.page_quarantine(spark, folder).collect()} == want
