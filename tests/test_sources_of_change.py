"""Audit trail, snapshots and key reports against each other, on small rows and on the test tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import oracle
import pytest
from pyspark.sql import functions as F

from changeaudit import jobs
from changeaudit.operators import cleaning, keys
from changeaudit.operators import snapshots as S
from changeaudit.plans import history as H
from changeaudit.plans.reconciliation import changes_in_periods
from changeaudit.sinks import files as sinks
from changeaudit.sources.pages import pages_from_files

META = "<table><tr><td>User:</td><td>Ann</td><td>Action Date:</td><td>{}</td></tr></table>"
CHANGES = "<table><tr><td><table><tr><th>Attribute</th><th>Original Value</th><th>New Value</th></tr>{}</table></td></tr></table>"
PAGE = "path string, modified_at timestamp_ntz, content binary"


def page(*changes: tuple[str, str, str], date: str = "2024-01-05 10:00:00") -> bytes:
    rows = "".join("<tr>" + "".join(f"<td>{v}</td>" for v in c) + "</tr>" for c in changes)
    return (META.format(date) + CHANGES.format(rows)).encode()


def pages(spark, *files):
    return pages_from_files(spark.createDataFrame(files, PAGE))


def lookup_of(spark, *ids, owner="Ann"):
    return spark.createDataFrame([(i, f"Q{i}", owner, None, 1) for i in ids], "source_id string, quote_number string, owner string, opportunity_number string, version bigint")


def test_a_change_belongs_to_the_period_that_ends_with_it(spark):
    names = ["20240101_000000.xlsx", "20240108_120000.xlsx", "20240109_120000.xlsx"]
    pairs = spark.createDataFrame(list(zip(names, names[1:])), "ts1 string, ts2 string")
    times = {"start": "2024-01-01 00:00:00", "just after": "2024-01-01 00:00:00.000001", "end": "2024-01-08 12:00:00", "next": "2024-01-08 12:00:01", "late": "2024-01-09 12:00:01"}
    changes = spark.createDataFrame([(k, datetime.fromisoformat(v)) for k, v in times.items()] + [("undated", None)], "what string, changed_at timestamp_ntz")
    found = {r.what: r.ts2 for r in changes_in_periods(changes, pairs).collect()}
    assert found == {"just after": names[1], "end": names[1], "next": names[2]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_both_sources_are_counted_in_full(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    found = jobs.reconcile_snapshots_with_audit(spark, folder).collect()
    by_pair = Counter()
    for r in found:
        by_pair[r.ts2] += r.part_changes + r.status_changes
        assert r.found_in == ("snapshot" if not r.field_changes else "both" if r.part_changes + r.status_changes else "audit")
    assert +by_pair == +Counter({r.ts2: r.added + r.removed + r.status_changed for r in jobs.changelog_summary_per_pair(spark, folder).collect()})
    pairs = [tuple(datetime.strptime(t[:15], "%Y%m%d_%H%M%S") for t in (r.ts1, r.ts2)) for r in jobs.adjacent_snapshot_pairs(spark, folder).collect()]
    dated = [r.changed_at for r in jobs.change_history(spark, folder).collect() if r.changed_at]
    assert sum(r.field_changes for r in found) == sum(a < t <= b for t in dated for a, b in pairs)


def test_current_key_periods_are_the_lookup(spark, odd):
    now = jobs.quote_key_history(spark, odd).where("valid_to is null").select(*keys.LOOKUP_COLUMNS)
    assert oracle.rows_of_spark(now) == oracle.rows_of_spark(jobs.build_quote_lookup(spark, odd))


def test_absence_ends_a_key_period(spark):
    day = lambda n: datetime(2024, 1, n)
    files = spark.createDataFrame([(f"r{n}", day(n)) for n in range(1, 6)], "path string, modified_at timestamp_ntz")
    rows = [("r1", "Ann"), ("r2", "Ann"), ("r4", "Ann"), ("r5", None)]  # r3 has no rows at all
    report = spark.createDataFrame([(f, 1, " 7 ", "Sales", "Q", None, o, 1) for f, o in rows], "report_file string, row_idx bigint, transaction_bsid string, "
                                   "quote_classification string, quote_number string, opportunity_number string, owner string, version_number bigint")
    found = keys.quote_key_history(report, files).orderBy("valid_from").collect()
    assert [(r.owner, r.first_report, r.last_report, r.valid_to) for r in found] == [("Ann", "r1", "r2", day(3)), ("Ann", "r4", "r4", day(5)), (None, "r5", "r5", None)]


def test_entries_lost_between_fetches(spark):
    a, b, c = ("A", "1", "2"), ("B", "x", "y"), ("C", "3", "4")
    fetched = pages(
        spark, ("d/7.htm", datetime(2024, 1, 1), page(a, a, b)), ("d/7.html", datetime(2024, 1, 2), page(b, a, c)),
        ("e/7.htm", datetime(2024, 1, 3), b""), ("d/8.htm", datetime(2024, 1, 1), page(a)),
    )
    found = {(r.old_path, r.attribute): (r.old_copies, r.new_copies) for r in H.refetched_page_differences(fetched).collect()}
    assert found == {
        ("d/7.htm", "A"): (2, 1), ("d/7.htm", "C"): (0, 1),
        ("d/7.html", "A"): (1, 0), ("d/7.html", "B"): (1, 0), ("d/7.html", "C"): (1, 0),
    }


def test_swapping_snapshots_swaps_the_values(spark, scratch):
    columns = ["quote_number", "opportunity_number", "version_number", "part_number", "quantity", "unit_price"]
    rows = [("a", 1, "A", 2.0, 5.0), ("a", 2, "B", 1.0, 7.0), ("a", 3, None, 1.0, 1.0), ("b", 1, " B", 2.0, 7.0), ("b", 2, "C", float("nan"), 3.0), ("b", 3, "C", 1.0, 3.0)]
    swapped = {"a": "b", "b": "a"}
    found = []
    for name in (lambda s: s, swapped.get):
        lines = spark.createDataFrame([(name(s), n, "Q", None, 1, p, q, u, None) for s, n, p, q, u in rows], "snapshot string, row_idx bigint, quote_number string, "
                                      "opportunity_number string, version_number bigint, part_number string, quantity double, unit_price double, status string")
        manifest = spark.createDataFrame([("a", columns), ("b", columns), ("aa", columns[:5])], "snapshot string, columns array<string>")
        found.append(tuple(jobs.P.quote_value_changes(lines, manifest).first())[5:])
    assert found == [(18.0, 17.0, 10.0, 3.0, 7.0, 14.0), (17.0, 18.0, 3.0, 10.0, 14.0, 7.0)]


def test_strict_run_writes_all_or_nothing(spark, scratch):
    files = [("1.htm", datetime(2024, 1, 1), page(("A", "1", "2"))), ("2.htm", datetime(2024, 1, 1), b"no table")]
    schema = H.change_history(pages(spark, *files), lookup_of(spark, "1")).schema
    H.strict_change_history(pages(spark, *files), lookup_of(spark, "1", "2"), scratch)
    with pytest.raises(cleaning.UnknownTransactionError, match="1 unknown transaction ids: 2"):
        H.strict_change_history(pages(spark, *files), lookup_of(spark, "1"), scratch)
    assert [r.quote_number for r in sinks.read_published(spark, scratch, schema).collect()] == ["Q1"]
    H.strict_change_history(pages(spark, *files[:1]), lookup_of(spark, "1", owner="Bo"), scratch)
    assert [r.owner for r in sinks.read_published(spark, scratch, schema).collect()] == ["Bo"]


def test_text_survives_csv_and_damaged_bytes(spark, scratch):
    values = [" Ann ", "", None, '"', "a,b\\", "\t", '""', "é"]
    history = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "original_text string, n int")
    sinks.write_history_csv(history, scratch + "/csv")
    assert dict((r.n, r.original_text) for r in sinks.read_history_csv(spark, scratch + "/csv", history.schema).collect()) == dict(enumerate(values))
    text = "a�bba".encode()
    assert pages(spark, ("1.htm", datetime(2024, 1, 1), text + b"\xff" + b"c\xc3")).first().html == text.decode() + "c"
