"""Key lookup, cleaning rules and the whole change-history job."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from changeaudit import jobs
from changeaudit.operators import cleaning, keys

ENRICHED = (
    "path string, source_id string, record_idx bigint, changed_at timestamp_ntz, ts_unparsed string, "
    "attribute string, original_value string, new_value string, quote_number string, owner string, "
    "opportunity_number string, version bigint"
)


def enriched(spark, rows):
    full = [("p", "1", i, at, raw, attr, o, n, "Q", "me", "OPP", 1) for i, (at, raw, attr, o, n) in enumerate(rows)]
    return spark.createDataFrame(full, ENRICHED)


T = datetime(2024, 1, 2, 3, 4)


def test_cleaning_rules(spark):
    rows = [
        (T, None, "a", "-nothing-", "0.00"),         # dropped: nothing to zero
        (T, None, "b", None, "0"),                   # kept: null never contains nothing
        (T, None, "c", "-nothing-", "0d"),           # kept: 0d is not zero
        (T, None, "d", None, "RevertToDefault"),     # dropped: both noise
        (T, None, "e", "5", "revertToDefault"),      # kept: one value is noise
        (T, None, "f", "5", "5"),                    # kept: equal values
        (T, None, "g", "1", "x"), (T, None, "g", "1.0", "x"), (T, None, "g", "01", "x"),  # one row
        (None, "pending", "h", "1", "2"), (None, "unknown", "h", "1", "2"),             # two rows
    ]
    out = cleaning.clean_change_history(enriched(spark, rows)).collect()
    got = Counter((r.attribute, r.original_num, r.original_text, r.new_num, r.new_text, r.changed_at) for r in out)
    assert got == Counter({
        ("b", None, None, 0.0, None, T): 1,
        ("c", None, "-nothing-", None, "0d", T): 1,
        ("e", 5.0, None, None, "revertToDefault", T): 1,
        ("f", 5.0, None, 5.0, None, T): 1,
        ("g", 1.0, None, None, "x", T): 1,
        ("h", 1.0, None, 2.0, None, None): 2,
    })
    assert [r.changed_at for r in out][-2:] == [None, None]


def test_equal_changes_of_two_ids_merge(spark):
    df = enriched(spark, [(T, None, "a", "1", "2")]).unionByName(
        enriched(spark, [(T, None, "a", "1", "2")]).withColumn("source_id", F.lit("2")).withColumn("path", F.lit("q"))
    )
    assert cleaning.clean_change_history(df).count() == 1


def test_last_sales_row_wins_whole(spark):
    kr = spark.createDataFrame(
        [("r", 1, " 7 ", "Sales", "Q1", "a", "O1", 1), ("r", 2, "7\t", "Sales", "Q2", None, None, 2),
         ("r", 3, "7", "Service", "Q3", "c", "O3", 3), ("r", 4, "8", "sales", "Q4", "d", "O4", 4),
         ("r", 5, None, "Sales", "Q5", "e", "O5", 5), ("old", 9, "9", "Sales", "Q9", "z", "O9", 9)],
        "report_file string, row_idx bigint, transaction_bsid string, quote_classification string, "
        "quote_number string, owner string, opportunity_number string, version_number bigint",
    )
    files = spark.createDataFrame(
        [("r", datetime(2024, 1, 2), datetime(2024, 1, 1)), ("old", datetime(2024, 1, 2), datetime(2023, 1, 1))],
        "path string, modified_at timestamp, created_at timestamp",
    )
    assert [tuple(r) for r in keys.build_quote_lookup(kr, files).collect()] == [("7", "Q2", None, None, 2)]
    reasons = {r.row_idx: r.reason for r in keys.key_report_quarantine(kr, files).collect()}
    assert reasons == {1: "superseded", 3: "not_sales", 4: "not_sales", 5: "null_id"}


def test_strict_enrichment_rejects_unknown_ids(spark):
    rows = enriched(spark, [(T, None, "a", "1", "2")]).drop("quote_number", "owner", "opportunity_number", "version")
    lookup = spark.createDataFrame([("other", "Q", "o", "OPP", 1)], "source_id string, quote_number string, owner string, opportunity_number string, version bigint")
    assert cleaning.enrich_changes(rows, lookup).count() == 0
    with pytest.raises(Exception, match="unknown transaction id"):
        cleaning.enrich_changes(rows, lookup, strict=True).collect()


def test_drop_counts_add_up(spark, tiny):
    counts = {r.rule: r.rows for r in jobs.cleaning_drop_counts(spark, tiny).collect()}
    assert list(counts) == ["unknown_id", "noise", "nothing_to_zero", "duplicate"]
    extracted = jobs.extract_change_rows(spark, tiny).count()
    assert extracted - sum(counts.values()) == jobs.dedupe_changes(spark, tiny).count()


def test_change_velocity_counts_both_sources(spark, tiny):
    from datetime import timedelta

    def week(t):
        d = datetime(t.year, t.month, t.day)
        return d - timedelta(days=d.weekday())

    want = Counter()
    for r in jobs.change_history(spark, tiny).collect():
        if r.changed_at is not None:
            want[(r.quote_number, r.version, week(r.changed_at), "f")] += 1
    for r in jobs.snapshot_changelog(spark, tiny).collect():
        t = datetime.strptime(r.ts2[:15], "%Y%m%d_%H%M%S")
        want[(r.quote_number, r.version_number, week(t), "s")] += 1
    got = Counter()
    for r in jobs.quote_change_velocity(spark, tiny).collect():
        assert r.changes == r.field_changes + r.snapshot_changes
        if r.field_changes:
            got[(r.quote_number, r.version, r.week, "f")] += r.field_changes
        if r.snapshot_changes:
            got[(r.quote_number, r.version, r.week, "s")] += r.snapshot_changes
    assert got == want


def test_history_reports_match_python(spark, tiny):
    hist = [tuple(r) for r in jobs.change_history(spark, tiny).collect()]
    cols = jobs.change_history(spark, tiny).columns
    at, attr, q, o, v = (cols.index(c) for c in ("changed_at", "attribute", "quote_number", "opportunity_number", "version"))

    latest = {}
    for r in hist:
        if r[at] is None:
            continue
        k = (r[q], r[o], r[v], r[attr])
        if k not in latest or r[at] > latest[k]:
            latest[k] = r[at]
    want_latest = {r for r in hist if r[at] is not None and r[at] == latest[(r[q], r[o], r[v], r[attr])]}
    assert {tuple(r) for r in jobs.latest_value_per_attribute(spark, tiny).collect()} == want_latest

    counts = {}
    for r in hist:
        c = counts.setdefault(r[attr], [0, set(), []])
        c[0] += 1
        if r[q] is not None:
            c[1].add(r[q])
        if r[at] is not None:
            c[2].append(r[at])
    want_counts = {(a, n, len(qs), min(ts) if ts else None, max(ts) if ts else None) for a, (n, qs, ts) in counts.items()}
    assert {tuple(r) for r in jobs.attribute_change_counts(spark, tiny).collect()} == want_counts


def test_audit_timeline_is_whole_and_ordered(spark, tiny):
    trail = jobs.quote_audit_timeline(spark, tiny).collect()
    assert len(trail) == jobs.change_history(spark, tiny).count() + jobs.snapshot_changelog(spark, tiny).count()
    keys = [((r.quote_number is None, r.quote_number or ""), (r.event_at is None, r.event_at or datetime.min)) for r in trail]
    assert keys == sorted(keys)
    assert {r.source for r in trail} == {"field", "snapshot"}


def test_top_attributes_are_the_largest_counts(spark, tiny):
    counts = {r.attribute: r.changes for r in jobs.attribute_change_counts(spark, tiny).collect() if r.attribute is not None}
    top = jobs.approx_top_changed_attributes(spark, tiny).collect()
    assert len(top) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[len(top) - 1]
    total = sum(counts.values())
    for r in top:
        assert abs(r.changes_estimate - counts[r.attribute]) <= 0.01 * total
        assert counts[r.attribute] >= tenth - 0.01 * total
