"""Authors, gaps, values at snapshots, due pages and replaced parts, on small rows and against plain loops."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest

from changeaudit import jobs
from changeaudit.operators import extraction
from changeaudit.plans import audit_trail
from changeaudit.plans import snapshots as P
from changeaudit.sources.pages import pages_from_files

LOOKUP = "source_id string, quote_number string, owner string, opportunity_number string, version bigint"
CHANGES = "<table><tr><td><table><tr><th>Attribute</th><th>Original Value</th><th>New Value</th></tr>{}</table></td></tr></table>"


def meta(*cells: str) -> str:
    return "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"


def changes(*rows: str) -> str:
    return CHANGES.format("".join("<tr>" + "".join(f"<td>{v}</td>" for v in r.split("|")) + "</tr>" for r in rows))


def pages(spark, **files: str):
    rows = [(f"p/{name[1:].replace('_', '.')}", datetime(2024, 1, n), html.encode()) for n, (name, html) in enumerate(files.items(), 1)]
    return pages_from_files(spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content binary"))


def test_authors_stand_beside_the_date(spark):
    html = (
        changes("Before|any|date")
        + meta("User:", " Ann ", "Action Date:", "2024-01-05 10:00") + changes("A|1|2", "A|1|2", "B|x|y")
        + meta("User:", "", "Action Date:", "", "1/6/2024 9:00 AM") + changes("A|2|3")
        + meta("User: Bo", "Action Date:", "2024-01-07 10:00") + changes("A|3|4")
        + meta("Action Date:", "2024-01-08 10:00", "User:", "Cy") + changes("A|4|5")
        + meta("User:", "Di", "Action Date:") + changes("A|5|6")  # without a date, the last one and its author stay
    )
    lookup = spark.createDataFrame([("1", "Q", "Ann", None, 1)], LOOKUP)
    once = audit_trail.quote_change_authors(pages(spark, _1_htm=html), lookup).collect()
    assert {r.author: (r.changes, r.by_owner, r.first_at, r.last_at) for r in once} == {
        "Ann": (2, True, datetime(2024, 1, 5, 10), datetime(2024, 1, 5, 10)),
        None: (3, None, datetime(2024, 1, 6, 9), datetime(2024, 1, 7, 10)),
        "Cy": (2, False, datetime(2024, 1, 8, 10), datetime(2024, 1, 8, 10)),
    }
    assert sorted(map(str, once)) == sorted(map(str, audit_trail.quote_change_authors(pages(spark, _1_htm=html, _1_html=html), lookup).collect()))


def test_equal_values_leave_no_gap(spark):
    rows = ["5|5.0", "05|a", "A|-nothing-", "|-0", "0.0|b", "b|c", "x|d"]  # from one value to the next, a day each
    html = "".join(meta("User:", "Ann", "Action Date:", f"2024-01-0{n} 10:00") + changes(f"F|{r}") for n, r in enumerate(rows, 1))
    lookup = spark.createDataFrame([("1", "Q", "Ann", None, 1)], LOOKUP)
    found = audit_trail.audit_trail_gaps(jobs.H.enriched_changes(pages(spark, _1_htm=html), lookup)).orderBy("changed_at").collect()
    assert [(r.changed_at.day, r.left_values, r.found_values) for r in found] == [(3, ["a"], ["A"]), (7, ["c"], ["x"])]


def test_gaps_equal_a_plain_loop(spark, odd):
    def plain(value, noise):
        text = (value or "").strip()
        digits = text.removeprefix("-").replace(".", "", 1)
        number = digits.isascii() and digits.isdigit() and text[-1] != "." and text.lstrip("-")[0] != "."
        return None if noise else float(text) if number else text

    enriched = jobs.cleaning.flag_noise(extraction.coerce_timestamps(jobs.enrich_changes(spark, odd)))
    fields = defaultdict(lambda: defaultdict(list))
    for r in enriched.where("changed_at is not null").collect():
        fields[r.source_id, r.attribute][r.changed_at].append((plain(r.original_value, r.original_noise), plain(r.new_value, r.new_noise)))
    want = set()
    for field, times in fields.items():
        order = sorted(times)
        want |= {(*field, a, b) for a, b in zip(order, order[1:]) if not {new for _, new in times[a]} & {old for old, _ in times[b]}}
    found = jobs.audit_trail_gaps(spark, odd).collect()
    assert len(found) == len(want) and want == {(r.source_id, r.attribute, r.previous_at, r.changed_at) for r in found}


def test_values_at_snapshots_equal_a_plain_loop(spark, odd):
    fields = defaultdict(list)
    for r in jobs.change_history(spark, odd).where("changed_at is not null and attribute is not null").collect():
        fields[r.quote_number, r.opportunity_number, r.version].append(r)
    want = set()
    for s in jobs.collect_part_sets(spark, odd).collect():
        at, quote = datetime.strptime(s.snapshot[:15], "%Y%m%d_%H%M%S"), (s.quote_number, s.opportunity_number, s.version_number)
        for attribute in {r.attribute for r in fields[quote]}:
            rows = [r for r in fields[quote] if r.attribute == attribute]
            past = [r.changed_at for r in rows if r.changed_at <= at]
            used = max(past) if past else min(r.changed_at for r in rows)
            tied = [r for r in rows if r.changed_at == used]
            values = {(r.new_num, r.new_text) if past else (r.original_num, r.original_text) for r in tied}
            want |= {(s.snapshot, *quote, attribute, *v, used, bool(past)) for v in values}
    found = [tuple(r) for r in jobs.quote_fields_at_snapshots(spark, odd).collect()]
    assert want and len(found) == len(want) and set(found) == want


def test_a_change_at_the_time_of_a_snapshot_counts(spark):
    at = datetime(2024, 1, 8, 12)
    history = spark.createDataFrame([(at, "A", 1.0, None, None, "x", "Q", None, None, 1)], "changed_at timestamp_ntz, attribute string, original_num double, "
                                    "original_text string, new_num double, new_text string, quote_number string, owner string, opportunity_number string, version bigint")
    held = [(f"202401{s}.xlsx", "Q", None, 1) for s in ("08_115959", "08_120000", "09_000000")]
    prepared = spark.createDataFrame(held, "snapshot string, quote_number string, opportunity_number string, version_number bigint")
    found = audit_trail.quote_fields_at_snapshots(history, prepared).orderBy("snapshot").collect()
    assert [(r.value_num, r.value_text, r.changed_at, r.changed_before) for r in found] == [(1.0, None, at, False), (None, "x", at, True), (None, "x", at, True)]


def test_pages_due(spark):
    lookup = spark.createDataFrame([(str(n), f"Q{n}", None, None, 1) for n in range(1, 8)], LOOKUP)
    fetched = dict(_1_htm="<TABLE ><tr></table>", _2_htm="<table></table>", _2_html="gone", _3_htm="", _3_html="No changes recorded", _4_htm="<table>", _5_htm="<table>", _9_htm="")
    log = [("Q1", "20240101_000000.xlsx"), ("Q4", "20240106_000001.xlsx"), ("Q4", "20240102_000000.xlsx"), ("Q5", "20240107_000000.xlsx"), ("Q6", "20240107_000000.xlsx")]
    changelog = spark.createDataFrame([(q, None, 1, t) for q, t in log], "quote_number string, opportunity_number string, version_number bigint, ts2 string")
    found = audit_trail.history_fetch_plan(pages(spark, **fetched), lookup, changelog).collect()
    assert {r.source_id: r.reason for r in found} == {"2": "unreadable", "4": "outdated", "6": "missing", "7": "missing"}
    again = {f"_{n}_htm": "<table>" for n in range(1, 8)}
    later = pages(spark, **again).withColumn("modified_at", jobs.F.lit(datetime(2024, 2, 1)).cast("timestamp_ntz"))
    assert audit_trail.history_fetch_plan(later, lookup, changelog).isEmpty()


@pytest.mark.parametrize("least", [1, 2])
def test_reversed_snapshots_swap_old_and_new_parts(spark, odd, least):
    prepared, pairs = jobs._prepared(spark, odd), jobs._pairs(spark, odd)
    turned = pairs.selectExpr("ts2 as ts1", "ts1 as ts2", "new_has_status as old_has_status", "old_has_status as new_has_status")
    there, back = (P.part_replacements(prepared, p, least).collect() for p in (pairs, turned))
    assert there and {(r.old_part, r.new_part, r.swaps, r.quote_versions) for r in there} == {(r.new_part, r.old_part, r.swaps, r.quote_versions) for r in back}
    assert all(0 < r.share <= 1 and math.isclose(r.share, r.swaps / r.removals) for r in there)
