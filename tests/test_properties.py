"""Randomized archives against a brute-force changelog model, and folder sources."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeaudit.operators import snapshots as S
from changeaudit.sources.pages import NoPagesError, read_page_folder

ALL = ["quote_number", "opportunity_number", "version_number", "part_number", "status"]
LINES = ("snapshot string, row_idx bigint, quote_number string, opportunity_number string, "
         "version_number bigint, part_number string, status string")

line = st.tuples(
    st.sampled_from(["Q1", "Q2", None]), st.sampled_from(["O", None]), st.sampled_from([1, 2, None]),
    st.sampled_from(["A", " A", "B\t", "b", "nan", "", None, "A,B"]), st.sampled_from(["Open", "Won", "won", None]),
)
snapshot = st.tuples(st.booleans(), st.lists(line, max_size=6))
archive = st.lists(snapshot, min_size=1, max_size=4)


def model(snaps):
    """Changelog rows by the rules, computed directly from the line lists."""
    def clean(p):
        if p is None:
            return None
        t = p.strip()
        return None if t in ("", "nan") else t

    state = []
    for i, (has_status, rows) in enumerate(snaps):
        keys = {}
        for r in rows:
            k = r[:3]
            parts, status = keys.setdefault(k, [set(), None])
            if clean(r[3]) is not None:
                parts.add(clean(r[3]))
            if has_status and keys[k][1] is None and r[4] is not None:
                keys[k][1] = r[4]
        state.append((f"s{i}", has_status, keys))
    out = Counter()
    for (n1, h1, old), (n2, h2, new) in zip(state, state[1:]):
        for k in set(old) | set(new):
            op, os_ = old.get(k, [set(), None])
            np_, ns = new.get(k, [set(), None])
            for p in op - np_:
                out[(n1, n2, *k, "Removed", p, None, os_, ns)] += 1
            for p in np_ - op:
                out[(n1, n2, *k, "Added", p, None, os_, ns)] += 1
            if h1 and h2 and os_ != ns:
                out[(n1, n2, *k, "Status Changed", None, "Status Changed", os_, ns)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(archive)
def test_changelog_equals_brute_force_model(spark, snaps):
    lines, manifest = [], []
    for i, (has_status, rows) in enumerate(snaps):
        manifest.append((f"s{i}", ALL if has_status else ALL[:-1]))
        for j, r in enumerate(rows):
            lines.append((f"s{i}", j, r[0], r[1], r[2], r[3], r[4] if has_status else None))
    ldf = spark.createDataFrame(lines, LINES)
    mdf = spark.createDataFrame(manifest, "snapshot string, columns array<string>")
    got = Counter(tuple(r) for r in S.snapshot_changelog(ldf, mdf).collect())
    assert got == model(snaps)


def test_page_folder_source(spark, scratch):
    # Made-up page files, one with bytes that are not valid UTF-8.
    files = {"1.htm": b"<table><tr><td>a</td></tr></table>", "1.html": b"<p>x\xff</p>", "2.txt": b"no", "_3.htm": b"<p/>"}
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    pages = read_page_folder(spark, scratch).orderBy("path").collect()
    assert [os.path.basename(p.path) for p in pages] == ["1.htm", "1.html"]
    assert [p.source_id for p in pages] == ["1", "1"]
    assert pages[1].html == "<p>x</p>"
    assert pages[0].modified_at is not None
    empty = os.path.join(scratch, "none")
    os.makedirs(empty)
    with pytest.raises(NoPagesError):
        read_page_folder(spark, empty)
