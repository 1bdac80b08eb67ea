"""Physical-plan checks: where Python runs, what reaches the scan."""

from __future__ import annotations

import re

from changeaudit import jobs

PYTHON_NODES = re.compile(r"MapInArrow|PythonMapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_jobs_run_without_python(spark, tiny):
    for name in ("snapshot_changelog", "collapse_snapshots", "align_snapshots", "part_presence_intervals",
                 "status_runs", "replay_changelog", "build_quote_lookup"):
        assert not PYTHON_NODES.search(plan(getattr(jobs, name)(spark, tiny))), name


def test_history_runs_python_only_in_the_page_walker(spark, tiny):
    p = plan(jobs.change_history(spark, tiny))
    assert PYTHON_NODES.findall(p) == ["MapInArrow"]


def test_newest_report_filter_reaches_the_scan(spark, tiny):
    p = plan(jobs.latest_report(spark, tiny))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(report_file,", p)


def test_page_scan_reads_only_needed_columns(spark, tiny):
    p = plan(jobs.change_history(spark, tiny))
    assert "ReadSchema: struct<path:string,content:binary>" in p
    assert "StringEndsWith(path,.htm)" in p


def test_changelog_scan_prunes_unused_columns(spark, tiny):
    p = plan(jobs.snapshot_changelog(spark, tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    line_scans = [s for s in schemas if "row_idx" in s]
    assert line_scans and all("description" not in s and "unit_price" not in s for s in line_scans)


def below(text: str, start: int) -> str:
    """The part of a plan's text under the node whose line holds ``start``."""
    lines = text[text.rfind("\n", 0, start) + 1:].split("\n")
    depth = len(re.match(r"[\s:+*-]*", lines[0])[0])
    out = []
    for line in lines[1:]:
        if len(re.match(r"[\s:+*-]*", line)[0]) <= depth:
            break
        out.append(line)
    return "\n".join(out)


def test_only_the_manifest_is_ordered_in_one_task(spark, tiny):
    for name in ("snapshot_changelog", "collapse_snapshots", "change_history", "part_presence_intervals",
                 "status_runs", "vanished_and_returned_keys", "replay_changelog", "latest_value_per_attribute"):
        text = plan(getattr(jobs, name)(spark, tiny))
        for node in re.finditer("SinglePartition", text):
            scans = re.findall(r"Location: \S+ [^\[]*\[[^\]]*\]|Location: [^,]*", below(text, node.start()))
            assert scans and all("snapshot_manifest" in s for s in scans), name
