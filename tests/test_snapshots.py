"""Snapshot rules on small hand-built archives, and properties on the data."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from changeaudit import jobs
from changeaudit.operators import snapshots as S
from changeaudit.plans import snapshots as P

LINES = (
    "snapshot string, row_idx bigint, quote_number string, opportunity_number string, version_number bigint, "
    "part_number string, status string, owner string, quantity double, unit_price double, description string"
)
ALL = ["quote_number", "opportunity_number", "version_number", "part_number", "status", "owner", "quantity", "unit_price", "description"]


def archive(spark, snaps):
    """snaps: {name: (columns or None for all, [(q, o, v, part, status), ...])}."""
    lines, manifest = [], []
    for name, (cols, rows) in snaps.items():
        manifest.append((name, cols or ALL))
        for i, (q, o, v, part, status) in enumerate(rows):
            lines.append((name, i, q, o, v, part, status, "own", 1.0, 2.0, None))
    return (spark.createDataFrame(lines, LINES),
            spark.createDataFrame(manifest, "snapshot string, columns array<string>"))


def log(spark, snaps):
    lines, manifest = archive(spark, snaps)
    return Counter((r.ts2, r.quote_number, r.change_type, r.part_number, r.old_status, r.new_status)
                   for r in S.snapshot_changelog(lines, manifest).collect())


def test_single_snapshot_gives_nothing(spark):
    assert log(spark, {"s1": (None, [("Q", "O", 1, "A", "Open")])}) == Counter()


def test_key_skipping_a_snapshot_is_removed_then_added(spark):
    got = log(spark, {"s1": (None, [("Q", "O", 1, "A", "Open")]), "s2": (None, [("R", "O", 1, "B", None)]),
                      "s3": (None, [("Q", "O", 1, "A", "Open"), ("R", "O", 1, "B", None)])})
    assert got == Counter({
        ("s2", "Q", "Removed", "A", "Open", None): 1, ("s2", "Q", "Status Changed", None, "Open", None): 1,
        ("s2", "R", "Added", "B", None, None): 1,
        ("s3", "Q", "Added", "A", None, "Open"): 1, ("s3", "Q", "Status Changed", None, None, "Open"): 1,
    })


def test_invalid_snapshot_is_skipped(spark):
    no_part = [c for c in ALL if c != "part_number"]
    got = log(spark, {"s1": (None, [("Q", "O", 1, "A", "x")]), "s2": (no_part, [("Q", "O", 1, None, "y")]),
                      "s3": (None, [("Q", "O", 1, "B", "x")])})
    assert got == Counter({("s3", "Q", "Removed", "A", "x", "x"): 1, ("s3", "Q", "Added", "B", "x", "x"): 1})


def test_empty_snapshot_removes_then_adds_everything(spark):
    got = log(spark, {"s1": (None, [("Q", "O", 1, "A", None)]), "s2": (None, []), "s3": (None, [("Q", "O", 1, "A", None)])})
    assert got == Counter({("s2", "Q", "Removed", "A", None, None): 1, ("s3", "Q", "Added", "A", None, None): 1})


def test_absent_status_column_suppresses_status_rows(spark):
    no_status = [c for c in ALL if c != "status"]
    got = log(spark, {"s1": (None, [("Q", "O", 1, "A", "x")]), "s2": (no_status, [("Q", "O", 1, "A", "ignored")]),
                      "s3": (None, [("Q", "O", 1, "A", "y")])})
    assert got == Counter()


def test_new_version_is_a_new_entity_and_null_keys_group(spark):
    got = log(spark, {"s1": (None, [("Q", None, 1, "A", None), ("Q", None, 1, "B", None)]),
                      "s2": (None, [("Q", None, 2, "A", None), ("Q", None, 1, " B ", None), ("Q", None, 1, "nan", None)])})
    assert got == Counter({("s2", "Q", "Removed", "A", None, None): 1, ("s2", "Q", "Added", "A", None, None): 1})


def test_owner_difference_and_comma_part(spark):
    lines, manifest = archive(spark, {"s1": (None, [("Q", "O", 1, "A", "x")]), "s2": (None, [("Q", "O", 1, "A", "x"), ("Q", "O", 1, "A,B", "x")])})
    lines = lines.withColumn("owner", F.when(F.col("snapshot") == "s2", "other").otherwise(F.col("owner")))
    rows = S.snapshot_changelog(lines, manifest).collect()
    assert [(r.change_type, r.part_number) for r in rows] == [("Added", "A,B")]


def test_first_non_null_by_row_order(spark):
    lines, manifest = archive(spark, {"s1": (None, [("Q", "O", 1, "B", None), ("Q", "O", 1, " A ", "Open"),
                                                    ("Q", "O", 1, "B", "Won"), ("Q", "O", 1, "nan", None), ("Q", "O", 1, None, None)])})
    row = P.collapse_snapshots(lines, manifest).first()
    assert (row.parts, row.status) == ("{A, B}", "Open")


def test_self_comparison_is_empty_and_swap_swaps(spark, tiny):
    manifest = spark.read.parquet(f"{tiny}/snapshot_manifest.parquet")
    lines = spark.read.parquet(f"{tiny}/part_snapshots.parquet")
    names = [r.snapshot for r in S.snapshot_sequence(manifest).orderBy("snapshot").collect()]
    assert S.compare_two_snapshots(lines, manifest, names[2], names[2]).count() == 0
    fwd = S.compare_two_snapshots(lines, manifest, names[0], names[-1]).collect()
    back = S.compare_two_snapshots(lines, manifest, names[-1], names[0]).collect()
    flip = {"Added": "Removed", "Removed": "Added", "Status Changed": "Status Changed"}
    a = Counter((r.quote_number, r.opportunity_number, r.version_number, flip[r.change_type], r.part_number, r.new_status, r.old_status) for r in fwd)
    b = Counter((r.quote_number, r.opportunity_number, r.version_number, r.change_type, r.part_number, r.old_status, r.new_status) for r in back)
    assert a == b and len(fwd) > 0


def test_replay_rebuilds_part_sets(spark, odd):
    replayed = Counter((r.snapshot, r.quote_number, r.opportunity_number, r.version_number, tuple(r.parts))
                       for r in jobs.replay_changelog(spark, odd).collect())
    sets = Counter((r.snapshot, r.quote_number, r.opportunity_number, r.version_number, tuple(r.parts))
                   for r in jobs.collect_part_sets(spark, odd).collect() if r.parts)
    assert replayed == sets


def test_parse_of_format_equals_sets_without_commas(spark, odd):
    parsed = {(r.snapshot, r.quote_number, r.opportunity_number, r.version_number): r.parts for r in jobs.parse_part_sets(spark, odd).collect()}
    for r in jobs.collect_part_sets(spark, odd).collect():
        if not any("," in p for p in r.parts):
            assert parsed[(r.snapshot, r.quote_number, r.opportunity_number, r.version_number)] == r.parts


def test_changelog_order_is_total_and_stable_under_repartition(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/part_snapshots.parquet")
    manifest = spark.read.parquet(f"{tiny}/snapshot_manifest.parquet")
    a = [tuple(r) for r in S.snapshot_changelog(lines, manifest).collect()]
    b = [tuple(r) for r in S.snapshot_changelog(lines.repartition(5, "row_idx"), manifest).collect()]
    assert a == b

    def key(r):
        return tuple((v is None, v) for v in (r[1], r[2], r[3], r[4], r[5], r[6]))
    assert a == sorted(a, key=key)


def test_estimates_within_tolerance(spark, small):
    exact = {r.snapshot: r.n for r in jobs.clean_part_numbers(spark, small).groupBy("snapshot").agg(F.count_distinct("part_number").alias("n")).collect()}
    for r in jobs.approx_distinct_parts_per_snapshot(spark, small).collect():
        assert math.isclose(r.parts_estimate, exact.get(r.snapshot, 0), rel_tol=0.05, abs_tol=0)
    keys = {r.ts2: r.keys_changed for r in jobs.changelog_summary_per_pair(spark, small).collect()}
    for r in jobs.approx_changed_keys_per_pair(spark, small).collect():
        assert math.isclose(r.keys_estimate, keys[r.ts2], rel_tol=0.05)


def test_thousands_of_snapshots_plan_in_one_piece(spark):
    columns = F.array(*[F.lit(c) for c in (*S.REQUIRED_COLUMNS, "status")])
    manifest = spark.range(4000).select(F.format_string("%05d", "id").alias("snapshot"), columns.alias("columns"))
    key = [F.lit("Q").alias("quote_number"), F.lit("O").alias("opportunity_number"), F.lit(1).cast("bigint").alias("version_number")]
    part = F.format_string("P%d", F.floor(F.col("id") / 1000).cast("int"))
    lines = spark.range(4000).select(
        F.format_string("%05d", "id").alias("snapshot"), F.lit(1).cast("bigint").alias("row_idx"), *key, part.alias("part_number"), F.lit("Draft").alias("status")
    )
    assert S.adjacent_snapshot_pairs(manifest).count() == 3999
    got = [(r.ts1, r.change_type, r.part_number) for r in S.snapshot_changelog(lines, manifest).collect()]
    want = [(f"{n * 1000 - 1:05d}", kind, f"P{n - old}") for n in (1, 2, 3) for kind, old in (("Added", 0), ("Removed", 1))]
    assert got == want


def test_part_set_size_quantiles_within_rank_tolerance(spark, small):
    sizes = {}
    for r in jobs.collect_part_sets(spark, small).collect():
        sizes.setdefault(r.snapshot, []).append(len(r.parts))
    for r in jobs.approx_part_set_size_quantiles(spark, small).collect():
        values = sorted(sizes[r.snapshot])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.snapshot, q, got)
    assert set(sizes) == {r.snapshot for r in jobs.approx_part_set_size_quantiles(spark, small).collect()}
