"""Sinks and incremental state: reruns replace, restarts equal full rebuilds."""

from __future__ import annotations

import os
from datetime import datetime

import oracle
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeaudit import jobs
from changeaudit.operators import snapshots as S
from changeaudit.plans import history as H
from changeaudit.sinks import files as sinks
from changeaudit.sources.pages import pages_from_files


def test_history_csv_round_trip(spark, tiny, scratch):
    history = jobs.change_history(spark, tiny)
    path = os.path.join(scratch, "csv")
    sinks.write_history_csv(history, path)
    back = sinks.read_history_csv(spark, path, history.schema)
    assert oracle.rows_of_spark(back) == oracle.rows_of_spark(history)
    part = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        header, first = f.readline().strip(), f.readline()
    assert header == ",".join(history.columns)
    assert first[:19].count("-") == 2 and first[10] == " " and first[19] == ","


def test_per_source_runs_never_overwrite(spark, tiny, scratch):
    rows = H.page_changes(pages_from_files(spark.read.parquet(f"{tiny}/history_pages.parquet")))
    root = os.path.join(scratch, "runs")
    first = sinks.write_changes_per_source(rows, root)
    before = oracle.rows_of_spark(sinks.read_changes_run(spark, root, first, rows.schema))
    second = sinks.write_changes_per_source(rows, root)
    assert first != second
    assert oracle.rows_of_spark(sinks.read_changes_run(spark, root, first, rows.schema)) == before
    assert oracle.rows_of_spark(sinks.read_changes_run(spark, root, second, rows.schema)) == before
    assert before == oracle.rows_of_spark(rows)


def test_each_page_id_is_one_file_and_nothing_beside_it(spark, scratch):
    ids = ["a", "b 1", "é/ü", "100%=x", "", None]
    rows = spark.createDataFrame([(i, n) for i in ids for n in range(3)] + [(f"id{i}", i) for i in range(200)], "source_id string, record_idx bigint")
    own = os.path.join(scratch, "own")
    run = sinks.write_changes_per_source(rows, own)
    rows.withColumn("run_id", F.lit(run)).repartition("source_id").write.partitionBy("run_id", "source_id").parquet(os.path.join(scratch, "spark"))
    files = {os.path.basename(d): names for d, _, names in os.walk(f"{own}/run_id={run}") if names}
    assert files == {d: ["part-0.parquet"] for d in os.listdir(os.path.join(scratch, "spark", f"run_id={run}"))}
    got, want = (oracle.rows_of_spark(sinks.read_changes_run(spark, root, run, rows.schema)) for root in (own, os.path.join(scratch, "spark")))
    assert got == want


def test_snapshot_outputs_skip_an_empty_changelog(spark, scratch):
    lines = spark.createDataFrame([("s1", 1, "Q", "O", 1, "A", "x")], "snapshot string, row_idx bigint, quote_number string, "
                                  "opportunity_number string, version_number bigint, part_number string, status string")
    manifest = spark.createDataFrame([("s1", ["quote_number", "opportunity_number", "version_number", "part_number", "status"])],
                                     "snapshot string, columns array<string>")
    collapsed = S.collapse_snapshots(S.prepared_lines(lines, manifest), as_text=True)
    assert not sinks.write_snapshot_outputs(collapsed, S.snapshot_changelog(lines, manifest), scratch)
    assert os.path.exists(os.path.join(scratch, "collapsed")) and not os.path.exists(os.path.join(scratch, "changelog"))


def test_archive_rerun_replaces_and_keeps_empty_snapshots(spark, tiny, scratch):
    lines = spark.read.parquet(f"{tiny}/part_snapshots.parquet")
    label = lines.select(F.max("snapshot")).first()[0]
    one = lines.where(F.col("snapshot") == label).drop("snapshot")
    cols = [c for c in one.columns if c != "row_idx"]
    for _ in range(2):
        sinks.archive_snapshot(one, label, cols, datetime(2024, 1, 1), scratch)
    sinks.archive_snapshot(one.limit(0), "zz_empty", cols, datetime(2024, 1, 2), scratch)
    archived, manifest = sinks.read_archive(spark, scratch, lines.schema)
    assert archived.count() == one.count()
    assert sorted(r.snapshot for r in manifest.collect()) == [label, "zz_empty"]


LINE = "snapshot string, row_idx bigint, quote_number string, opportunity_number string, version_number bigint, part_number string, status string"
NAMED = "snapshot string, columns array<string>, landed_at timestamp_ntz"
COLUMNS = ["quote_number", "opportunity_number", "version_number", "part_number", "status"]


def archive_of(spark, **parts):
    """Lines and manifest of snapshots that hold the given parts of one quote."""
    lines = [(s, i, "Q", "O", 1, p, "Draft") for s, ps in parts.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(lines, LINE), spark.createDataFrame([(s, COLUMNS, datetime(2024, 1, 1)) for s in parts], NAMED)


def test_archiving_again_without_lines_removes_the_old_ones(spark, scratch):
    lines, _ = archive_of(spark, s1="A")
    for some in (lines, lines.limit(0)):
        sinks.archive_snapshot(some.drop("snapshot"), "s1", COLUMNS, datetime(2024, 1, 1), scratch)
    archived, manifest = sinks.read_archive(spark, scratch, lines.schema)
    assert archived.count() == 0 and manifest.count() == 1


def test_merging_in_landing_order_equals_full_changelog(spark, odd):
    got = oracle.rows_of_spark(jobs.merge_late_snapshot(spark, odd))
    assert got == oracle.rows_of_spark(jobs.snapshot_changelog(spark, odd))


def test_lookup_dimension_table_is_unique_and_sorted(spark, small, scratch):
    lookup = jobs.build_quote_lookup(spark, small)
    path = os.path.join(scratch, "lookup")
    sinks.write_lookup(lookup, path)
    back = spark.read.parquet(path)
    assert oracle.rows_of_spark(back) == oracle.rows_of_spark(lookup)
    assert back.count() == back.select("source_id").distinct().count()
    one = back.where(F.col("source_id") == lookup.first().source_id)
    assert "PushedFilters: [IsNotNull(source_id), EqualTo(source_id," in one._jdf.queryExecution().executedPlan().toString()


def test_files_of_a_table_do_not_grow_with_its_keys(spark, scratch):
    rows = spark.range(600, numPartitions=3).select(F.concat(F.lit("k"), F.col("id") % 100).alias("key"), "id")
    for version in (rows, rows.where("id >= 100")):
        sinks.replace_rows(version, scratch, "key", rows.select("key").distinct())
    files = [os.path.join(folder, f) for folder, _, names in os.walk(f"{scratch}/rows") for f in names if f.endswith(".parquet")]
    assert len(files) <= 6
    for f in files:
        keys = pq.read_table(f, partitioning=None)["key"].to_pylist()
        assert keys == sorted(keys)
    assert sinks.read_current_rows(spark, scratch, "key", rows.schema).count() == 500
