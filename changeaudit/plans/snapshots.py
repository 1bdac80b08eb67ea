"""Snapshot jobs built on the changelog operators: profiles, runs and summaries.

Sequences of snapshots are handled through ``seq``, the 1-based position of
a valid snapshot in name order, taken from the manifest. Gaps-and-islands
logic (runs, intervals, returns) then works on integers and is partitioned
by key and part, never by the key alone, except where rows are first reduced
to one per snapshot and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions.partsets import format_part_set, parse_part_set
from changeaudit.functions.text import clean_part_number
from changeaudit.operators import snapshots as S
from changeaudit.operators.snapshots import KEY_COLUMNS, PART_COLUMN, STATUS_COLUMN


class NoValidSnapshotError(ValueError):
    """Raised when no archived snapshot has all required columns."""


def require_valid_snapshot(manifest: DataFrame) -> None:
    """Fail when the manifest lists no valid snapshot."""
    if S.validate_snapshots(manifest).where("valid").isEmpty():
        raise NoValidSnapshotError("no archived snapshot has all required columns")


def collapse_snapshots(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Collapsed snapshots with the part set as '{A, B}' text."""
    require_valid_snapshot(manifest)
    return S.collapse_snapshots(S.prepared_lines(lines, manifest), as_text=True)


def format_part_sets(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Part sets rendered as braced text."""
    sets = S.collect_part_sets(S.prepared_lines(lines, manifest))
    return sets.select("snapshot", *KEY_COLUMNS, format_part_set("parts").alias("parts_text"))


def parse_part_sets(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Part sets read back from their braced text."""
    text = format_part_sets(lines, manifest)
    return text.select("snapshot", *KEY_COLUMNS, parse_part_set("parts_text").alias("parts"))


def cleaned_part_numbers(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cleaned part number of every line of a valid snapshot."""
    valid = S.validate_snapshots(manifest).where("valid").select("snapshot")
    kept = lines.join(valid, "snapshot", "left_semi")
    return kept.select("snapshot", "row_idx", clean_part_number(PART_COLUMN).alias(PART_COLUMN))


def current_and_previous_snapshot(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of the newest snapshot by name ('current') and the one before ('previous').

    The two names come from the manifest, so the scan reads only their lines.
    """
    names = [r["snapshot"] for r in manifest.select("snapshot").orderBy(F.col("snapshot").desc()).limit(2).collect()]
    if not names:
        return lines.limit(0).select(F.lit(None).cast("string").alias("role"), *_role_columns())
    role = F.when(F.col("snapshot") == names[0], F.lit("current")).otherwise(F.lit("previous"))
    return lines.where(F.col("snapshot").isin(*names)).select(role.alias("role"), *_role_columns())


def _role_columns() -> list[str]:
    return ["snapshot", "row_idx", *KEY_COLUMNS, PART_COLUMN, STATUS_COLUMN]


def changelog_summary_per_pair(changelog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Counts per adjacent pair, pairs without changes included with zeros."""
    kind = F.col("change_type")
    counts = changelog.groupBy("ts2").agg(
        F.count_if(kind == S.CHANGE_ADDED).alias("added"),
        F.count_if(kind == S.CHANGE_REMOVED).alias("removed"),
        F.count_if(kind == S.CHANGE_STATUS).alias("status_changed"),
        F.count_distinct(F.struct(*KEY_COLUMNS)).alias("keys_changed"),
    )
    j = pairs.select("ts1", "ts2").join(counts, "ts2", "left")
    return j.select(
        "ts1", "ts2",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "status_changed", "keys_changed")],
    )


def status_transition_counts(changelog: DataFrame) -> DataFrame:
    """Number of 'Status Changed' rows per (old status, new status)."""
    return (
        changelog.where(F.col("change_type") == S.CHANGE_STATUS)
        .groupBy("old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def key_presence(prepared: DataFrame) -> DataFrame:
    """Distinct (snapshot, key) pairs: keys with a collapsed row per snapshot."""
    return prepared.select("snapshot", *KEY_COLUMNS).distinct()


def parts_churn_per_quote(changelog: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per key with changelog rows: counts by change type and snapshots present."""
    kind = F.col("change_type")
    churn = changelog.groupBy(*KEY_COLUMNS).agg(
        F.count_if(kind == S.CHANGE_ADDED).cast("bigint").alias("added"),
        F.count_if(kind == S.CHANGE_REMOVED).cast("bigint").alias("removed"),
        F.count_if(kind == S.CHANGE_STATUS).cast("bigint").alias("status_changed"),
    )
    present = key_presence(prepared).groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("snapshots_present"))
    c, p = churn.alias("c"), present.alias("p")
    j = c.join(p, S.key_equal(c, p), "left")
    return j.select(
        *[F.col(f"c.{k}").alias(k) for k in KEY_COLUMNS],
        "added", "removed", "status_changed",
        F.coalesce(F.col("snapshots_present"), F.lit(0)).cast("bigint").alias("snapshots_present"),
    )


def snapshot_quality(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Profile of every manifest snapshot, empty and invalid ones included."""
    any_null_id = F.lit(False)
    for k in KEY_COLUMNS:
        any_null_id = any_null_id | F.col(k).isNull()
    profile = lines.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean_part_number(PART_COLUMN).isNull()).alias("no_part_rows"),
        F.count_distinct(F.struct(*KEY_COLUMNS)).alias("keys"),
        F.count_if(any_null_id).alias("null_id_rows"),
    )
    checked = S.validate_snapshots(manifest).select("snapshot", "valid")
    j = checked.join(profile, "snapshot", "left")
    return j.select(
        "snapshot",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "no_part_rows", "keys", "null_id_rows")],
        "valid",
    )


def _names(manifest: DataFrame) -> DataFrame:
    return S.snapshot_sequence(manifest).select("snapshot", "seq")


def part_presence_intervals(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """Runs of consecutive valid snapshots in which a key holds a part."""
    names = _names(manifest)
    present = prepared.where(F.col(PART_COLUMN).isNotNull()).select("snapshot", *KEY_COLUMNS, PART_COLUMN).distinct()
    seqd = present.join(names, "snapshot")
    w = Window.partitionBy(*KEY_COLUMNS, PART_COLUMN).orderBy("seq")
    runs = seqd.withColumn("run", F.col("seq") - F.row_number().over(w))
    grouped = runs.groupBy(*KEY_COLUMNS, PART_COLUMN, "run").agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("snapshots")
    )
    first = names.select(F.col("seq").alias("lo"), F.col("snapshot").alias("first_snapshot"))
    last = names.select(F.col("seq").alias("hi"), F.col("snapshot").alias("last_snapshot"))
    return grouped.join(first, "lo").join(last, "hi").select(
        *KEY_COLUMNS, PART_COLUMN, "first_snapshot", "last_snapshot", F.col("snapshots").cast("bigint")
    )


def status_runs(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """Runs of consecutive status-bearing snapshots with an unchanged status.

    Rows are first reduced to one per snapshot and key, so the window per
    key sees at most one row per snapshot.
    """
    names = S.status_sequence(manifest)
    states = S.first_non_null_attrs(prepared.join(names.select("snapshot"), "snapshot", "left_semi"), [STATUS_COLUMN])
    seqd = states.join(names, "snapshot")
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("sseq")
    prev_seq = F.lag("sseq").over(w)
    prev_status = F.lag(STATUS_COLUMN).over(w)
    starts = F.when(prev_seq.isNull() | (F.col("sseq") - prev_seq > 1) | ~F.col(STATUS_COLUMN).eqNullSafe(prev_status), 1).otherwise(0)
    marked = seqd.withColumn("start", starts)
    runs = marked.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy(*KEY_COLUMNS, "run").agg(
        F.min("sseq").alias("lo"), F.max("sseq").alias("hi"), F.first(STATUS_COLUMN).alias(STATUS_COLUMN),
        F.count(F.lit(1)).alias("snapshots"),
    )
    first = names.select(F.col("sseq").alias("lo"), F.col("snapshot").alias("first_snapshot"))
    last = names.select(F.col("sseq").alias("hi"), F.col("snapshot").alias("last_snapshot"))
    return grouped.join(first, "lo").join(last, "hi").select(
        *KEY_COLUMNS, "first_snapshot", "last_snapshot", STATUS_COLUMN, F.col("snapshots").cast("bigint")
    )


def vanished_and_returned_keys(prepared: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keys missing from one or more valid snapshots that later came back."""
    names = _names(manifest)
    seqd = key_presence(prepared).join(names, "snapshot")
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("seq")
    with_prev = seqd.select(
        *KEY_COLUMNS, "seq", F.lag("seq").over(w).alias("prev_seq"), F.lag("snapshot").over(w).alias("last_seen"),
        F.col("snapshot").alias("returned_at"),
    )
    gaps = with_prev.where(F.col("seq") - F.col("prev_seq") > 1)
    return gaps.select(
        *KEY_COLUMNS, "last_seen", "returned_at", (F.col("seq") - F.col("prev_seq") - 1).cast("bigint").alias("missing")
    )


def replay_changelog(prepared: DataFrame, changelog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Part sets rebuilt from the first valid snapshot and the changelog.

    Instead of applying pairs one after another, each (key, part) event
    stream (initial presence, then Added and Removed at each ``ts2``) is
    turned into presence intervals with a window per key and part; an
    interval expands to the snapshots it covers.
    """
    seq = S.snapshot_sequence(manifest)
    names = seq.select("snapshot", "seq")
    last_seq = seq.agg(F.max("seq")).first()[0]
    if last_seq is None:
        return prepared.limit(0).select("snapshot", *KEY_COLUMNS, F.array().cast("array<string>").alias("parts"))
    first_name = names.where(F.col("seq") == 1).select("snapshot")
    initial = (
        prepared.where(F.col(PART_COLUMN).isNotNull())
        .join(first_name, "snapshot", "left_semi")
        .select(*KEY_COLUMNS, PART_COLUMN, F.lit(1).cast("bigint").alias("seq"), F.lit(1).alias("delta"))
        .distinct()
    )
    moves = changelog.where(F.col("change_type").isin(S.CHANGE_ADDED, S.CHANGE_REMOVED)).join(
        names.withColumnRenamed("snapshot", "ts2"), "ts2"
    ).select(
        *KEY_COLUMNS, PART_COLUMN, "seq",
        F.when(F.col("change_type") == S.CHANGE_ADDED, 1).otherwise(-1).alias("delta"),
    )
    events = initial.unionByName(moves)
    w = Window.partitionBy(*KEY_COLUMNS, PART_COLUMN).orderBy("seq")
    spans = events.select(
        *KEY_COLUMNS, PART_COLUMN, "seq", "delta",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        F.coalesce(F.lead("seq").over(w), F.lit(last_seq + 1)).alias("until"),
    ).where((F.col("level") > 0) & (F.col("until") > F.col("seq")))
    covered = spans.select(*KEY_COLUMNS, PART_COLUMN, F.explode(F.sequence("seq", F.col("until") - 1)).alias("seq"))
    return covered.join(names, "seq").groupBy("snapshot", *KEY_COLUMNS).agg(
        F.array_sort(F.collect_set(PART_COLUMN)).alias("parts")
    )


def approx_distinct_parts_per_snapshot(prepared: DataFrame, manifest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned part numbers per valid snapshot (0 when empty)."""
    est = prepared.groupBy("snapshot").agg(F.approx_count_distinct(PART_COLUMN, rsd).alias("parts_estimate"))
    valid = S.validate_snapshots(manifest).where("valid").select("snapshot")
    return valid.join(est, "snapshot", "left").select(
        "snapshot", F.coalesce(F.col("parts_estimate"), F.lit(0)).cast("double").alias("parts_estimate")
    )


def approx_part_set_size_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of part-set sizes per snapshot."""
    sets = S.collect_part_sets(prepared)
    q = sets.groupBy("snapshot").agg(F.percentile_approx(F.size("parts"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("snapshot", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))


def approx_changed_keys_per_pair(changelog: DataFrame, pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct keys with changelog rows per pair."""
    est = changelog.groupBy("ts2").agg(F.approx_count_distinct(F.struct(*KEY_COLUMNS), rsd).alias("keys_estimate"))
    return pairs.select("ts1", "ts2").join(est, "ts2", "left").select(
        "ts1", "ts2", F.coalesce(F.col("keys_estimate"), F.lit(0)).cast("double").alias("keys_estimate")
    )


def version_supersessions(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """New versions of a quote paired with the older versions it had before.

    Versions are first reduced to distinct (snapshot, quote, version); the
    pairing joins a pair's new versions with the same quote's previous
    versions, whose number per quote is small.
    """
    quote = ("quote_number", "opportunity_number")
    versions = prepared.select("snapshot", *quote, "version_number").distinct()
    p = pairs.select("ts1", "ts2")
    old = versions.join(p.withColumnRenamed("ts1", "snapshot"), "snapshot").select("ts2", *quote, F.col("version_number").alias("old_version"))
    new = versions.join(p.withColumnRenamed("ts2", "snapshot"), "snapshot").select(
        F.col("snapshot").alias("ts2"), "ts1", *quote, F.col("version_number").alias("new_version")
    )
    o, n = old.alias("o"), new.alias("n")
    seen = n.join(
        o, [F.col("n.ts2") == F.col("o.ts2"), *S.key_equal(n, o, quote), F.col("n.new_version").eqNullSafe(F.col("o.old_version"))], "left_anti"
    )
    s, o2 = seen.alias("s"), old.alias("o2")
    paired = s.join(
        o2, [F.col("s.ts2") == F.col("o2.ts2"), *S.key_equal(s, o2, quote), ~F.col("s.new_version").eqNullSafe(F.col("o2.old_version"))]
    ).select(F.col("s.ts1").alias("ts1"), F.col("s.ts2").alias("ts2"), *[F.col(f"s.{c}").alias(c) for c in quote], "old_version", "new_version")
    still = new.select("ts2", *quote, F.col("new_version").alias("v"), F.lit(True).alias("old_still_present"))
    a, b = paired.alias("a"), still.alias("b")
    j = a.join(b, [F.col("a.ts2") == F.col("b.ts2"), *S.key_equal(a, b, quote), F.col("a.old_version").eqNullSafe(F.col("b.v"))], "left")
    return j.select(
        F.col("a.ts1").alias("ts1"), F.col("a.ts2").alias("ts2"), *[F.col(f"a.{c}").alias(c) for c in quote],
        "old_version", "new_version", F.coalesce(F.col("old_still_present"), F.lit(False)).alias("old_still_present"),
    )


def part_set_similarity_per_pair(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Share of parts a quote version keeps between adjacent snapshots.

    Per pair and key with a part on either side: ``old_parts``,
    ``new_parts``, ``kept_parts`` (in both), ``union_parts`` and
    ``jaccard`` = kept / union. Built on the per-part sides, then a partially
    aggregated group per (pair, key).
    """
    sides = S.part_sides(prepared, pairs)
    both = F.col("in_old") & F.col("in_new")
    per_key = sides.groupBy("ts1", "ts2", *KEY_COLUMNS).agg(
        F.count_if("in_old").alias("old_parts"),
        F.count_if("in_new").alias("new_parts"),
        F.count_if(both).alias("kept_parts"),
        F.count(F.lit(1)).alias("union_parts"),
    )
    return per_key.withColumn("jaccard", F.col("kept_parts") / F.col("union_parts"))


# Heaps that the parts which left one quote version are dealt to, as one quote may hold many.
HEAPS = 8


def part_replacements(prepared: DataFrame, pairs: DataFrame, min_quotes: int = 2) -> DataFrame:
    """Which parts give way to which others, seen in at least ``min_quotes`` quote versions.

    A swap is a part that left and a part that joined a quote version between
    two neighbouring snapshots that both have it. A part that left, or joined, in
    fewer quote versions than asked for can't be in the result, so it is
    put aside before parts are paired. ``share`` tells how many of the old part's
    ``removals`` brought in the new one.
    """
    sides = key_presence(prepared).join(S.pair_roles(pairs), "snapshot").groupBy("ts2", *KEY_COLUMNS)
    stayed = sides.agg(F.max("is_old").alias("in_old"), F.max("is_new").alias("in_new")).where("in_old and in_new").alias("s")
    changes = S.part_changes(prepared, pairs).alias("c")
    changes = changes.join(stayed, [F.col("c.ts2") == F.col("s.ts2"), *[F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in KEY_COLUMNS]], "left_semi")

    def moved(kind: str, name: str) -> tuple[DataFrame, DataFrame]:
        rows = changes.where(F.col("change_type") == kind).select("ts2", F.struct(*KEY_COLUMNS).alias("quote"), F.col(PART_COLUMN).alias(name))
        per_quote = rows.groupBy(name, "quote").agg(F.count("*").alias("times"))
        often = per_quote.groupBy(name).agg(F.sum("times").alias("removals"), F.count("*").alias("quotes")).where(F.col("quotes") >= min_quotes)
        return rows.join(often.select(name), name, "left_semi"), often.select(name, "removals")

    (left, removals), (joined, _) = moved(S.CHANGE_REMOVED, "old_part"), moved(S.CHANGE_ADDED, "new_part")
    left = left.withColumn("heap", F.pmod(F.hash("old_part"), F.lit(HEAPS)))
    joined = joined.withColumn("heap", F.explode(F.sequence(F.lit(0), F.lit(HEAPS - 1))))
    per_quote = left.join(joined, ["ts2", "quote", "heap"]).groupBy("old_part", "new_part", "quote").agg(F.count("*").alias("swaps"))
    swaps = per_quote.groupBy("old_part", "new_part").agg(F.sum("swaps").alias("swaps"), F.count("*").alias("quote_versions"))
    found = swaps.where(F.col("quote_versions") >= min_quotes).join(removals, "old_part")
    return found.select("old_part", "new_part", "swaps", "quote_versions", "removals", (F.col("swaps") / F.col("removals")).alias("share"))


VALUE_COLUMNS = ("quantity", "unit_price")


def quote_value_changes(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """How each quote version's value moved between snapshots, and through which parts.

    Compared are neighbours among the valid snapshots whose files have quantity
    and price. A line is worth their product, or nothing if either is missing.
    Amounts are added up by part first, which tells added, removed and kept
    parts apart, and then by quote version; both steps reduce before they
    shuffle. Lines without a part count towards the whole value only.
    """
    pairs = S.adjacent_snapshot_pairs(manifest, with_flags=True, required=S.REQUIRED_COLUMNS + VALUE_COLUMNS)
    worth = S.nan_to_null(F.col("quantity") * F.col("unit_price"))
    amounts = S.prepared_lines(lines, manifest).select("snapshot", *KEY_COLUMNS, PART_COLUMN, F.coalesce(worth, F.lit(0.0)).alias("amount"))
    by_part = amounts.join(S.pair_roles(pairs), "snapshot").groupBy("ts1", "ts2", *KEY_COLUMNS, PART_COLUMN).agg(
        F.max("is_old").alias("in_old"),
        F.max("is_new").alias("in_new"),
        F.sum(F.when(F.col("is_old"), F.col("amount")).otherwise(0.0)).alias("old"),
        F.sum(F.when(F.col("is_new"), F.col("amount")).otherwise(0.0)).alias("new"),
    )
    part, kept = F.col(PART_COLUMN).isNotNull(), F.col("in_old") & F.col("in_new")

    def total(amount: str, counts=F.lit(True)):
        return F.sum(F.when(counts, F.col(amount)).otherwise(0.0))

    return by_part.groupBy("ts1", "ts2", *KEY_COLUMNS).agg(
        total("old").alias("old_value"),
        total("new").alias("new_value"),
        total("old", part & ~kept).alias("removed_value"),
        total("new", part & ~kept).alias("added_value"),
        total("old", part & kept).alias("kept_old_value"),
        total("new", part & kept).alias("kept_new_value"),
    )
