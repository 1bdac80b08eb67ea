"""Snapshot operators: validate, stack, collapse, pair and compare snapshots.

Inputs are the parts-report lines of all archived snapshots in one table
(``snapshot``, ``row_idx``, the quote key, ``part_number`` and any other
columns) and a manifest with one row per archived file (``snapshot``,
``columns``), empty files included.

Scale notes. A quote may hold a large share of all lines, so nothing here
partitions by the quote key alone before the data is reduced: part changes
are found by one aggregation keyed on (pair, key, part), and key states by a
partially aggregated group on (pair, key). Tables derived from the manifest
(one row per archived file) are joined without hints: Spark broadcasts them
when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-checks the measured size), and falls back to a
shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions.partsets import format_part_set
from changeaudit.functions.text import clean_part_number, nan_to_null

# The quote key: a new version is a new entity.
KEY_COLUMNS = ("quote_number", "opportunity_number", "version_number")
PART_COLUMN = "part_number"
STATUS_COLUMN = "status"
# A snapshot file must have all of these, in this order of reporting.
REQUIRED_COLUMNS = KEY_COLUMNS + (PART_COLUMN,)
LINE_COLUMNS = ("snapshot", "row_idx")

CHANGE_ADDED = "Added"
CHANGE_REMOVED = "Removed"
CHANGE_STATUS = "Status Changed"

CHANGELOG_SCHEMA = (
    "ts1 string, quote_number string, opportunity_number string, version_number bigint, change_type string, "
    "part_number string, details string, old_status string, new_status string, ts2 string"
)
CHANGELOG_COLUMNS = (
    "ts1", "ts2", *KEY_COLUMNS, "change_type", PART_COLUMN, "details", "old_status", "new_status",
)


def key_equal(left: DataFrame, right: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> list[Column]:
    """Null-safe equality on key columns, usable as an equi-join condition."""
    return [left[c].eqNullSafe(right[c]) for c in columns]


def attribute_columns(lines: DataFrame) -> list[str]:
    """Columns of the lines other than the snapshot, row, key and part columns."""
    fixed = set(LINE_COLUMNS) | set(REQUIRED_COLUMNS)
    return [c for c in lines.columns if c not in fixed]


# ---------------------------------------------------------------- manifest


def validate_snapshots(manifest: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per manifest row: ``snapshot``, ``valid``, ``missing``.

    ``missing`` lists the required columns absent from the file, in the
    required order; a snapshot is valid when none is missing.
    """
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.filter(wanted, lambda x: ~F.array_contains(F.col("columns"), x))
    return manifest.select("snapshot", missing.alias("missing")).select(
        "snapshot", (F.size("missing") == 0).alias("valid"), "missing"
    )


def snapshot_sequence(manifest: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Valid snapshots in name order with their neighbours; a valid one has all ``required`` columns.

    Columns: ``snapshot``, ``seq`` (1-based), ``prev_snapshot``,
    ``next_snapshot``, ``columns``, ``has_status`` and ``prev_has_status``.
    The manifest has one narrow row per archived file, so ordering it as a
    whole in one task stays cheap; lines are never ordered that way.
    """
    order = Window.orderBy("snapshot")
    has_status = F.array_contains("columns", STATUS_COLUMN)
    valid = F.size(F.array_except(F.array(*[F.lit(c) for c in required]), F.col("columns"))) == 0
    return manifest.where(valid).select(
        "snapshot",
        F.row_number().over(order).cast("bigint").alias("seq"),
        F.lag("snapshot").over(order).alias("prev_snapshot"),
        F.lead("snapshot").over(order).alias("next_snapshot"),
        "columns",
        has_status.alias("has_status"),
        F.lag(has_status).over(order).alias("prev_has_status"),
    )


def status_sequence(manifest: DataFrame) -> DataFrame:
    """Valid snapshots whose file has a status column, numbered in name order (``sseq``)."""
    seq = snapshot_sequence(manifest).where("has_status")
    return seq.select("snapshot", F.row_number().over(Window.orderBy("snapshot")).cast("bigint").alias("sseq"))


def adjacent_snapshot_pairs(
    manifest: DataFrame, with_flags: bool = False, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Each valid snapshot (``ts2``) with the previous valid one (``ts1``).

    Invalid snapshots are skipped so their neighbours pair up; empty valid
    snapshots stay. With ``with_flags`` the pairs also carry whether each
    side's file has a status column.
    """
    pairs = snapshot_sequence(manifest, required).where(F.col("prev_snapshot").isNotNull()).select(
        F.col("prev_snapshot").alias("ts1"),
        F.col("snapshot").alias("ts2"),
        F.col("prev_has_status").alias("old_has_status"),
        F.col("has_status").alias("new_has_status"),
    )
    return pairs if with_flags else pairs.select("ts1", "ts2")


def pair_of(manifest: DataFrame, ts1: str, ts2: str) -> DataFrame:
    """A one-row pair table for two chosen snapshots, with status flags."""
    has_status = F.array_contains("columns", STATUS_COLUMN)
    return (
        manifest.where(F.col("snapshot").isin(ts1, ts2))
        .agg(
            F.max(F.when(F.col("snapshot") == ts1, has_status)).alias("old_has_status"),
            F.max(F.when(F.col("snapshot") == ts2, has_status)).alias("new_has_status"),
        )
        .select(F.lit(ts1).alias("ts1"), F.lit(ts2).alias("ts2"), "old_has_status", "new_has_status")
    )


def pair_roles(pairs: DataFrame) -> DataFrame:
    """Map each snapshot to the pairs it takes part in and its side there.

    A snapshot is the new side of the pair that ends at it and the old side
    of the pair that starts at it, so every line is used at most twice.
    """
    flags = [F.col("old_has_status"), F.col("new_has_status")]
    old = pairs.select(F.col("ts1").alias("snapshot"), "ts1", "ts2", F.lit(True).alias("is_old"), F.lit(False).alias("is_new"), *flags)
    new = pairs.select(F.col("ts2").alias("snapshot"), "ts1", "ts2", F.lit(False).alias("is_old"), F.lit(True).alias("is_new"), *flags)
    return old.unionByName(new)


# ---------------------------------------------------------------- lines


def mask_absent_columns(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Null every value whose column the snapshot's file did not have.

    Lines of snapshots that are not in the manifest keep their values.
    """
    cols = [c for c in lines.columns if c not in LINE_COLUMNS]
    m = manifest.select("snapshot", F.col("columns").alias("_file_columns"))
    joined = lines.join(m, "snapshot", "left")

    def present(c: str) -> Column:
        return F.col("_file_columns").isNull() | F.array_contains("_file_columns", c)

    return joined.select(
        *LINE_COLUMNS, *[F.when(present(c), F.col(c)).alias(c) for c in cols]
    )


def union_snapshots(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """All snapshot lines stacked by column name; columns a file lacks are null."""
    return mask_absent_columns(lines, manifest)


def clean_part_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``part_number`` by its cleaned form (trimmed; '' and 'nan' null)."""
    return lines.withColumn(PART_COLUMN, clean_part_number(PART_COLUMN))


def nan_to_null_columns(lines: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    floating = {f.name for f in lines.schema.fields if f.dataType.typeName() in ("double", "float")}
    return lines.select(*[nan_to_null(c).alias(c) if c in floating else F.col(c) for c in lines.columns])


def prepared_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of valid snapshots, ready to collapse and compare.

    Absent columns are nulled, part numbers cleaned and NaN made null.
    """
    valid = validate_snapshots(manifest).where("valid").select("snapshot")
    kept = lines.join(valid, "snapshot", "left_semi")
    return nan_to_null_columns(clean_part_numbers(mask_absent_columns(kept, manifest)))


# ---------------------------------------------------------------- collapse


def _first_non_null(c: str) -> Column:
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_idx"))).alias(c)


def collect_part_sets(prepared: DataFrame) -> DataFrame:
    """Sorted distinct non-null parts per snapshot and key (null keys group)."""
    return prepared.groupBy("snapshot", *KEY_COLUMNS).agg(F.array_sort(F.collect_set(PART_COLUMN)).alias("parts"))


def first_non_null_attrs(prepared: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per snapshot and key, each other column's value on its first non-null row."""
    columns = list(columns) if columns is not None else attribute_columns(prepared)
    return prepared.groupBy("snapshot", *KEY_COLUMNS).agg(*[_first_non_null(c) for c in columns])


def collapse_snapshots(prepared: DataFrame, as_text: bool = False) -> DataFrame:
    """One row per snapshot and key: part set and first non-null attributes.

    Both results come from one aggregation. With ``as_text`` the part set is
    rendered as '{A, B}' text in a column named ``parts``.
    """
    attrs = attribute_columns(prepared)
    out = prepared.groupBy("snapshot", *KEY_COLUMNS).agg(
        F.array_sort(F.collect_set(PART_COLUMN)).alias("parts"), *[_first_non_null(c) for c in attrs]
    )
    if as_text:
        out = out.withColumn("parts", format_part_set("parts"))
    return out


# ---------------------------------------------------------------- compare


def part_sides(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each (pair, key, part) with whether the part is in the old and the new set.

    One aggregation keyed on (pair, key, part), partial before the shuffle,
    both removes repeated lines and lines the two sides up.
    """
    roles = pair_roles(pairs).select("snapshot", "ts1", "ts2", "is_old", "is_new")
    parts = prepared.where(F.col(PART_COLUMN).isNotNull()).select("snapshot", *KEY_COLUMNS, PART_COLUMN)
    return parts.join(roles, "snapshot").groupBy("ts1", "ts2", *KEY_COLUMNS, PART_COLUMN).agg(
        F.max("is_old").alias("in_old"), F.max("is_new").alias("in_new")
    )


def part_changes(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Parts present on exactly one side of each pair, per key.

    Columns: ``ts1``, ``ts2``, key, ``part_number``, ``change_type``. One
    aggregation keyed on (pair, key, part) both removes repeated lines and
    compares the sides; partial aggregation runs before the shuffle.
    """
    sides = part_sides(prepared, pairs)
    return sides.where(F.col("in_old") != F.col("in_new")).select(
        "ts1", "ts2", *KEY_COLUMNS, PART_COLUMN,
        F.when(F.col("in_old"), F.lit(CHANGE_REMOVED)).otherwise(F.lit(CHANGE_ADDED)).alias("change_type"),
    )


def key_states(prepared: DataFrame, pairs: DataFrame, with_parts: bool = False) -> DataFrame:
    """Per pair and key present on either side: presence and status per side.

    Columns: ``ts1``, ``ts2``, key, ``in_old``, ``in_new``, ``old_status``,
    ``new_status``, ``old_has_status``, ``new_has_status`` and, with
    ``with_parts``, the sorted part arrays ``old_parts`` and ``new_parts``.
    """
    roles = pair_roles(pairs)
    cols = ["snapshot", "row_idx", *KEY_COLUMNS, STATUS_COLUMN] + ([PART_COLUMN] if with_parts else [])
    j = prepared.select(*cols).join(roles, "snapshot")
    status = F.col(STATUS_COLUMN)
    old_pick = F.when(F.col("is_old") & status.isNotNull(), F.col("row_idx"))
    new_pick = F.when(F.col("is_new") & status.isNotNull(), F.col("row_idx"))
    aggs = [
        F.max("is_old").alias("in_old"),
        F.max("is_new").alias("in_new"),
        F.min_by(status, old_pick).alias("old_status"),
        F.min_by(status, new_pick).alias("new_status"),
        F.max("old_has_status").alias("old_has_status"),
        F.max("new_has_status").alias("new_has_status"),
    ]
    if with_parts:
        aggs += [
            F.array_sort(F.collect_set(F.when(F.col("is_old"), F.col(PART_COLUMN)))).alias("old_parts"),
            F.array_sort(F.collect_set(F.when(F.col("is_new"), F.col(PART_COLUMN)))).alias("new_parts"),
        ]
    return j.groupBy("ts1", "ts2", *KEY_COLUMNS).agg(*aggs)


def align_snapshots(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair's keys on the union of both sides, with part sets and statuses."""
    s = key_states(prepared, pairs, with_parts=True)
    return s.select(
        "ts1", "ts2", *KEY_COLUMNS, "old_parts", "new_parts", "old_status", "new_status", "in_old", "in_new"
    )


def status_change_rows(states: DataFrame) -> DataFrame:
    """'Status Changed' rows: both files have a status column and statuses differ."""
    differs = ~F.col("old_status").eqNullSafe(F.col("new_status"))
    return states.where(F.col("old_has_status") & F.col("new_has_status") & differs).select(
        "ts1", "ts2", *KEY_COLUMNS,
        F.lit(CHANGE_STATUS).alias("change_type"),
        F.lit(None).cast("string").alias(PART_COLUMN),
        F.lit(CHANGE_STATUS).alias("details"),
        "old_status", "new_status",
    )


def part_change_rows(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Added and Removed rows carrying both sides' statuses."""
    c, s = changes.alias("c"), states.alias("s")
    cond = [F.col("c.ts2") == F.col("s.ts2"), *key_equal(c, s)]
    return c.join(s, cond, "inner").select(
        F.col("c.ts1").alias("ts1"), F.col("c.ts2").alias("ts2"),
        *[F.col(f"c.{k}").alias(k) for k in KEY_COLUMNS],
        F.col("c.change_type").alias("change_type"),
        F.col(f"c.{PART_COLUMN}").alias(PART_COLUMN),
        F.lit(None).cast("string").alias("details"),
        F.col("s.old_status").alias("old_status"), F.col("s.new_status").alias("new_status"),
    )


def changelog_for_pairs(prepared: DataFrame, pairs: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Changelog rows of the given pairs (``ts1``, ``ts2`` and status flags).

    ``kinds`` limits the output to some change types.
    """
    kinds = tuple(kinds) if kinds else (CHANGE_ADDED, CHANGE_REMOVED, CHANGE_STATUS)
    states = key_states(prepared, pairs)
    parts: list[DataFrame] = []
    part_kinds = [k for k in kinds if k in (CHANGE_ADDED, CHANGE_REMOVED)]
    if part_kinds:
        changes = part_changes(prepared, pairs)
        if len(part_kinds) == 1:
            changes = changes.where(F.col("change_type") == part_kinds[0])
        parts.append(part_change_rows(changes, states))
    if CHANGE_STATUS in kinds:
        parts.append(status_change_rows(states))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHANGELOG_COLUMNS)


def sort_changelog(changelog: DataFrame) -> DataFrame:
    """Order by ts2, key, change type and part, each ascending with nulls last."""
    order = ["ts2", *KEY_COLUMNS, "change_type", PART_COLUMN]
    return changelog.orderBy(*[F.col(c).asc_nulls_last() for c in order])


def snapshot_changelog(lines: DataFrame, manifest: DataFrame, sort: bool = True) -> DataFrame:
    """Compare every valid snapshot with the previous valid one."""
    prepared = prepared_lines(lines, manifest)
    pairs = adjacent_snapshot_pairs(manifest, with_flags=True)
    out = changelog_for_pairs(prepared, pairs)
    return sort_changelog(out) if sort else out


def compare_two_snapshots(lines: DataFrame, manifest: DataFrame, ts1: str | None = None, ts2: str | None = None) -> DataFrame:
    """Changelog of two chosen valid snapshots, as if they were the only ones.

    The defaults are the first and the last valid snapshot. Equal names give
    no rows.
    """
    if ts1 is None or ts2 is None:
        bounds = snapshot_sequence(manifest).agg(F.min("snapshot").alias("lo"), F.max("snapshot").alias("hi")).first()
        ts1 = ts1 if ts1 is not None else bounds["lo"]
        ts2 = ts2 if ts2 is not None else bounds["hi"]
    wanted = lines.where(F.col("snapshot").isin(ts1, ts2))
    prepared = prepared_lines(wanted, manifest)
    return changelog_for_pairs(prepared, pair_of(manifest, ts1, ts2))
