"""Set the two sources of change side by side: snapshots and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeaudit.functions.timestamps import snapshot_label_time
from changeaudit.operators import snapshots as S


def changes_in_periods(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each dated change with the snapshot pair (``ts1``, ``ts2``) in whose period it was made.

    A period begins after the time of ``ts1`` and includes that of ``ts2``.
    Periods are listed by the days that they touch, so changes find theirs by an
    equal day and a comparison, however many changes or snapshots there are.
    """
    periods = pairs.select("ts1", "ts2", snapshot_label_time("ts1").alias("after"), snapshot_label_time("ts2").alias("until"))
    first, last = F.to_date("after"), F.to_date("until")
    days = periods.where(F.col("after") <= F.col("until")).withColumn("day", F.explode(F.sequence(first, last)))
    dated = history.where("changed_at is not null").withColumn("day", F.to_date("changed_at"))
    return dated.join(days, "day").where((F.col("changed_at") > F.col("after")) & (F.col("changed_at") <= F.col("until"))).drop("day", "after", "until")


def reconcile_snapshots_with_audit(changelog: DataFrame, history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per snapshot pair and quote version: its changes in either source, and which source shows any.

    A quote version that changed in the snapshots without an audited field
    change (``found_in`` is ``snapshot``), or the other way round (``audit``), is
    worth a look. Both sources are counted in one aggregation; versions
    match null-safely and by exact text.
    """
    kind = F.col("change_type")
    from_snapshots = changelog.select(
        "ts1", "ts2", *S.KEY_COLUMNS,
        (kind != S.CHANGE_STATUS).cast("int").alias("part"), (kind == S.CHANGE_STATUS).cast("int").alias("status"), F.lit(0).alias("field"),
    )
    # Changes made at one time are counted before they look for their period.
    at_once = history.groupBy("changed_at", "quote_number", "opportunity_number", "version").agg(F.count("*").alias("field"))
    from_audit = changes_in_periods(at_once, pairs).select(
        "ts1", "ts2", "quote_number", "opportunity_number", F.col("version").cast("bigint").alias("version_number"),
        F.lit(0).alias("part"), F.lit(0).alias("status"), "field",
    )
    counts = from_snapshots.unionByName(from_audit).groupBy("ts1", "ts2", *S.KEY_COLUMNS).agg(
        *[F.sum(c).cast("bigint").alias(f"{c}_changes") for c in ("part", "status", "field")]
    )
    found_in = (
        F.when(F.col("field_changes") == 0, "snapshot")
        .when(F.col("part_changes") + F.col("status_changes") == 0, "audit")
        .otherwise("both")
    )
    return counts.withColumn("found_in", found_in)
