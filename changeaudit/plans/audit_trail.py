"""Questions to the audit trail: who changed a quote, whether its changes connect, what held when, and which pages are due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions.text import is_noise, numeric_part, text_part
from changeaudit.functions.timestamps import snapshot_label_time
from changeaudit.operators import cleaning, extraction
from changeaudit.operators import snapshots as S
from changeaudit.plans.history import has_table

#: What a page without any change says instead of a table.
NO_CHANGES = "No changes recorded"


def _same_quote(left: str, right: str) -> list[Column]:
    """Two aliased tables agree on the quote version, by exact text; missing ids are equal."""
    names = ("quote_number", "opportunity_number", "version")
    return [F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{b}")) for a, b in zip(names, S.KEY_COLUMNS)]


def quote_change_authors(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Who made each quote version's field changes, how many and when, and whether that person owns the quote.

    The author is the user named beside the action date in force. Changes of one
    author that are equal but for their page count once, so pages fetched
    twice alter nothing. ``author`` is null where no user is named.
    """
    rows = extraction.extract_change_rows(extraction.page_tables(pages), authors=True)
    rows = extraction.truncate_values(extraction.parse_action_timestamps(rows))
    real = cleaning.drop_nothing_to_zero(cleaning.drop_noise_changes(cleaning.enrich_changes(rows, lookup)))
    changes = cleaning.normalize_values(real).select(*cleaning.DEDUPE_COLUMNS, "author").distinct()
    counts = extraction.coerce_timestamps(changes).groupBy("quote_number", "opportunity_number", "version", "owner", "author").agg(
        F.count("*").alias("changes"), F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at")
    )
    return counts.withColumn("by_owner", F.col("author") == F.col("owner"))


def _comparable(value: str) -> Column:
    """Text that is equal for equal values: numbers by their amount, all noise alike."""
    number = (numeric_part(value) + F.lit(0.0)).cast("string")  # adding 0 turns -0 into 0
    return F.when(is_noise(value), "").when(number.isNotNull(), F.concat(F.lit("n"), number)).otherwise(F.concat(F.lit("t"), text_part(value)))


def audit_trail_gaps(enriched: DataFrame) -> DataFrame:
    """Where a field's recorded original value isn't what the change before it left.

    Changes of a field at one time are taken together, as their order is not
    known: they follow from the time before if any value fits. A gap hints at
    changes that the audit trail lacks. ``left_values`` and ``found_values`` are
    the values on its two sides as the pages have them.
    """
    dated = extraction.coerce_timestamps(enriched).where("changed_at is not null")
    moments = dated.groupBy("source_id", "quote_number", "version", "attribute", "changed_at").agg(
        F.collect_set("original_value").alias("found"),
        F.collect_set(_comparable("original_value")).alias("found_keys"),
        F.collect_set("new_value").alias("left"),
        F.collect_set(_comparable("new_value")).alias("left_keys"),
    )
    order = Window.partitionBy("source_id", "attribute").orderBy("changed_at")
    before = F.lag(F.struct("changed_at", "left", "left_keys")).over(order)
    gaps = moments.withColumn("before", before).where("before is not null and not arrays_overlap(before.left_keys, found_keys)")
    return gaps.select(
        "source_id", "quote_number", "version", "attribute", F.col("before.changed_at").alias("previous_at"), "changed_at",
        F.array_sort("before.left").alias("left_values"), F.array_sort("found").alias("found_values"),
    )


def quote_fields_at_snapshots(history: DataFrame, prepared: DataFrame) -> DataFrame:
    """Each quote version's audited field values as they stood when each snapshot with it was taken.

    A value is what the latest change up to then left or, before the first
    change, what that one replaced. Values of changes made at one time have a
    row each. Snapshots are set in line with the changes of each field, in order
    of time, so none is compared with more than its neighbours.
    """
    quote = ("quote_number", "opportunity_number", "version")
    changes = history.where("changed_at is not null and attribute is not null").groupBy(*quote, "attribute", "changed_at").agg(
        F.collect_set(F.struct(F.col("original_num").alias("value_num"), F.col("original_text").alias("value_text"))).alias("old"),
        F.collect_set(F.struct(F.col("new_num").alias("value_num"), F.col("new_text").alias("value_text"))).alias("new"),
    )
    held = prepared.select("snapshot", *S.KEY_COLUMNS).distinct()
    fields = changes.select(*quote, "attribute").distinct()
    asked = fields.alias("f").join(held.alias("h"), _same_quote("f", "h")).select(
        *[f"f.{c}" for c in quote], "attribute", "snapshot", snapshot_label_time("snapshot").alias("at")
    )
    line = changes.select(*quote, "attribute", F.col("changed_at").alias("at"), F.struct("changed_at", "old", "new").alias("change"))
    line = line.unionByName(asked, allowMissingColumns=True)
    # A change at a snapshot's own time comes before it: it has no snapshot name, and nulls sort first.
    order = Window.partitionBy(*quote, "attribute").orderBy("at", "snapshot")
    latest = F.last("change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = line.select("*", latest.alias("latest"), first.alias("first")).where("snapshot is not null")
    return found.select(
        "snapshot", "quote_number", "opportunity_number", F.col("version").alias("version_number"), "attribute",
        F.inline(F.coalesce("latest.new", "first.old")),
        F.coalesce("latest.changed_at", "first.changed_at").alias("changed_at"),
        F.col("latest").isNotNull().alias("changed_before"),
    ).select("snapshot", *S.KEY_COLUMNS, "attribute", "value_num", "value_text", "changed_at", "changed_before")


def history_fetch_plan(pages: DataFrame, lookup: DataFrame, changelog: DataFrame) -> DataFrame:
    """The transactions whose history page has to be fetched now, with the reason.

    ``missing``: no page was ever fetched; ``unreadable``: the newest one is empty
    or an error page; ``outdated``: a snapshot has shown a change of the quote version
    since. Pages are judged where they are read, only the verdicts are shuffled.
    """
    readable = has_table(F.col("html")) | F.col("html").contains(NO_CHANGES)
    fetched = pages.select("source_id", F.struct("modified_at", "path", readable.alias("readable")).alias("file"))
    newest = fetched.groupBy("source_id").agg(F.max("file").alias("file"))
    changed = changelog.groupBy(*S.KEY_COLUMNS).agg(snapshot_label_time(F.max("ts2")).alias("last_changed"))
    known = lookup.alias("k").join(changed.alias("c"), _same_quote("k", "c"), "left").select("source_id", "last_changed")
    last_fetched = F.col("file.modified_at")
    reason = (
        F.when(F.col("file").isNull(), "missing")
        .when(~F.col("file.readable"), "unreadable")
        .when(F.col("last_changed") > last_fetched, "outdated")
    )
    plan = known.join(newest, "source_id", "left").select("source_id", reason.alias("reason"), last_fetched.alias("last_fetched"), "last_changed")
    return plan.where("reason is not null")
