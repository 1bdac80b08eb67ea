"""Cleaning of enriched change rows.

The order of the steps matters and follows the history job: drop rows whose
two values are both noise, drop 'nothing' to zero rows, split values into
number and text, remove duplicates, then give unparsed dates a time from the
fallback formats and order by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeaudit.functions.text import contains_nothing, is_noise, is_zero, numeric_part, text_part
from changeaudit.functions.timestamps import parse_fallback_timestamp
from changeaudit.operators.keys import LOOKUP_COLUMNS, QUOTE_COLUMNS

VALUE_COLUMNS = ("original_num", "original_text", "new_num", "new_text")
HISTORY_COLUMNS = ("changed_at", "attribute", *VALUE_COLUMNS, *QUOTE_COLUMNS)
# Columns compared when removing duplicates; page and id are not among them.
DEDUPE_COLUMNS = ("changed_at", "ts_unparsed", "attribute", *VALUE_COLUMNS, *QUOTE_COLUMNS)


# Unknown ids that an error names; it gives the number of all.
NAMED_IDS = 20


class UnknownTransactionError(ValueError):
    """Raised by a strict run when pages have ids that aren't in the lookup."""

    def __init__(self, count: int, some: list[str]) -> None:
        super().__init__(f"{count} unknown transaction ids: {', '.join(some)}{', ...' if count > len(some) else ''}")
        self.count = count


def enrich_changes(changes: DataFrame, lookup: DataFrame, strict: bool = False) -> DataFrame:
    """Attach the quote attributes of each row's ``source_id``.

    The lookup has one row per id, so each kept row gets one match. Rows of
    unknown ids are left out; with ``strict`` they fail the job instead.
    """
    lk = lookup.select(*LOOKUP_COLUMNS)
    if not strict:
        return changes.join(lk, "source_id", "inner")
    marked = lk.withColumn("_known", F.lit(True))
    j = changes.join(marked, "source_id", "left")
    check = F.when(
        F.col("_known").isNull(),
        F.raise_error(F.concat(F.lit("unknown transaction id: "), F.coalesce(F.col("source_id"), F.lit("null")))),
    )
    # A filter, unlike an unused column, is never pruned from the plan.
    return j.where(F.coalesce(F.col("_known"), check.cast("boolean"))).drop("_known")


def flag_noise(rows: DataFrame) -> DataFrame:
    """Add ``original_noise`` and ``new_noise``; never null."""
    return rows.withColumn("original_noise", is_noise("original_value")).withColumn("new_noise", is_noise("new_value"))


def flag_zero(rows: DataFrame) -> DataFrame:
    """Add ``new_zero``: the new value reads as the number zero; never null."""
    return rows.withColumn("new_zero", is_zero("new_value"))


def drop_noise_changes(rows: DataFrame) -> DataFrame:
    """Drop rows whose original and new values are both noise."""
    return rows.where(~(is_noise("original_value") & is_noise("new_value")))


def drop_nothing_to_zero(rows: DataFrame) -> DataFrame:
    """Drop rows going from a value containing 'nothing' to zero."""
    return rows.where(~(contains_nothing("original_value") & is_zero("new_value")))


def normalize_values(rows: DataFrame) -> DataFrame:
    """Split ``original_value`` and ``new_value`` into ``*_num`` and ``*_text``."""
    return rows.select(
        *[c for c in rows.columns if c not in ("original_value", "new_value")],
        numeric_part("original_value").alias("original_num"),
        text_part("original_value").alias("original_text"),
        numeric_part("new_value").alias("new_num"),
        text_part("new_value").alias("new_text"),
    )


def dedupe_changes(rows: DataFrame) -> DataFrame:
    """One row per distinct business content (nulls equal); ids are ignored."""
    return rows.select(*DEDUPE_COLUMNS).distinct()


def sort_history(history: DataFrame) -> DataFrame:
    """Ascending change time, undated rows last.

    The order among equal times is free, so a hash of the row breaks ties:
    the range partitioner can then split a heavily repeated time (or all
    undated rows) over several partitions instead of one.
    """
    tie = F.xxhash64(*history.columns)
    return history.orderBy(F.col("changed_at").asc_nulls_last(), tie)


def clean_change_history(enriched: DataFrame, sort: bool = True) -> DataFrame:
    """Enriched change rows to the clean history (columns ``HISTORY_COLUMNS``)."""
    deduped = dedupe_changes(normalize_values(drop_nothing_to_zero(drop_noise_changes(enriched))))
    coerced = deduped.withColumn("changed_at", F.coalesce("changed_at", parse_fallback_timestamp("ts_unparsed")))
    out = coerced.select(*HISTORY_COLUMNS)
    return sort_history(out) if sort else out
