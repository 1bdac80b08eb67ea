"""Change-history jobs: pages and the quote lookup to a clean history.

``change_history`` is the main job. The other functions expose its stages
and the reports that sit next to it (drop counts, unparsed dates, rejected
pages), each as one DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions.text import contains_nothing, is_noise, is_zero
from changeaudit.functions.timestamps import parse_fallback_timestamp
from changeaudit.operators import cleaning, extraction
from changeaudit.operators.keys import transaction_id
from changeaudit.sinks.files import publish_rows
from changeaudit.sources.pages import decode_utf8_dropping_invalid, has_page_extension, source_id_of

PAGE_CHANGE_COLUMNS = (
    "path", "source_id", "record_idx", "changed_at", "ts_unparsed", "attribute", "original_value", "new_value",
)


def keyed_pages(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pages whose ``source_id`` is a lookup key (both extensions kept)."""
    return pages.join(lookup.select("source_id"), "source_id", "left_semi")


def change_rows(pages: DataFrame, dialect: str = "A") -> DataFrame:
    """Extracted change rows of the pages, with the current action date."""
    return extraction.extract_change_rows(extraction.page_tables(pages), dialect)


def timed_change_rows(pages: DataFrame, dialect: str = "A", truncate: bool = True) -> DataFrame:
    """Change rows with parsed dates and, when asked, truncated values."""
    rows = extraction.parse_action_timestamps(change_rows(pages, dialect), dialect)
    return extraction.truncate_values(rows) if truncate else rows


def enriched_changes(pages: DataFrame, lookup: DataFrame, strict: bool = False) -> DataFrame:
    """Dated, truncated change rows of keyed pages with their quote attributes.

    Pages are parsed first and the much smaller change rows are joined to
    the lookup: a lookup too large to broadcast never makes the raw page
    content shuffle by id, and the few pages of unknown ids only cost their
    parse.
    """
    rows = timed_change_rows(pages)
    enriched = cleaning.enrich_changes(rows, lookup, strict=strict)
    return enriched.select(
        "path", "source_id", "record_idx", "changed_at", "ts_unparsed", "attribute", "original_value",
        "new_value", "quote_number", "owner", "opportunity_number", "version",
    )


def change_history(pages: DataFrame, lookup: DataFrame, sort: bool = True) -> DataFrame:
    """The clean, deduplicated, chronological history of quote field changes."""
    return cleaning.clean_change_history(enriched_changes(pages, lookup), sort=sort)


def page_changes(pages: DataFrame) -> DataFrame:
    """Raw change rows per page file in dialect B: dated, not truncated or cleaned."""
    rows = extraction.parse_action_timestamps(change_rows(pages, "B"), "B")
    return rows.select(*PAGE_CHANGE_COLUMNS)


def extraction_counts(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows per page file (zero included) plus a total row with a null path."""
    per_file = pages.select("path").join(rows.select("path", "record_idx"), "path", "left")
    return (
        per_file.rollup("path")
        .agg(F.count("record_idx").alias("change_rows"), F.count_distinct("path").alias("pages"))
        .select("path", "change_rows", "pages")
    )


def cleaning_drop_counts(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, in the order the rules apply.

    One aggregation counts the flags of every extracted row; the duplicate
    count comes from a distinct count over the compared columns.
    """
    rows = timed_change_rows(pages)
    known = lookup.select("source_id", "quote_number", "owner", "opportunity_number", "version").withColumn(
        "_known", F.lit(True)
    )
    j = rows.join(known, "source_id", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    keep_noise = is_known & ~(is_noise("original_value") & is_noise("new_value"))
    keep_zero = keep_noise & ~(contains_nothing("original_value") & is_zero("new_value"))
    flagged = j.select("*", is_known.alias("k"), keep_noise.alias("n"), keep_zero.alias("z"))
    values = cleaning.normalize_values(flagged)
    dedupe_key = F.struct(*cleaning.DEDUPE_COLUMNS)
    counts = values.select("k", "n", "z", dedupe_key.alias("d")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("k").alias("known"),
        F.count_if("n").alias("after_noise"),
        F.count_if("z").alias("after_zero"),
        F.count_distinct(F.when(F.col("z"), F.col("d"))).alias("distinct_rows"),
    )
    entries = F.array(
        F.struct(F.lit("unknown_id").alias("rule"), (F.col("total") - F.col("known")).alias("rows")),
        F.struct(F.lit("noise").alias("rule"), (F.col("known") - F.col("after_noise")).alias("rows")),
        F.struct(F.lit("nothing_to_zero").alias("rule"), (F.col("after_noise") - F.col("after_zero")).alias("rows")),
        F.struct(F.lit("duplicate").alias("rule"), (F.col("after_zero") - F.col("distinct_rows")).alias("rows")),
    )
    return counts.select(F.inline(entries)).select("rule", F.col("rows").cast("bigint").alias("rows"))


def unparsed_timestamp_report(pages: DataFrame) -> DataFrame:
    """Action-date texts no format could read, with row and page counts."""
    rows = extraction.parse_action_timestamps(change_rows(pages))
    unread = rows.where(
        F.col("action_date").isNotNull()
        & F.coalesce("changed_at", parse_fallback_timestamp("ts_unparsed")).isNull()
    )
    return unread.groupBy("action_date").agg(
        F.count(F.lit(1)).alias("change_rows"), F.count_distinct("path").alias("pages")
    )


def unmatched_history_pages(files: DataFrame, lookup: DataFrame, newest_report: DataFrame) -> DataFrame:
    """Page files whose id has no lookup row; ``in_report`` tells whether the id
    appears in the newest report under another classification."""
    pages = files.where(has_page_extension("path")).select("path", source_id_of("path").alias("source_id"))
    unmatched = pages.join(lookup.select("source_id"), "source_id", "left_anti")
    ids = newest_report.select(transaction_id().alias("source_id")).distinct().withColumn("in_report", F.lit(True))
    return unmatched.join(ids, "source_id", "left").select(
        "path", "source_id", F.coalesce("in_report", F.lit(False)).alias("in_report")
    )


def has_table(html: Column) -> Column:
    """Whether a page has a table element."""
    return html.rlike(r"(?i)<table[\s/>]")


def page_quarantine(files: DataFrame, lookup: DataFrame) -> DataFrame:
    """Page files that cannot yield change rows, one row per reason.

    Reasons: ``empty``, ``invalid_utf8`` (still read with bad bytes dropped),
    ``no_table``, ``unknown_id`` and ``bad_extension``. Pages are judged where
    they are read; only their ids and reasons meet the lookup.
    """
    html = decode_utf8_dropping_invalid("content")
    reasons = F.array(
        F.when(F.octet_length("content") == 0, F.lit("empty")),
        F.when(~F.is_valid_utf8(F.col("content").cast("string")), F.lit("invalid_utf8")),
        F.when(~has_table(html), F.lit("no_table")),
        F.when(~has_page_extension("path"), F.lit("bad_extension")),
    )
    judged = files.select("path", source_id_of("path").alias("source_id"), F.array_compact(reasons).alias("reasons"))
    known = lookup.select("source_id").withColumn("_known", F.lit(True))
    unknown = F.when(F.col("_known").isNull(), F.array(F.lit("unknown_id"))).otherwise(F.array().cast("array<string>"))
    return judged.join(known, "source_id", "left").select("path", F.explode(F.concat("reasons", unknown)).alias("reason"))


ENTRY_COLUMNS = ("action_date", *extraction.CHANGE_COLUMNS)


def refetched_page_differences(pages: DataFrame) -> DataFrame:
    """Audit entries that vanished or appeared between two fetches of a transaction's page.

    The files of one id are compared with the next by fetch time, then path. An
    entry is a change row with its date; one row for each that the two files
    hold a different number of times, wherever it stands. An audit trail should
    only grow, so entries with fewer ``new_copies`` were lost. Only pages of ids
    with several files are parsed, each of them once.
    """
    order = Window.partitionBy("source_id").orderBy("modified_at", "path")
    pairs = pages.select("source_id", F.col("path").alias("old_path"), F.lead("path").over(order).alias("new_path"))
    pairs = pairs.where("new_path is not null")
    sides = pairs.select(
        "*",
        F.inline(F.array(F.struct(F.col("old_path").alias("path"), F.lit(1).alias("old"), F.lit(0).alias("new")),
                         F.struct(F.col("new_path").alias("path"), F.lit(0).alias("old"), F.lit(1).alias("new")))),
    )
    entries = change_rows(pages.join(sides.select("path"), "path", "left_semi")).select("path", *ENTRY_COLUMNS)
    counts = entries.join(sides, "path").groupBy("source_id", "old_path", "new_path", *ENTRY_COLUMNS).agg(
        F.sum("old").cast("bigint").alias("old_copies"), F.sum("new").cast("bigint").alias("new_copies")
    )
    return counts.where("old_copies != new_copies")


def strict_change_history(pages: DataFrame, lookup: DataFrame, path: str) -> None:
    """Write the clean history of ``pages`` to the table ``path``, or nothing at all.

    Every page's id must be in the lookup, whether the page has changes or not.
    Otherwise :class:`changeaudit.operators.cleaning.UnknownTransactionError`
    names unknown ids before anything is written. Readers of the table
    (:func:`changeaudit.sinks.files.read_published`) see its earlier rows until
    the new ones are complete.
    """
    unknown = pages.select("source_id").join(lookup.select("source_id"), "source_id", "left_anti").distinct()
    count = unknown.count()
    if count:
        some = [r["source_id"] for r in unknown.orderBy("source_id").limit(cleaning.NAMED_IDS).collect()]
        raise cleaning.UnknownTransactionError(count, some)
    publish_rows(change_history(pages, lookup, sort=False), path)
