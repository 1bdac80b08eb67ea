"""Jobs over a data folder: each function takes ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``:

* ``key_report`` and ``report_files``: landed key reports and their listing;
* ``history_pages``: fetched change-history files (``path``,
  ``modified_at``, ``content``);
* ``part_snapshots`` and ``snapshot_manifest``: archived parts-report lines
  and one manifest row per archived file;
* ``report_workbooks``: parts reports as spreadsheet files (``path``,
  ``modified_at``, ``content``).

Every function returns a DataFrame plan; nothing is collected except file
listings and manifest rows where a job needs a name to filter on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeaudit.functions.timestamps import snapshot_label_time
from changeaudit.operators import cleaning, extraction, keys
from changeaudit.operators import snapshots as S
from changeaudit.plans import history as H
from changeaudit.plans import audit_trail, landing, reconciliation
from changeaudit.plans import snapshots as P
from changeaudit.plans import incremental as I
from changeaudit.session import read_table, work_dir
from changeaudit.sinks import files as sinks
from changeaudit.sources import workbooks
from changeaudit.sources.pages import pages_from_files


# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_snapshots")


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_manifest")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.prepared_lines(_lines(spark, data_dir), _manifest(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adjacent_snapshot_pairs(_manifest(spark, data_dir), with_flags=True)


def _changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_changelog(_lines(spark, data_dir), _manifest(spark, data_dir), sort=False)


def _page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_pages")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_from_files(_page_files(spark, data_dir))


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.build_quote_lookup(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.enriched_changes(_pages(spark, data_dir), _lookup(spark, data_dir))


def _history(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    return H.change_history(_pages(spark, data_dir), _lookup(spark, data_dir), sort=sort)


# ---------------------------------------------------------------- snapshots


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived file with the id and part columns it lacks; valid when none are missing."""
    return S.validate_snapshots(_manifest(spark, data_dir))


def adjacent_snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid snapshots paired with the previous valid one by name (ts1, ts2)."""
    return S.adjacent_snapshot_pairs(_manifest(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All archived lines with values nulled where the file did not have the column."""
    return S.union_snapshots(_lines(spark, data_dir), _manifest(spark, data_dir))


def clean_part_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned part number of every line of a valid snapshot."""
    return P.cleaned_part_numbers(_lines(spark, data_dir), _manifest(spark, data_dir))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and unit price of every line with NaN made null."""
    return S.nan_to_null_columns(_lines(spark, data_dir).select("snapshot", "row_idx", "quantity", "unit_price"))


def collect_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct cleaned parts per valid snapshot and quote version."""
    return S.collect_part_sets(_prepared(spark, data_dir))


def first_non_null_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid snapshot and quote version, each other column's first non-null value by row order."""
    return S.first_non_null_attrs(_prepared(spark, data_dir))


def collapse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid snapshot and quote version: braced part set and first non-null attributes."""
    return P.collapse_snapshots(_lines(spark, data_dir), _manifest(spark, data_dir))


def format_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sets of each snapshot and quote version as '{A, B}' text."""
    return P.format_part_sets(_lines(spark, data_dir), _manifest(spark, data_dir))


def parse_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sets read back from their braced text."""
    return P.parse_part_sets(_lines(spark, data_dir), _manifest(spark, data_dir))


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of each adjacent pair on the union of both sides, with part sets, statuses and presence."""
    return S.align_snapshots(_prepared(spark, data_dir), _pairs(spark, data_dir))


def parts_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts that joined a quote version between adjacent valid snapshots."""
    return S.changelog_for_pairs(_prepared(spark, data_dir), _pairs(spark, data_dir), [S.CHANGE_ADDED])


def parts_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts that left a quote version between adjacent valid snapshots."""
    return S.changelog_for_pairs(_prepared(spark, data_dir), _pairs(spark, data_dir), [S.CHANGE_REMOVED])


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote versions whose first non-null status differs between adjacent snapshots with a status column."""
    return S.changelog_for_pairs(_prepared(spark, data_dir), _pairs(spark, data_dir), [S.CHANGE_STATUS])


def snapshot_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added parts, removed parts and status changes between each valid snapshot and the previous one, ordered."""
    return S.snapshot_changelog(_lines(spark, data_dir), _manifest(spark, data_dir))


def sort_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog ordered by later snapshot, quote key, change type and part, nulls last."""
    return S.sort_changelog(_changelog(spark, data_dir))


def compare_two_snapshots(
    spark: SparkSession, data_dir: str, ts1: str | None = None, ts2: str | None = None
) -> DataFrame:
    """Changelog of two chosen valid snapshots (default: first and last), as if no others existed."""
    return S.compare_two_snapshots(_lines(spark, data_dir), _manifest(spark, data_dir), ts1, ts2)


def current_and_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest snapshot by name and of the one before it, tagged with their role."""
    return P.current_and_previous_snapshot(_lines(spark, data_dir), _manifest(spark, data_dir))


def changelog_summary_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adjacent pair: added, removed, status changes and changed quote versions (zeros included)."""
    return P.changelog_summary_per_pair(_changelog(spark, data_dir), _pairs(spark, data_dir))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each (old status, new status) transition occurs in the changelog."""
    return P.status_transition_counts(_changelog(spark, data_dir))


def parts_churn_per_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote version with changes: added, removed and status changes, and snapshots it appears in."""
    return P.parts_churn_per_quote(_changelog(spark, data_dir), _prepared(spark, data_dir))


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every archived file: lines, partless lines, keys, lines with a missing id, validity."""
    return P.snapshot_quality(_lines(spark, data_dir), _manifest(spark, data_dir))


def part_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive valid snapshots in which a quote version holds a part."""
    return P.part_presence_intervals(_prepared(spark, data_dir), _manifest(spark, data_dir))


def status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive status-bearing snapshots in which a quote version keeps one status."""
    return P.status_runs(_prepared(spark, data_dir), _manifest(spark, data_dir))


def vanished_and_returned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote versions that were absent from one or more valid snapshots and came back."""
    return P.vanished_and_returned_keys(_prepared(spark, data_dir), _manifest(spark, data_dir))


def replay_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part sets rebuilt from the first valid snapshot by applying the changelog pair after pair."""
    prepared = _prepared(spark, data_dir)
    return P.replay_changelog(prepared, S.part_changes(prepared, _pairs(spark, data_dir)), _manifest(spark, data_dir))


def version_supersessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versions of a quote paired with the other versions it had in the previous snapshot."""
    return P.version_supersessions(_prepared(spark, data_dir), _pairs(spark, data_dir))


def approx_distinct_parts_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cleaned part numbers per valid snapshot (HyperLogLog)."""
    return P.approx_distinct_parts_per_snapshot(_prepared(spark, data_dir), _manifest(spark, data_dir))


def approx_part_set_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of part-set sizes per valid snapshot."""
    return P.approx_part_set_size_quantiles(_prepared(spark, data_dir))


def approx_changed_keys_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of quote versions with changes per adjacent pair (HyperLogLog)."""
    return P.approx_changed_keys_per_pair(_changelog(spark, data_dir), _pairs(spark, data_dir))


def part_set_similarity_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per adjacent pair and quote version: parts kept, part counts and their Jaccard ratio."""
    return P.part_set_similarity_per_pair(_prepared(spark, data_dir), _pairs(spark, data_dir))


def quote_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each quote version before and after each snapshot, split into added, removed and kept parts."""
    return P.quote_value_changes(_lines(spark, data_dir), _manifest(spark, data_dir))


def part_replacements(spark: SparkSession, data_dir: str, min_quotes: int = 2) -> DataFrame:
    """Parts that give way to others in at least ``min_quotes`` quote versions, and how often."""
    return P.part_replacements(_prepared(spark, data_dir), _pairs(spark, data_dir), min_quotes)


def scan_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the first sheet of every archived spreadsheet report, tagged with the file's name."""
    return workbooks.typed_rows(workbooks.workbook_records(read_table(spark, data_dir, "report_workbooks")))


# ---------------------------------------------------------------- key report


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest landed key report only."""
    return keys.latest_report(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))


def filter_sales_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-report rows classified exactly 'Sales'."""
    return keys.filter_sales_quotes(read_table(spark, data_dir, "key_report"))


def project_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows as trimmed transaction ids with their four quote attributes."""
    return keys.project_quote_keys(keys.filter_sales_quotes(read_table(spark, data_dir, "key_report")))


def latest_quote_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and transaction id, its last Sales row taken whole."""
    return keys.latest_quote_per_key(project_quote_keys(spark, data_dir))


def build_quote_lookup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The transaction-to-quote lookup of the newest key report, one row per id, written to ``path`` (a new folder if not given)."""
    path = path or work_dir(spark, "quote-lookup")
    lookup = _lookup(spark, data_dir)
    sinks.write_lookup(lookup, path)
    return spark.read.schema(lookup.schema).parquet(path)


def quote_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which quote, owner and version each transaction id had over all landed key reports, with dates."""
    return keys.quote_key_history(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))


def key_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest key report that the lookup does not use, with the reason."""
    return keys.key_report_quarantine(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids repeated in the newest key report, with variant count and winning row."""
    return keys.duplicate_transaction_ids(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))


# ---------------------------------------------------------------- pages


def scan_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page files as text pages keyed by transaction id."""
    return _pages(spark, data_dir)


def select_keyed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page files whose transaction id has a lookup row."""
    return H.keyed_pages(_pages(spark, data_dir), _lookup(spark, data_dir)).select("path", "source_id", "modified_at")


def explode_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every page with its cell texts and its first nested table's headers."""
    return extraction.explode_page_tables(extraction.page_tables(_pages(spark, data_dir)))


def clean_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every td/th cell of every page with its raw and cleaned text."""
    return extraction.page_cells(extraction.page_tables(_pages(spark, data_dir)))


def extract_action_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action date read from each metadata table of the pages."""
    return extraction.extract_action_dates(extraction.page_tables(_pages(spark, data_dir)))


def extract_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows (attribute, original, new) of every page with the action date in force."""
    return H.change_rows(_pages(spark, data_dir))


def carry_action_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action date in force at each extracted change row."""
    return H.change_rows(_pages(spark, data_dir)).select("path", "record_idx", "action_date")


def drop_blank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted change rows with at least one of attribute, original and new value."""
    return extraction.drop_blank_changes(H.change_rows(_pages(spark, data_dir)))


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows of all pages in one table, each keeping its page and position."""
    return H.change_rows(_pages(spark, data_dir))


def parse_action_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action dates read with the page formats; unreadable text kept aside."""
    rows = extraction.parse_action_timestamps(H.change_rows(_pages(spark, data_dir)))
    return rows.select("path", "record_idx", "changed_at", "ts_unparsed")


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action times completed with the fallback formats, else null."""
    rows = extraction.coerce_timestamps(extraction.parse_action_timestamps(H.change_rows(_pages(spark, data_dir))))
    return rows.select("path", "record_idx", "changed_at")


def truncate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and new values cut to 50 characters with a marker."""
    rows = extraction.truncate_values(H.change_rows(_pages(spark, data_dir)))
    return rows.select("path", "record_idx", "original_value", "new_value")


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change rows of every page file in the second page dialect, dated but not cleaned."""
    return H.page_changes(_pages(spark, data_dir))


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows per page file (zero included) and a total row."""
    pages = _pages(spark, data_dir)
    return H.extraction_counts(pages, H.page_changes(pages))


def unmatched_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page files whose id has no lookup row, and whether the id is in the newest report."""
    newest = keys.latest_report(read_table(spark, data_dir, "key_report"), read_table(spark, data_dir, "report_files"))
    return H.unmatched_history_pages(_page_files(spark, data_dir), _lookup(spark, data_dir), newest)


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page files that cannot yield change rows, one row per reason."""
    return H.page_quarantine(_page_files(spark, data_dir), _lookup(spark, data_dir))


def refetched_page_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit entries that vanished or appeared between two fetches of a transaction's page."""
    return H.refetched_page_differences(_pages(spark, data_dir))


def unparsed_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-date texts no format could read, with row and page counts."""
    return H.unparsed_timestamp_report(_pages(spark, data_dir))


# ---------------------------------------------------------------- history


def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, truncated change rows with the quote attributes of their transaction id."""
    return _enriched(spark, data_dir)


def flag_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each enriched row's original and new values are noise."""
    return cleaning.flag_noise(_enriched(spark, data_dir)).select("path", "record_idx", "original_noise", "new_noise")


def flag_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each enriched row's new value reads as zero."""
    return cleaning.flag_zero(_enriched(spark, data_dir)).select("path", "record_idx", "new_zero")


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched row's values split into number and text."""
    out = cleaning.normalize_values(_enriched(spark, data_dir))
    return out.select("path", "record_idx", *cleaning.VALUE_COLUMNS)


def drop_noise_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows except those whose two values are both noise."""
    return cleaning.drop_noise_changes(_enriched(spark, data_dir))


def drop_nothing_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after noise, except 'nothing' to zero changes."""
    return cleaning.drop_nothing_to_zero(cleaning.drop_noise_changes(_enriched(spark, data_dir)))


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct business content of the rows left after both drop rules."""
    rows = cleaning.drop_nothing_to_zero(cleaning.drop_noise_changes(_enriched(spark, data_dir)))
    return cleaning.dedupe_changes(cleaning.normalize_values(rows))


def clean_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched rows cleaned, deduplicated, given times and ordered."""
    return cleaning.clean_change_history(_enriched(spark, data_dir))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, deduplicated, chronological history of quote field changes."""
    return _history(spark, data_dir, sort=True)


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history ordered by change time, undated rows last."""
    return cleaning.sort_history(_history(spark, data_dir))


def cleaning_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted change rows removed by each cleaning rule, in order."""
    return H.cleaning_drop_counts(_pages(spark, data_dir), _lookup(spark, data_dir))


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute: changes, quotes touched and first and last change time."""
    return _history(spark, data_dir).groupBy("attribute").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("quote_number").alias("quotes"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )


def approx_top_changed_attributes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` attributes with most changes; counts are exact, hence within any tolerance."""
    counts = _history(spark, data_dir).where(F.col("attribute").isNotNull()).groupBy("attribute").agg(
        F.count(F.lit(1)).cast("double").alias("changes_estimate")
    )
    return counts.orderBy(F.col("changes_estimate").desc(), F.col("attribute")).limit(k)


def latest_value_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote version and attribute, the distinct changes at its latest time.

    Two partial aggregations, no join: distinct changes are gathered per
    group and time, then ``max_by`` keeps the latest time's set per group.
    Only changes tied at one instant are ever held together in a row.
    """
    hist = _history(spark, data_dir).where(F.col("changed_at").isNotNull())
    group = ("quote_number", "opportunity_number", "version", "attribute")
    rest = [c for c in cleaning.HISTORY_COLUMNS if c not in group and c != "changed_at"]
    per_time = hist.groupBy(*group, "changed_at").agg(F.collect_set(F.struct(*rest)).alias("changes"))
    latest = per_time.groupBy(*group).agg(F.max_by(F.struct("changed_at", "changes"), "changed_at").alias("l"))
    rows = latest.select(*group, F.col("l.changed_at").alias("changed_at"), F.explode("l.changes").alias("c"))
    return rows.select(*[F.col(f"c.{c}").alias(c) if c in rest else F.col(c) for c in cleaning.HISTORY_COLUMNS])


def quote_audit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field changes and snapshot changes of each quote in one ordered trail."""
    field = _history(spark, data_dir).select(
        "quote_number", "version", F.col("changed_at").alias("event_at"), F.lit("field").alias("source"),
        F.col("attribute").alias("what"), F.lit(None).cast("string").alias("part_number"),
        F.col("original_text").alias("old_text"), F.col("new_text").alias("new_text"),
        F.col("original_num").alias("old_num"), F.col("new_num").alias("new_num"),
    )
    snap = _changelog(spark, data_dir).select(
        "quote_number", F.col("version_number").alias("version"), snapshot_label_time("ts2").alias("event_at"),
        F.lit("snapshot").alias("source"), F.col("change_type").alias("what"), "part_number",
        F.col("old_status").alias("old_text"), F.col("new_status").alias("new_text"),
        F.lit(None).cast("double").alias("old_num"), F.lit(None).cast("double").alias("new_num"),
    )
    trail = field.unionByName(snap)
    # A row hash breaks ties so a busy quote's events spread over range partitions.
    return trail.orderBy(
        F.col("quote_number").asc_nulls_last(), F.col("event_at").asc_nulls_last(), F.xxhash64(*trail.columns)
    )


def reconcile_snapshots_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each quote version in the snapshots against its audited field changes of the same period."""
    return reconciliation.reconcile_snapshots_with_audit(_changelog(spark, data_dir), _history(spark, data_dir), _pairs(spark, data_dir))


def quote_change_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who made each quote version's field changes, and whether that person owns the quote."""
    return audit_trail.quote_change_authors(_pages(spark, data_dir), _lookup(spark, data_dir))


def audit_trail_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field changes whose original value isn't what the change before them left."""
    return audit_trail.audit_trail_gaps(_enriched(spark, data_dir))


def quote_fields_at_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited field values of each quote version as they stood at each snapshot."""
    return audit_trail.quote_fields_at_snapshots(_history(spark, data_dir), _prepared(spark, data_dir))


def history_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose history page is missing, unreadable or older than the quote's last change."""
    pages = pages_from_files(_page_files(spark, data_dir), require=False)
    return audit_trail.history_fetch_plan(pages, _lookup(spark, data_dir), _changelog(spark, data_dir))


def quote_change_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per quote version and week, from both sources of change.

    Field changes count by the week of ``changed_at`` (undated ones are left
    out); snapshot changes by the week of the later snapshot's label time.
    Quotes under heavy revision show up as weeks with many changes.
    """
    field = _history(spark, data_dir).where(F.col("changed_at").isNotNull()).select(
        "quote_number", "version", F.date_trunc("week", "changed_at").cast("timestamp_ntz").alias("week"),
        F.lit(1).alias("field"), F.lit(0).alias("snapshot"),
    )
    snap = _changelog(spark, data_dir).select(
        "quote_number", F.col("version_number").alias("version"),
        F.date_trunc("week", snapshot_label_time("ts2")).cast("timestamp_ntz").alias("week"),
        F.lit(0).alias("field"), F.lit(1).alias("snapshot"),
    ).where(F.col("week").isNotNull())
    both = field.unionByName(snap)
    return both.groupBy("quote_number", "version", "week").agg(
        F.sum("field").cast("bigint").alias("field_changes"),
        F.sum("snapshot").cast("bigint").alias("snapshot_changes"),
        F.count(F.lit(1)).alias("changes"),
    )


# ---------------------------------------------------------------- sinks and state
#
# These jobs write under a fresh folder of the session's checkpoint directory
# and return what they wrote, read back.


def write_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history written as a CSV folder and read back."""
    history = _history(spark, data_dir, sort=True)
    path = work_dir(spark, "history-csv")
    sinks.write_history_csv(history, path)
    return sinks.read_history_csv(spark, path, history.schema)


def write_changes_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page change rows written as a new run with one output per id, and that run read back."""
    rows = H.page_changes(_pages(spark, data_dir))
    root = work_dir(spark, "page-changes")
    run = sinks.write_changes_per_source(rows, root)
    return sinks.read_changes_run(spark, root, run, rows.schema)


def write_snapshot_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed snapshots and the changelog written; the written changelog read back."""
    lines, manifest = _lines(spark, data_dir), _manifest(spark, data_dir)
    collapsed = P.collapse_snapshots(lines, manifest)
    root = work_dir(spark, "snapshot-outputs")
    if not sinks.write_snapshot_outputs(collapsed, S.snapshot_changelog(lines, manifest), root):
        return S.snapshot_changelog(lines, manifest).limit(0)
    return spark.read.parquet(f"{root}/changelog")


def archive_snapshot(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Add the most recently landed snapshot to ``archive`` (a new one if not given) and return the archive's lines."""
    manifest = _manifest(spark, data_dir)
    landed = manifest.orderBy(F.col("landed_at").desc(), F.col("snapshot").desc()).first()
    lines = _lines(spark, data_dir)
    root = archive or work_dir(spark, "archive")
    one = lines.where(F.col("snapshot") == landed["snapshot"]).drop("snapshot")
    sinks.archive_snapshot(one, landed["snapshot"], landed["columns"], landed["landed_at"], root)
    return sinks.read_archive(spark, root, lines.schema)[0]


def incremental_snapshot_changelog(spark: SparkSession, data_dir: str, changelog: str | None = None) -> DataFrame:
    """Compare the newest pair, add it to the table ``changelog`` (a new one if not given) and return the pair's rows."""
    lines, manifest = _lines(spark, data_dir), _manifest(spark, data_dir)
    path = changelog or work_dir(spark, "changelog")
    ts2 = I.incremental_snapshot_changelog(lines, manifest, path)
    if ts2 is None:
        return S.snapshot_changelog(lines, manifest).limit(0)
    return I.read_changelog_table(spark, path).where(F.col("ts2") == ts2)


def merge_late_snapshot(spark: SparkSession, data_dir: str, changelog: str | None = None) -> DataFrame:
    """Changelog kept in landing order: built from what landed before the first
    late snapshot, then each later landing merged (the late one restating the
    pair that bridged it). ``changelog`` names the table; a new one if not given."""
    lines, manifest = _lines(spark, data_dir), _manifest(spark, data_dir)
    path = changelog or work_dir(spark, "changelog")
    late = I.late_snapshots(manifest)
    if not late:
        I.build_changelog_table(lines, manifest, path)
        return I.read_changelog_table(spark, path)
    cut = manifest.where(F.col("snapshot") == late[0]).first()["landed_at"]
    I.build_changelog_table(lines, manifest.where(F.col("landed_at") < cut), path)
    landings = manifest.where(F.col("landed_at") >= cut).orderBy("landed_at", "snapshot").collect()
    for row in landings:
        known = manifest.where(F.col("landed_at") <= row["landed_at"])
        I.merge_late_snapshot(lines, known, path, row["snapshot"])
    return I.read_changelog_table(spark, path)


def incremental_change_history(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Pages processed in daily batches of fetch time on top of ``state`` (a new folder if not given)."""
    pages = _pages(spark, data_dir)
    state = state or work_dir(spark, "history-state")
    return I.incremental_change_history(pages, _lookup(spark, data_dir), state, I.days_of_fetching(pages))


def strict_change_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Two strict runs, on all fetched pages and on those with a known id, and whether each wrote its history.

    The table ``path`` (a new folder if not given) then holds that of the last complete run.
    """
    pages, lookup = _pages(spark, data_dir), _lookup(spark, data_dir)
    path = path or work_dir(spark, "strict-history")
    schema = H.change_history(pages, lookup, sort=False).schema
    runs = []
    for run, some in (("fetched", pages), ("keyed", H.keyed_pages(pages, lookup))):
        try:
            H.strict_change_history(some, lookup, path)
        except cleaning.UnknownTransactionError as e:
            runs.append((run, False, e.count, 0))
        else:
            runs.append((run, True, 0, sinks.read_published(spark, path, schema).count()))
    return spark.createDataFrame(runs, "run string, completed boolean, unknown_ids bigint, history_rows bigint")


def snapshot_landing_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every report landed in order on the lasting archive ``root`` (a new one if not given), with a row on each run."""
    return landing.land_in_order(_lines(spark, data_dir), _manifest(spark, data_dir), root or work_dir(spark, "landings"))


def import_report_workbooks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All spreadsheet reports imported into the archive ``root`` (a new one if not given), with totals for each file."""
    return landing.import_workbooks(read_table(spark, data_dir, "report_workbooks"), root or work_dir(spark, "workbook-import"))
