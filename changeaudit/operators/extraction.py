"""Page extraction: pages to tables, action dates and change rows.

The page markup is walked once per page in ``mapInArrow``
(:mod:`changeaudit.functions.html_tables`); everything after that is Spark:
tables are classified with array expressions, the current action date is
carried with a window per page file, and change rows are numbered from the
same window.

Two page dialects exist. Dialect A (the default) unescapes ``\\&lt;`` and
``\\&gt;``, keeps the previous date when a metadata table has none, and reads
four date formats. Dialect B unescapes ``\\<`` and ``\\>``, resets the date to
null when a date label is followed by nothing, and reads three formats.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions import html_tables
from changeaudit.functions.text import clean_cell_text, clean_cell_texts, truncate_value
from changeaudit.functions.timestamps import parse_fallback_timestamp, parse_page_timestamp
from changeaudit.session import spread_for_parsing

# Workers receive the page walker by value, so they need not have this
# package installed.
cloudpickle.register_pickle_by_value(html_tables)

META_LABELS = ("User:", "Action Date:")
USER_LABEL, DATE_LABEL = META_LABELS
CHANGE_HEADERS = ("Attribute", "Original Value", "New Value")

CHANGE_COLUMNS = ("attribute", "original_value", "new_value")


def page_tables(pages: DataFrame) -> DataFrame:
    """Every ``<table>`` of every page with its cells and first nested table.

    ``pages`` needs ``path``, ``source_id`` and ``html``. Only those columns
    cross into Python, in Arrow batches of
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` pages; lower that
    setting when pages are very large.
    """
    return spread_for_parsing(pages.select("path", "source_id", "html")).mapInArrow(
        html_tables.page_table_batches, html_tables.TABLE_SCHEMA_DDL
    )


def classify_tables(tables: DataFrame, dialect: str = "A") -> DataFrame:
    """Add per-table metadata and change-row columns.

    * ``is_meta``: the cleaned td/th texts, joined by spaces, contain both
      labels. Such a table emits no change rows.
    * ``date_set`` / ``date_value``: whether the table sets the current
      action date, and to what (dialect A sets it only to a found date;
      dialect B sets it whenever the label is present).
    * ``author``: the text of the td after the first one that is the user label.
    * ``changes``: the table's change rows (attribute, original, new) when
      its first nested table has the three change headers, blank rows
      dropped.
    """
    texts = F.transform("cells", lambda c: c["text"])
    joined = F.array_join(clean_cell_texts(texts, dialect), " ", "")
    full_check = F.lit(True)
    for label in META_LABELS:
        full_check = full_check & joined.contains(label)
    # 'User:' has no white space, cleaning cannot create it and the joining
    # space cannot complete it, so a raw cell must already contain it; only
    # such tables pay for cleaning every descendant cell.
    maybe_meta = F.exists("cells", lambda c: c["text"].contains(META_LABELS[0]))
    # Columns of their own keep what several results need from being computed for each of them.
    tables = tables.where("has_tr").withColumn("is_meta", F.when(maybe_meta, full_check).otherwise(F.lit(False)))
    is_meta = F.col("is_meta")
    cleaned_tds = clean_cell_texts(F.transform(F.filter("cells", lambda c: c["tag"] == "td"), lambda c: c["text"]), dialect)
    tables = tables.withColumn("tds", F.when(is_meta, cleaned_tds))
    tds = F.col("tds")
    pos = F.array_position(tds, DATE_LABEL)
    after = F.slice(tds, (pos + 1).cast("int"), F.greatest(F.size(tds) - pos, F.lit(0)).cast("int"))
    found = F.when(pos > 0, F.get(F.array_compact(after), 0))
    user = F.array_position(tds, USER_LABEL)
    author = F.when(user > 0, F.get(tds, user.cast("int")))
    date_set = is_meta & ((pos > 0) if dialect == "B" else found.isNotNull())

    headers = clean_cell_texts(F.col("nested_headers"), dialect)
    has_headers = F.lit(True)
    for h in CHANGE_HEADERS:
        has_headers = has_headers & F.coalesce(F.array_contains(headers, h), F.lit(False))
    body = F.slice("nested_rows", 2, F.greatest(F.size("nested_rows") - 1, F.lit(0)))
    candidates = F.transform(
        F.transform(F.filter(body, lambda r: F.size(r) > 0), lambda r: clean_cell_texts(F.slice(r, 1, len(CHANGE_COLUMNS)), dialect)),
        lambda r: F.struct(*[F.get(r, i).alias(name) for i, name in enumerate(CHANGE_COLUMNS)]),
    )
    kept = F.filter(candidates, lambda s: ~is_blank_change(s["attribute"], s["original_value"], s["new_value"]))
    changes = F.when(~is_meta & F.col("nested_idx").isNotNull() & has_headers, kept)
    return tables.select(
        "path", "source_id", "table_idx", "is_meta",
        date_set.alias("date_set"),
        F.when(date_set, found).alias("date_value"),
        F.when(date_set, author).alias("author"),
        changes.alias("changes"),
    )


def is_blank_change(attribute: Column, original: Column, new: Column) -> Column:
    """A candidate change row whose three cleaned texts are all null."""
    return attribute.isNull() & original.isNull() & new.isNull()


def drop_blank_changes(rows: DataFrame) -> DataFrame:
    """Remove rows whose attribute, original and new values are all null."""
    return rows.na.drop(how="all", subset=list(CHANGE_COLUMNS))


def extract_action_dates(tables: DataFrame, dialect: str = "A") -> DataFrame:
    """Action date of each metadata table (null when none was found)."""
    t = classify_tables(tables, dialect)
    return t.where("is_meta").select("path", "table_idx", F.col("date_value").alias("action_date"))


def extract_change_rows(tables: DataFrame, dialect: str = "A", authors: bool = False) -> DataFrame:
    """Change rows of every page, with the action date current at each row.

    One window per page file, ordered by table position, carries the last
    date set by an earlier metadata table and the number of rows emitted by
    earlier tables; ``record_idx`` is the 1-based emission order in the file.
    With ``authors`` each row also has the ``author`` named beside its date.
    """
    said = ["action_date", "author"] if authors else ["action_date"]
    t = classify_tables(tables, dialect)
    w = Window.partitionBy("path").orderBy("table_idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Struct wrapping keeps a date explicitly reset to null as a value.
    event = F.when(F.col("date_set"), F.struct(F.col("date_value").alias("action_date"), *said[1:]))
    # The filter on the change rows stays above the window, so the array
    # expressions of the classification are evaluated once per table.
    numbered = t.select(
        "path", "source_id", "changes",
        F.last(event, ignorenulls=True).over(w).alias("event"),
        F.coalesce(F.sum(F.coalesce(F.size("changes"), F.lit(0))).over(before), F.lit(0)).alias("offset"),
    )
    rows = numbered.where(F.size("changes") > 0).select(
        "path", "source_id", "offset", *[F.col("event")[c].alias(c) for c in said], F.posexplode("changes").alias("pos", "change")
    )
    return rows.select(
        "path", "source_id",
        (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("record_idx"),
        *said,
        *[F.col("change")[c].alias(c) for c in CHANGE_COLUMNS],
    )


def explode_page_tables(tables: DataFrame, dialect: str = "A") -> DataFrame:
    """Tables with a row: raw cell texts and the first nested table's headers."""
    return tables.where("has_tr").select(
        "path", "table_idx",
        F.transform("cells", lambda c: c["text"]).alias("cells"),
        clean_cell_texts(F.col("nested_headers"), dialect).alias("nested_headers"),
    )


def page_cells(tables: DataFrame, dialect: str = "A") -> DataFrame:
    """One row per td/th element: raw text and cleaned text.

    Each cell is taken from its innermost table only.
    """
    cells = tables.select("path", F.explode("cells").alias("c")).where(F.col("c.own"))
    return cells.select(
        "path",
        F.col("c.cell_idx").alias("cell_idx"),
        F.col("c.text").alias("raw_text"),
        clean_cell_text(F.col("c.text"), dialect).alias("clean_text"),
    )


def parse_action_timestamps(rows: DataFrame, dialect: str = "A") -> DataFrame:
    """Add ``changed_at`` (page formats) and ``ts_unparsed`` (the text otherwise)."""
    parsed = parse_page_timestamp("action_date", dialect)
    return rows.withColumn("changed_at", parsed).withColumn(
        "ts_unparsed", F.when(F.col("changed_at").isNull(), F.col("action_date"))
    )


def coerce_timestamps(rows: DataFrame) -> DataFrame:
    """Fill ``changed_at`` from ``ts_unparsed`` with the fallback formats."""
    return rows.withColumn("changed_at", F.coalesce("changed_at", parse_fallback_timestamp("ts_unparsed")))


def truncate_values(rows: DataFrame, columns: tuple[str, ...] = ("original_value", "new_value")) -> DataFrame:
    """Cut long original and new values, marking the cut."""
    for c in columns:
        rows = rows.withColumn(c, truncate_value(c))
    return rows
