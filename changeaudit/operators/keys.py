"""Key report operators: the transaction-to-quote lookup and its rejects.

A key report lists transactions (``transaction_bsid``) with their quote
attributes. Several downloads of the report land over time; only the newest
one is used. Within it, only rows classified exactly ``Sales`` count, ids
are trimmed, and the last row of a repeated id wins as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.functions.text import unicode_trim

SALES = "Sales"
QUOTE_COLUMNS = ("quote_number", "owner", "opportunity_number", "version")
LOOKUP_COLUMNS = ("source_id", *QUOTE_COLUMNS)


def newest_report_path(report_files: DataFrame) -> str | None:
    """Path of the report with the latest modification time; ties go to the greater path.

    The listing has one row per landed report; only its first row after
    ordering reaches the driver.
    """
    row = report_files.orderBy(F.col("modified_at").desc(), F.col("path").desc()).select("path").first()
    return None if row is None else row["path"]


def latest_report(key_report: DataFrame, report_files: DataFrame) -> DataFrame:
    """Rows of the newest landed report only, unchanged.

    The newest path is resolved first so the filter reaches the scan.
    """
    path = newest_report_path(report_files)
    return key_report.where(F.col("report_file") == F.lit(path))


def filter_sales_quotes(key_report: DataFrame) -> DataFrame:
    """Rows classified exactly 'Sales' (case and spaces matter)."""
    return key_report.where(F.col("quote_classification") == F.lit(SALES))


def transaction_id(c: str = "transaction_bsid"):
    """The transaction id as text trimmed of Unicode white space."""
    return unicode_trim(F.col(c).cast("string"))


def project_quote_keys(sales: DataFrame) -> DataFrame:
    """Trimmed ids (``source_id``) with the four quote attributes."""
    return sales.select(
        "report_file", "row_idx",
        transaction_id().alias("source_id"),
        "quote_number", "owner", "opportunity_number",
        F.col("version_number").alias("version"),
    )


def _usable_id(c: str = "source_id"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def latest_quote_per_key(projected: DataFrame) -> DataFrame:
    """Per report and id, the row with the greatest ``row_idx``, taken whole.

    ``max_by`` over a struct keeps the winning row's nulls; the aggregation
    is partial, so a heavily repeated id costs one row per task before the
    shuffle.
    """
    row = F.struct("row_idx", *QUOTE_COLUMNS)
    won = projected.where(_usable_id()).groupBy("report_file", "source_id").agg(
        F.max_by(row, F.col("row_idx")).alias("w")
    )
    return won.select("report_file", "source_id", *[F.col("w")[c].alias(c) for c in ("row_idx", *QUOTE_COLUMNS)])


def build_quote_lookup(key_report: DataFrame, report_files: DataFrame) -> DataFrame:
    """The lookup from the newest report: one row per ``source_id``."""
    newest = latest_report(key_report, report_files)
    per_key = latest_quote_per_key(project_quote_keys(filter_sales_quotes(newest)))
    return per_key.select(*LOOKUP_COLUMNS)


def key_report_quarantine(key_report: DataFrame, report_files: DataFrame) -> DataFrame:
    """Rows of the newest report that the lookup does not use, with the reason.

    ``not_sales``: not classified exactly Sales; ``null_id``: the trimmed id
    is null or empty; ``superseded``: a later Sales row of the same id won.
    """
    newest = latest_report(key_report, report_files).withColumn("source_id", transaction_id())
    sales = F.coalesce(F.col("quote_classification") == F.lit(SALES), F.lit(False))
    winners = newest.where(sales & _usable_id()).groupBy("source_id").agg(F.max("row_idx").alias("winner_row_idx"))
    j = newest.join(winners, "source_id", "left")
    reason = (
        F.when(~sales, F.lit("not_sales"))
        .when(~_usable_id(), F.lit("null_id"))
        .when(F.col("row_idx") < F.col("winner_row_idx"), F.lit("superseded"))
    )
    return j.select("report_file", "row_idx", "transaction_bsid", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_transaction_ids(key_report: DataFrame, report_files: DataFrame) -> DataFrame:
    """Ids occurring more than once in the newest report, any classification.

    ``variants`` counts distinct (classification, quote attributes) with
    nulls equal; ``winner_row_idx`` is the greatest row index.
    """
    newest = latest_report(key_report, report_files).withColumn("source_id", transaction_id()).where(_usable_id())
    variant = F.struct("quote_classification", "quote_number", "owner", "opportunity_number", "version_number")
    return (
        newest.groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(variant).alias("variants"),
            F.max("row_idx").alias("winner_row_idx"),
        )
        .where(F.col("rows") >= 2)
    )


def quote_key_history(key_report: DataFrame, report_files: DataFrame) -> DataFrame:
    """Which quote and owner each transaction id had when, as a table with periods of validity.

    One row per id and longest run of consecutive reports that give it the same
    values (nulls equal). Reports follow each other by modification time, then
    path; one that doesn't list the id as Sales ends its run. ``valid_to`` is the
    time of the first report after the run, null for values still valid: those
    rows are the current lookup.
    """
    order = Window.orderBy("modified_at", "path")  # one row per landed report
    reports = report_files.select(
        F.col("path").alias("report_file"),
        F.col("modified_at").cast("timestamp_ntz").alias("valid_from"),
        F.row_number().over(order).alias("report"),
        F.lead(F.col("modified_at").cast("timestamp_ntz")).over(order).alias("valid_to"),
    )
    values = latest_quote_per_key(project_quote_keys(filter_sales_quotes(key_report))).join(reports, "report_file")
    by_id = Window.partitionBy("source_id").orderBy("report")
    now = F.struct(*QUOTE_COLUMNS)
    follows = (F.lag("report").over(by_id) == F.col("report") - 1) & F.lag(now).over(by_id).eqNullSafe(now)
    runs = values.withColumn("begins", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("begins").over(by_id))
    return runs.groupBy("source_id", *QUOTE_COLUMNS, "run").agg(
        F.min_by("report_file", "report").alias("first_report"),
        F.max_by("report_file", "report").alias("last_report"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "report").alias("valid_to"),
    ).drop("run")
