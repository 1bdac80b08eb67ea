"""A lasting archive of reports: each landing is stored, compared and accounted for.

The archive lives in a folder that the caller names: ``archive/`` holds lines and
manifest by snapshot, ``changelog/`` the changes between them. Every run starts
from what the runs before it stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from changeaudit.operators import snapshots as S
from changeaudit.plans import incremental as I
from changeaudit.plans import snapshots as P
from changeaudit.sinks import files as sinks
from changeaudit.sources import workbooks

RUN_SCHEMA = (
    "run bigint, snapshot string, previous string, new_lines bigint, archived_snapshots bigint, archived_lines bigint, changelog_rows bigint"
)


def land_snapshot(lines: DataFrame, label: str, columns: list[str], landed_at: datetime, root: str) -> dict:
    """Archive one landed report and bring the changelog up to date; returns what the run found and added.

    ``lines`` are the report's, without ``snapshot``. A report that lands late
    restates the pairs around it, and one that lands again replaces its own
    rows, also when it has none any more. A run that stops halfway can be
    repeated.
    """
    spark = lines.sparkSession
    schema = StructType([*lines.schema.fields]).add("snapshot", "string")
    try:
        before = sinks.read_archive(spark, f"{root}/archive", schema)[1].where(F.col("snapshot") != label)
        previous = before.agg(F.max("snapshot")).first()[0]
    except AnalysisException:  # the first run
        previous = None
    sinks.archive_snapshot(lines, label, columns, landed_at, f"{root}/archive")
    archived, manifest = sinks.read_archive(spark, f"{root}/archive", schema)
    I.merge_late_snapshot(archived, manifest, f"{root}/changelog", label)
    counts = archived.agg(F.count("*"), F.count_if(F.col("snapshot") == label)).first()
    return {
        "snapshot": label,
        "previous": previous,
        "new_lines": counts[1],
        "archived_snapshots": manifest.count(),
        "archived_lines": counts[0],
        "changelog_rows": I.read_changelog_table(spark, f"{root}/changelog").count(),
    }


def land_in_order(lines: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """One run for each row of ``manifest``, in landing order (ties by name), and a row on each."""
    spark = lines.sparkSession
    runs = []
    for n, row in enumerate(manifest.orderBy("landed_at", "snapshot").collect(), start=1):
        one = lines.where(F.col("snapshot") == row["snapshot"]).drop("snapshot")
        runs.append({"run": n, **land_snapshot(one, row["snapshot"], row["columns"], row["landed_at"], root)})
    return spark.createDataFrame(runs, RUN_SCHEMA)


def import_workbooks(files: DataFrame, root: str) -> DataFrame:
    """Put spreadsheet reports into a new archive and account for every file.

    ``files`` has ``path``, ``modified_at`` and ``content``. All lines go to
    ``<root>/archive`` under their file's name, each file gets a manifest row,
    and the changes between valid files go to ``<root>/changelog``. Each file is
    parsed once; everything else reads what was stored.

    One row per file: its headers (``columns``), required headers that it
    lacks (``missing``), control totals, the valid file before it and the number
    of changes since. Files that lack a header have no ``previous`` and aren't
    compared.
    """
    spark = files.sparkSession
    records = workbooks.workbook_records(files)
    staged = f"{root}/records"
    records.write.parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)
    landed = files.select(F.regexp_extract("path", r"([^/]*)\z", 1).alias("snapshot"), F.col("modified_at").cast("timestamp_ntz").alias("landed_at"))
    headers = workbooks.report_manifest(records)
    sinks.archive_snapshots(workbooks.typed_rows(records), headers.join(landed, "snapshot"), f"{root}/archive")
    schema = StructType([*StructType.fromDDL("snapshot string, row_idx bigint").fields, *workbooks.REPORT_SCHEMA.fields])
    lines, manifest = sinks.read_archive(spark, f"{root}/archive", schema)
    I.build_changelog_table(lines, manifest, f"{root}/changelog")
    changes = P.changelog_summary_per_pair(I.read_changelog_table(spark, f"{root}/changelog"), S.adjacent_snapshot_pairs(manifest))

    keys = lines.groupBy("snapshot", *S.KEY_COLUMNS).agg(F.count("*").alias("lines"), F.sum(F.when(~F.isnan("quantity"), F.col("quantity"))).alias("quantity"))
    totals = keys.groupBy("snapshot").agg(F.sum("lines").alias("lines"), F.count("*").alias("quote_versions"), F.sum("quantity").alias("quantity"))
    required = F.array(*[F.lit(workbooks.header_of(c)) for c in S.REQUIRED_COLUMNS])
    out = headers.select("snapshot", F.col("headers").alias("columns")).join(totals, "snapshot", "left")
    out = out.join(changes.withColumnRenamed("ts2", "snapshot"), "snapshot", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "status_changed")]
    return out.select(
        "snapshot",
        "columns",
        F.filter(required, lambda h: ~F.array_contains("columns", h)).alias("missing"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("quote_versions", F.lit(0)).alias("quote_versions"),
        F.coalesce("quantity", F.lit(0.0)).alias("quantity"),
        F.col("ts1").alias("previous"),
        *counts,
    )
