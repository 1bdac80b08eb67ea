"""Sinks: the clean history as CSV, per-page change outputs, snapshot outputs
and the partitioned snapshot archive.

Paths are arguments; nothing here deletes files of earlier runs. Reruns are
made safe by versions (a key's current rows are those written last) or by a
new run partition per run.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from changeaudit.functions import source_files

# Lets the writer run on workers without this package installed.
cloudpickle.register_pickle_by_value(source_files)

ARCHIVE_MANIFEST_SCHEMA = "columns array<string>, landed_at timestamp_ntz, snapshot string"
# A replacement names the rows that are current for a key from then on.
REPLACEMENT_SCHEMA = "key string, version string, step bigint"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

HISTORY_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Nulls are empty fields and empty text is "", with spaces kept on both ends.
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write the clean history as a CSV folder with a header row.

    The rows keep the order of ``history`` (sort it first): a sorted plan is
    written range-partitioned, so part files follow each other in order.
    """
    history.write.mode("overwrite").options(**HISTORY_CSV_OPTIONS).csv(path)


def read_history_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a history CSV folder back with the given schema."""
    # Empty fields are read as a text that no value has, and that text as null; so quoted empty text stays apart.
    options = HISTORY_CSV_OPTIONS | {"nullValue": "\ue000null", "emptyValue": ""}
    return spark.read.schema(schema).options(**options).csv(path)


def new_run_id() -> str:
    """A run label that sorts by time and never repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it; None if it is in a store that only Spark's file system clients reach."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = there.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(there).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_changes_per_source(changes: DataFrame, root: str, run_id: str | None = None) -> str:
    """Append each page id's change rows under ``run_id=<run>/source_id=<id>``.

    Every call writes a new run partition and leaves earlier runs untouched.
    Rows are clustered by id first so each id's output is one file per run.
    Spark's client for local and mounted folders may start a process for every
    file and folder that it makes, which takes far longer than writing a page's
    few rows. So there the tasks write the files themselves, and the run gets
    its name once it is complete. Returns the run label.
    """
    run_id = run_id or new_run_id()
    spark = changes.sparkSession
    mounted = _mounted_folder(spark, root)
    run = f"{mounted}/run_id={run_id}"
    if mounted is None or os.path.exists(run):
        changes.withColumn("run_id", F.lit(run_id)).repartition("source_id").write.mode("append").partitionBy("run_id", "source_id").parquet(root)
        return run_id
    unfinished = f"{mounted}/_{run_id}-{uuid.uuid4().hex[:8]}"
    os.makedirs(unfinished)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # the work goes by the number of ids, not by bytes
    changes = changes.withColumn("source_id", F.nullif("source_id", F.lit("")))  # a folder's name can't tell them apart
    clustered = changes.repartition(tasks, "source_id").sortWithinPartitions("source_id")
    clustered.mapInArrow(source_files.source_writer(unfinished), "files bigint").agg(F.sum("files")).collect()
    os.rename(unfinished, run)
    return run_id


def read_changes_run(spark: SparkSession, root: str, run_id: str, schema: StructType) -> DataFrame:
    """The rows one run wrote; ``schema`` is that of the written rows.

    Only the run's own folder is listed. Passing the schema keeps partition
    values such as numeric-looking ids as text instead of letting discovery
    infer a type from folder names. Spark would list the ids' folders in up to
    10,000 tasks, which take longer to start than to run, so fewer do it here.
    """
    full = StructType([f for f in schema.fields if f.name != "source_id"]).add("source_id", "string")
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.schema(full).parquet(f"{root}/run_id={run_id}").select(*schema.fieldNames())
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def write_snapshot_outputs(collapsed: DataFrame, changelog: DataFrame, root: str) -> bool:
    """Write ``collapsed/`` and, when it has rows, ``changelog/`` under ``root``.

    Returns whether a changelog was written. Callers check that a valid
    snapshot exists before building ``collapsed``. The changelog is kept while
    it is looked at and written, so it is computed once.
    """
    collapsed.write.mode("overwrite").parquet(f"{root}/collapsed")
    kept = changelog.persist()
    try:
        if kept.isEmpty():
            return False
        kept.write.mode("overwrite").parquet(f"{root}/changelog")
        return True
    finally:
        kept.unpersist()


def replace_rows(df: DataFrame, path: str, column: str, keys: DataFrame | list[str]) -> None:
    """Make ``df`` the only current rows of the given keys, also where it has none.

    ``column`` holds the key; many keys are best given as a DataFrame of one
    column. Rows go to ``<path>/rows``, in a folder for each version, and only
    then is the version recorded for each key in ``<path>/replacements``. A
    write that stops halfway leaves the earlier rows current. Files are sorted
    by key, so that their number doesn't grow with the keys and a filter on
    keys still skips most of them. Outdated versions stay on disk until
    :func:`rewrite_current_rows` makes a table without them.
    """
    spark = df.sparkSession
    try:
        last = spark.read.schema(REPLACEMENT_SCHEMA).parquet(f"{path}/replacements").agg(F.max("step")).first()[0] or 0
    except AnalysisException:  # nothing was written yet
        last = 0
    version = new_run_id()
    if isinstance(keys, list):
        rows, keys = df.where(F.col(column).isin(keys)), spark.createDataFrame([(k,) for k in keys], "key string")
    else:
        keys = keys.toDF("key")
        rows = df.join(keys.withColumnRenamed("key", column), column, "left_semi")
    rows.withColumn("version", F.lit(version)).sortWithinPartitions("version", column).write.mode("append").partitionBy("version").parquet(f"{path}/rows")
    recorded = keys.select("key", F.lit(version).alias("version"), F.lit(last + 1).cast("bigint").alias("step"))
    recorded.coalesce(1).write.mode("append").parquet(f"{path}/replacements")


def read_current_rows(spark: SparkSession, path: str, column: str, schema: StructType) -> DataFrame:
    """The current rows of every key in a table written by :func:`replace_rows`.

    A filter on ``column`` skips the parts of files that lack the wanted keys.
    """
    recorded = spark.read.schema(REPLACEMENT_SCHEMA).parquet(f"{path}/replacements")
    current = recorded.groupBy(F.col("key").alias(column)).agg(F.max_by("version", "step").alias("version"))
    rows = spark.read.schema(StructType([*schema.fields]).add("version", "string")).parquet(f"{path}/rows")
    return rows.join(current, [column, "version"], "left_semi").select(*schema.fieldNames())


def rewrite_current_rows(spark: SparkSession, path: str, column: str, schema: StructType, to: str) -> None:
    """Write the current rows of a table of :func:`replace_rows` to the new table ``to``, without outdated versions.

    ``path`` stays as it is; delete it once readers use ``to``.
    """
    recorded = spark.read.schema(REPLACEMENT_SCHEMA).parquet(f"{path}/replacements")
    replace_rows(read_current_rows(spark, path, column, schema), to, column, recorded.select("key").distinct())


def archive_snapshots(lines: DataFrame, manifest: DataFrame, root: str) -> None:
    """Store landed snapshots: their ``lines`` and one ``manifest`` row for each, empty ones included.

    ``manifest`` has ``snapshot``, ``columns`` and ``landed_at``. Snapshots that
    aren't in it aren't touched. A rerun replaces the snapshot's lines and
    manifest row, also if it has no lines any more.
    """
    labels = manifest.select("snapshot")
    replace_rows(lines, f"{root}/lines", "snapshot", labels)
    replace_rows(manifest.select("columns", "landed_at", "snapshot").coalesce(1), f"{root}/manifest", "snapshot", labels)


def archive_snapshot(lines: DataFrame, label: str, columns: list[str], landed_at: datetime, root: str) -> None:
    """Store the lines of one landed snapshot under ``label``; see :func:`archive_snapshots`."""
    row = lines.sparkSession.createDataFrame([(list(columns), landed_at, label)], ARCHIVE_MANIFEST_SCHEMA)
    archive_snapshots(lines.withColumn("snapshot", F.lit(label)), row, root)


def read_archive(spark: SparkSession, root: str, lines_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The archived lines, read with a schema that includes ``snapshot``, and the manifest."""
    manifest = StructType.fromDDL(ARCHIVE_MANIFEST_SCHEMA)
    return (
        read_current_rows(spark, f"{root}/lines", "snapshot", lines_schema),
        read_current_rows(spark, f"{root}/manifest", "snapshot", manifest),
    )


def compact_archive(spark: SparkSession, root: str, lines_schema: StructType, to: str) -> None:
    """Copy an archive to the new folder ``to`` without the outdated versions of its snapshots."""
    rewrite_current_rows(spark, f"{root}/lines", "snapshot", lines_schema, f"{to}/lines")
    rewrite_current_rows(spark, f"{root}/manifest", "snapshot", StructType.fromDDL(ARCHIVE_MANIFEST_SCHEMA), f"{to}/manifest")


def publish_rows(df: DataFrame, path: str) -> None:
    """Make ``df`` the content of the table ``path``; readers see the earlier content until all of it is written."""
    replace_rows(df.withColumn("part", F.lit("all")), path, "part", ["all"])


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`publish_rows` wrote last."""
    return read_current_rows(spark, path, "part", StructType([*schema.fields]).add("part", "string")).drop("part")


def write_lookup(lookup: DataFrame, path: str) -> None:
    """Write the quote lookup as a dimension table, one row per ``source_id``.

    Rows are range-partitioned and sorted by id, so each file and row group
    covers a narrow id range and a filter on ids skips the rest.
    """
    (
        lookup.repartitionByRange("source_id")
        .sortWithinPartitions("source_id")
        .write.mode("overwrite")
        .parquet(path)
    )
