"""Report archive ingest: spreadsheet files to typed rows and a column manifest.

A workbook is not splittable, so each file is read whole by one task; ingest
them once into the Parquet archive (see :mod:`changeaudit.plans.landing`) and
run the jobs on that.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from changeaudit.functions import workbook_cells
from changeaudit.session import spread_for_parsing

cloudpickle.register_pickle_by_value(workbook_cells)

# Columns of a parts report as the library names and types them.
REPORT_SCHEMA = (
    StructType()
    .add("quote_number", "string")
    .add("opportunity_number", "string")
    .add("version_number", "long")
    .add("part_number", "string")
    .add("status", "string")
    .add("owner", "string")
    .add("quantity", "double")
    .add("unit_price", "double")
    .add("description", "string")
)


def header_of(column: str) -> str:
    """The header that a report gives a column: 'quote_number' is 'Quote Number'."""
    return column.replace("_", " ").title()


def read_workbook_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """``path`` and ``content`` of the workbooks directly inside ``folder``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def workbook_records(files: DataFrame) -> DataFrame:
    """Raw records of every workbook in ``files`` (``path``, ``content``).

    Columns: ``snapshot`` (file name), ``row_idx`` (0 for the header record,
    then the row's position below the headers), ``cells`` (header -> text) and
    ``columns`` (headers in sheet order, on the header record only; none for
    an empty sheet).
    """
    records = spread_for_parsing(files.select("path", "content")).mapInArrow(
        workbook_cells.workbook_row_batches, workbook_cells.ROW_SCHEMA_DDL
    )
    return records.withColumn("snapshot", F.regexp_extract("path", r"([^/]*)\z", 1)).drop("path")


def report_manifest(records: DataFrame, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """One row per file, empty ones included: ``snapshot``, ``headers`` and ``columns``.

    ``columns`` has the library's name for each header of ``schema``; other
    headers stay as they are, so 'Status ' with a space is another column.
    """
    names = F.create_map(*[F.lit(x) for f in schema.names for x in (header_of(f), f)])
    named = F.transform("columns", lambda h: F.coalesce(F.element_at(names, h), h))
    return records.where(F.col("row_idx") == 0).select("snapshot", F.col("columns").alias("headers"), named.alias("columns"))


def typed_rows(records: DataFrame, schema: StructType = REPORT_SCHEMA) -> DataFrame:
    """Data rows typed by ``schema``, each field read from the column with its header.

    Values that do not cast, and columns the file lacks, are null.
    """
    fields = [_typed(F.element_at("cells", header_of(f.name)), f.dataType).alias(f.name) for f in schema.fields]
    return records.where(F.col("row_idx") > 0).select("snapshot", "row_idx", *fields)


def _typed(text: Column, kind) -> Column:
    """Cast cell text; integer columns also take whole numbers written as decimals
    ('1.0'), since spreadsheets store every number as floating point."""
    if isinstance(kind, IntegralType):
        d = text.try_cast("double")
        return F.coalesce(text.try_cast(kind), F.when(d == F.floor(d), d.try_cast(kind)))
    return text.try_cast(kind)
