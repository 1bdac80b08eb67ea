"""History page sources: landed page files as text pages keyed by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_EXTENSIONS = (".htm", ".html")
PAGE_GLOB = "*.{htm,html}"


class NoPagesError(FileNotFoundError):
    """Raised when a page source holds no .htm or .html file."""


def source_id_of(path: Column | str) -> Column:
    """File name without directory and final extension: the transaction id."""
    path = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(path, r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def has_page_extension(path: Column | str) -> Column:
    """True when the path ends in .htm or .html (case-sensitive)."""
    path = F.col(path) if isinstance(path, str) else path
    out = F.lit(False)
    for ext in PAGE_EXTENSIONS:
        out = out | path.endswith(ext)
    return out


def decode_utf8_dropping_invalid(content: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping every invalid byte sequence.

    Valid input is decoded as is. In other text, replacement characters that
    the page itself holds are written in another way while invalid sequences are
    replaced and removed. That way uses a private character, doubled up so that
    it can be read back whatever the text holds.
    """
    content = F.col(content) if isinstance(content, str) else content
    raw = content.cast("string")
    mark, replacement = "\ue000", "\ufffd"
    marked = F.replace(F.replace(raw, F.lit(mark), F.lit(f"{mark}a")), F.lit(replacement), F.lit(f"{mark}b"))
    valid = F.replace(F.make_valid_utf8(marked), F.lit(replacement), F.lit(""))
    repaired = F.replace(F.replace(valid, F.lit(f"{mark}b"), F.lit(replacement)), F.lit(f"{mark}a"), F.lit(mark))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(repaired)


def pages_from_files(files: DataFrame, require: bool = True) -> DataFrame:
    """Page files (``path``, ``modified_at``, ``content``) to text pages.

    Keeps .htm and .html files; ``source_id`` is the file stem, so both
    extensions of one stem share it. With ``require`` an input without any
    page file raises :class:`NoPagesError`.
    """
    pages = files.where(has_page_extension("path")).select(
        "path",
        source_id_of("path").alias("source_id"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        decode_utf8_dropping_invalid("content").alias("html"),
    )
    if require and pages.select("path").isEmpty():
        raise NoPagesError("no .htm or .html page file found")
    return pages


def read_page_folder(spark: SparkSession, folder: str, require: bool = True) -> DataFrame:
    """Read the page files directly inside ``folder`` (not recursive)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", PAGE_GLOB)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modified_at"), "content")
    )
    return pages_from_files(files, require=require)
