"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps with the columns of ``documents``; the last returns what it makes of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from changeaudit.llm import jobs
from changeaudit.llm.exact_copies import exact_copies
from changeaudit.llm.leaked_items import item_overlap
from changeaudit.llm.near_copies import near_copies
from changeaudit.llm.pieces import encode_documents
from changeaudit.llm.tables import written
from changeaudit.llm.word_language import UNDETERMINED, learn_languages, predict_languages
from changeaudit.session import read_table


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column, named second, that tells each row from all others.

    It holds the id and the row's place in its file, so the smallest id comes
    first, a missing one last. Documents not read from files are written first.
    """
    name = "place"
    while name in docs.columns:
        name += "_"
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(name, place), name
    except AnalysisException:
        return written(docs, "documents").withColumn(name, place), name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters, and fill in languages that are missing, if any are known to learn from."""
    rest = F.struct(*[c for c in docs.columns if c != "text"])  # goes along, so that texts needn't be joined again
    whole = docs.select(rest.alias("document"), "text")
    found = predict_languages(whole, learn_languages(docs), "document", keep_text=True).where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    column = {"text": F.col("text"), "lang": F.coalesce(F.col("document")["lang"], "lang_pred")}
    return found.select(*[column.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows, place = numbered(docs)
    return rows.join(exact_copies(rows, place).where("kept").select(place), place, "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share four fifths of their five-word runs."""
    rows, place = numbered(docs)
    first = near_copies(rows, place, words=5, percent=80).where(F.col(place) == F.col("component_id"))
    return rows.join(first.select(place), place, "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    rows, place = numbered(docs)
    clean = item_overlap(rows, read_table(spark, data_dir, "benchmark"), place).where(~F.col("contaminated"))
    return rows.join(clean.select(place), place, "left_semi").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the text that they decode to."""
    return encode_documents(docs, jobs.piece_vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over ``documents``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    return reduce(lambda kept, stage: written(stage[1](spark, kept, data_dir), "corpus"), STAGES, docs)
