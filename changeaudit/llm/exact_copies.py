"""Find documents with the same text and name the one of each group that stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space whose runs count as one space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the document of its group that stays, the group's size and a digest.

    Documents whose normalised texts are equal form a group, and the smallest
    id in it stays (``kept``). Texts are grouped by a 128-bit digest and, to
    keep colliding digests apart, by their bytes as well; copies are counted
    before they are shuffled, so a text shared by many documents costs a row
    per task. The groups are then joined to the documents by both digests,
    without their texts.

    Null and white-space-only texts group with texts normalised alike. Rows
    that repeat an id are rows of their own: each is returned, and all with
    the smallest id of their group are kept. An empty table gives no rows, and
    other columns of ``docs`` play no part.
    """
    whole = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("whole"))
    keyed = whole.select("id", "whole", F.unhex(F.md5("whole")).alias("digest"))
    groups = (
        keyed.groupBy("digest", "whole")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("whole", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = keyed.select("id", "digest", F.sha2("whole", 256).alias("text_sha256"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )
