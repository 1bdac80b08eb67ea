"""Find passages of benchmark items in documents.

A window of an item's words occurs in a document when all its shingles, short
runs of words, stand there in their order. So only the rarest shingle of each
window is looked up, and the places found are checked against the rest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeaudit.llm.tables import written

#: Everything that separates words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a window, and of a shingle, at most.
WINDOW, SHINGLE = 10, 3


def words_of(text: Column) -> Column:
    """Words of a text, with A to Z in lower case and no other letter changed; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_windows(items: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Each window with its size, its items and its shingles in order; shorter items are one window."""
    length = F.least(F.size("words"), F.lit(window))
    k = F.least("size", F.lit(SHINGLE))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select(F.col(id_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", length.alias("size"), F.explode(F.transform(starts, lambda s: F.slice("words", s, length))).alias("run"))
        .groupBy("run", "size")
        .agg(F.collect_set("item").alias("items"))
        .select(
            F.concat_ws(" ", "run").alias("window"),
            "size",
            "items",
            k.alias("k"),
            F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda s: F.concat_ws(" ", F.slice("run", s, k))).alias("shingles"),
        )
    )


def shingle_places(docs: DataFrame, shingles: DataFrame, sizes: list[int], id_column: str, text_column: str) -> DataFrame:
    """Where the given shingles stand in the documents, from one pass over the texts.

    Every row of ``docs`` gets a number (``row``). Besides the places found,
    its last word, or a null place if it has no words, gives a row without a
    shingle that carries its word count.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words")
    )
    places = words.select("row", "id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    last = F.coalesce(F.col("at") + 1 == F.col("n_words"), F.lit(True))
    found = [F.when(last, F.lit(""))]
    keys = {k: F.concat_ws(" ", "word", *(F.get("words", F.col("at") + n) for n in range(1, k))) for k in sizes}
    places = places.select("row", "id", "n_words", "at", *(key.alias(f"key{k}") for k, key in keys.items()))
    for k in sizes:
        known = shingles.where(F.col("k") == k).select(F.col("shingle").alias(f"found{k}"))
        places = places.join(known, F.col(f"key{k}") == F.col(f"found{k}"), "left")
        found.append(F.col(f"found{k}"))
    places = places.where(F.coalesce(*found).isNotNull())
    return places.select("row", "id", "n_words", "at", F.explode(F.array_compact(F.array(*found))).alias("shingle"))


def item_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """How much of each document stands in benchmark items.

    A run of ``window`` words of an item, or a whole shorter item, that occurs
    in a document hits the words that it covers there. One row per document:
    word count ``n_words``, hit words ``n_hit``, number of items found
    ``n_items``, a digest of their sorted ids and ``contaminated``.

    Shingles are ordered by how often they occur in all documents. A window
    needs each of its shingles, so its rarest one is looked up; places where
    the window would begin before the text or end after it are left out, and
    the others are kept if every further shingle stands where it should.

    Null and wordless texts have no words and no hits; wordless items match
    nothing, and without items all documents are clean. Items that share an id
    count as one, and items without an id count towards hits alone. Each row
    of ``docs`` gives one row, repeated ids included; further columns play no
    part.
    """
    windows = written(item_windows(items, item_id, item_text, window), "item-windows")
    shingles = windows.select("k", F.explode("shingles").alias("shingle")).distinct()
    sizes = sorted(r["k"] for r in windows.select("k").distinct().collect())  # one to three numbers
    places = written(shingle_places(docs, shingles, sizes, id_column, text_column), "shingle-places")
    found = places.where(F.col("shingle") != "")

    counts = found.groupBy("shingle").count()
    rarest = (
        windows.select("window", "size", "shingles", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle")
        .groupBy("window")
        .agg(F.min(F.struct("count", "offset", "shingle")).alias("first"), F.any_value("size").alias("size"), F.any_value("shingles").alias("shingles"))
        .select("window", "size", "shingles", "first.offset", "first.shingle")
    )
    start = F.col("at") - F.col("offset")
    candidates = (
        found.join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select("row", "window", "size", start.alias("start"), F.size("shingles").alias("needed"), F.posexplode("shingles").alias("offset", "shingle"))
        .withColumn("at", F.col("start") + F.col("offset"))
    )
    hits = written(
        candidates.join(found.select("row", "at", "shingle"), ["row", "at", "shingle"])
        .groupBy("row", "window", "size", "start", "needed")
        .count()
        .where(F.col("count") == F.col("needed"))
        .select("row", "window", "size", "start"),
        "window-hits",
    )
    covered = (
        hits.select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.select("row", "window")
        .distinct()
        .join(windows.select("window", F.explode("items").alias("item")), "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        places.where(F.col("shingle") == "")
        .select("row", F.col("id").alias(id_column), F.col("n_words").cast("long").alias("n_words"))
        .join(covered, "row", "left")
        .join(named, "row", "left")
        .withColumn("items", F.coalesce("items", none))
        .select(
            id_column,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
