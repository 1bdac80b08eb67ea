"""Mix documents from several sources in fixed shares, evenly at every point of the mix.

The words of a source, its documents shuffled, are cut into blocks of equal
size. The mix takes one block a turn. Each turn has a point between 0 and 1,
a multiple of the golden ratio without its whole part, and belongs to the source
whose part of the cumulative shares holds the point. Such points fill every
part of the range at the same pace, so any stretch of the mix comes near the
shares. A source's turns are ranked, and each rank is joined to a block; after
the last block the source starts again with the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.llm.tables import written

#: Neighbouring Fibonacci numbers, whose ratio is the golden one but for 1 in 2 billion. Points repeat after
#: ``PERIOD`` turns, and turn and point are the same multiples of each other.
PERIOD, STEP = 46_368, 28_657
#: Words in a block, the amount taken at a turn.
BLOCK_WORDS = 8_192
#: Documents of a source that are put in order together, about.
ORDERED = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def measured_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size``, the number of words in the whole text (null: 0)."""
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"))


def source_targets(measured: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Each source's ``source_size`` and ``target``, the words that the mix is to take from it.

    Sources get the ``weights`` in turn, by name, a missing name last. Targets
    share the size of all sources by weight but stop at ``most`` times the
    source's own size; others share the rest by weight, up to the same limit.
    ``number`` counts the sources from 1. One row for each source is put in
    order in one task.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1)
    sources = sources.withColumns({"weight": weight.cast("double"), "limit": (most * F.col("source_size")).cast("double")})
    # The sources that reach their limit are the first in this order. Up to there, what is left for a unit of weight rises, then it falls.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    shared = sources.withColumn("unit", left / F.sum("weight").over(later))
    target = F.least("limit", F.col("weight") * F.max("unit").over(everything))
    return shared.select("number", "source", "source_size", target.alias("target"))


def _div(left: Column | str, right: Column | int) -> Column:
    left = F.col(left) if isinstance(left, str) else left
    return F.floor(left / right)  # exact, as sizes stay far below 2^53


def scheduled_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as a schedule: at each ``turn``, ``words`` words from the start of a source's ``block``.

    A source drops out once its target is reached, so its last block can be cut
    short; the others follow each other more closely from then on. Every
    source with a target has a turn in each period, however small its share.
    """
    wanted = targets.where("target >= 0.5").withColumn("words_wanted", F.round("target").cast("long"))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    spare = F.greatest(F.lit(PERIOD) - F.count("*").over(everything), F.lit(0))
    end = F.row_number().over(Window.orderBy("number")) + F.round(spare * F.sum("target").over(before) / F.sum("target").over(everything)).cast("long")
    shares = wanted.withColumn("end", end).withColumn("start", F.lag("end", 1, 0).over(Window.orderBy("number")))
    shares = shares.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    points = shares.withColumn("point", F.explode(F.sequence("start", F.col("end") - 1)))
    points = points.withColumn("turn", _div("point", PERIOD) * PERIOD + F.col("point") % PERIOD * STEP % PERIOD)
    points = points.withColumn("place", F.row_number().over(Window.partitionBy("number").orderBy("turn")) - 1)
    whole, part = _div("words_wanted", F.col("source_size")), F.col("words_wanted") % F.col("source_size")
    draws = whole * F.col("blocks") + F.ceil(part / block_words)
    units, last = F.col("end") - F.col("start"), F.max("end").over(everything)
    # Every point of the period makes its own later turns, so that no task makes those of a whole source.
    points = points.withColumns({"units": units, "draws": draws, "period": F.greatest(last, F.lit(PERIOD))}).where("place < draws").repartition("turn")
    turns = points.withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), _div(F.col("draws") - F.col("place") - 1, F.col("units")))))
    rank = F.col("round") * F.col("units") + F.col("place")
    turns = turns.withColumn("turn", F.col("round") * F.col("period") + F.col("turn")).withColumns({"block": rank % F.col("blocks"), "pass": _div(rank, F.col("blocks"))})
    first = F.col("block") * block_words
    size = F.least(F.lit(block_words), F.col("source_size") - first, F.col("words_wanted") - F.col("pass") * F.col("source_size") - first)
    return turns.select("turn", "number", "block", size.cast("long").alias("words"))


def placed_documents(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with their source's number and sizes, and the words before them (``start``) in its shuffled order.

    The order follows a hash, so it is the same in every run. Documents are put
    in order in many small bins, whose sizes are then added up. ``measured`` is
    read more than once and should be a written table.
    """
    bins = measured.count() // ORDERED + 1
    mixed = F.xxhash64("id", "size")
    named = measured.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    named = named.select("id", "size", "number", "source_size", "target", mixed.alias("mixed"), F.pmod(mixed, F.lit(bins)).alias("bin"))
    until = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.sum("size").over(until("number", "bin").orderBy("mixed", "id", "size")) - F.col("size")
    starts = named.groupBy("number", "bin").agg(F.sum("size").alias("in_bin"))
    starts = starts.select("number", "bin", (F.sum("in_bin").over(until("number").orderBy("bin")) - F.col("in_bin")).alias("bin_start"))
    placed = named.withColumn("within", within).join(starts, ["number", "bin"])
    return placed.select("id", "size", "number", "source_size", "target", (F.col("bin_start") + F.col("within")).alias("start"))


def mixed_passages(placed: DataFrame, schedule: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: the ``taken`` words from word ``first_word`` (from 0) of each document at each ``turn``.

    Documents without words, and parts that the mix takes nothing of, have one
    row each without a turn. All columns of ``placed`` are kept.
    """
    last = _div(F.col("start") + F.col("size") - 1, block_words)
    block = F.when(F.col("size") > 0, F.sequence(_div("start", block_words), last))
    parts = placed.select("*", F.explode_outer(block).alias("block"))
    parts = parts.join(schedule, ["number", "block"], "left")
    edge = F.col("block") * block_words
    first = F.greatest(edge, F.col("start"))
    taken = F.least(edge + F.coalesce("words", F.lit(0)), F.col("start") + F.col("size")) - first
    return parts.select(*placed.columns, "turn", (first - F.col("start")).alias("first_word"), F.coalesce(F.greatest(taken, F.lit(0)), F.lit(0)).alias("taken"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    most: int = 3,
    block_words: int = BLOCK_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted (``taken``).

    One row per document with its ``size`` in words, its source's size and
    ``target`` (see :func:`source_targets`). A source gives as many words as
    its target says, rounded. It starts again after its last document, so none is
    taken over ``most`` times in full. :func:`mixed_passages` has the order of
    the mix.

    Documents without a source are a source of their own. Null texts and those
    without words have size 0, and nothing is taken of them. Rows that repeat
    an id are documents of their own, and an empty table gives no rows. Other
    columns play no part.
    """
    measured = written(measured_documents(docs, id_column, text_column, source_column), "document-sizes")
    targets = written(source_targets(measured, weights, most), "source-targets")
    placed = placed_documents(measured, targets)
    # Documents with words differ in where they start.
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    passages = mixed_passages(placed.where("size > 0"), scheduled_blocks(targets, block_words), block_words)
    taken = passages.groupBy(*placed.columns).agg(F.sum("taken").cast("long").alias("taken"))
    return taken.union(empty).select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")
