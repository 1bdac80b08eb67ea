"""Rank documents for short texts by the words they share.

Every batch of documents is indexed by term: one list for each, its documents
in order of the score that the term gives them. The lists of an item are read
from the top, a few places at a time. Each document met is looked up in all the
lists, which also tells where it stands in them. The places seen without a gap
from the top reach further than those read, and a document not met yet stands
below them in every list. So what the lists give at the first places not seen
bounds its score, and reading stops once that is less than the last score kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Items that one pass over the documents answers; their terms are sent to every task.
ITEMS_PER_PASS = 4_096
#: Places read from each list at first; every further step reads twice as many.
FIRST_PLACES = 16
#: Rows that a task reports besides a term's documents: documents with terms, and all their terms.
_DOCUMENTS, _TERMS = -1, -2

# Terms are runs of digits, letters and characters beyond ASCII, whose bytes all have the highest bit.
_FOLDED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case."""
    return text.translate(_FOLDED).split()


class ImpactLists:
    """The documents of each term by falling score, for one batch of documents.

    ``numbers`` gives the terms that count, from 1. ``weights`` has a weight for
    each number, and documents are compared in length with ``total`` terms in
    ``count`` documents. Documents are numbered as they come.
    """

    def __init__(self, texts: Sequence[bytes], numbers: dict[bytes, int], weights: np.ndarray, count: int, total: int) -> None:
        self.width = max(len(texts), 1)
        found, dampers = [np.empty(0, np.int64)], []
        for doc, text in enumerate(texts):
            words = terms(text)
            dampers.append(8 * (10 + 90 * len(words) * count // max(total, 1)))  # Python's integers don't overflow
            found.append(np.fromiter(filter(None, map(numbers.get, words)), np.int64) * self.width + doc)
        self.keys, often = np.unique(np.concatenate(found), return_counts=True)
        term, self.docs = np.divmod(self.keys, self.width)
        self.impacts = weights[term] * (1_000_000_000 * often // (1_000 * often + np.array(dampers, np.int64)[self.docs]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        self.listed = np.lexsort((-self.impacts, term))
        self.places = np.empty_like(self.listed)
        self.places[self.listed] = np.arange(len(self.listed))

    def best(self, item: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``count`` best for an item's terms, ties by number.

        Documents that score below ``least`` can be missing.
        """
        item = item[self.starts[item] < self.starts[item + 1]]
        unread, ends = self.starts[item], self.starts[item + 1]
        unseen = unread.copy()
        met, seen = np.zeros(self.width, bool), np.zeros(len(self.keys) + 1, bool)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        step = FIRST_PLACES
        while len(item):
            read = unread[:, None] + np.arange(step)
            new = np.unique(self.docs[self.listed[read[read < ends[:, None]]]])
            new = new[~met[new]]
            met[new] = True
            wanted = item[:, None] * self.width + new
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[at] == wanted
            seen[self.places[at[there]]] = True
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, np.where(there, self.impacts[at], 0).sum(axis=0)])
            first = np.lexsort((docs, -scores))[:count]
            docs, scores = docs[first], scores[first]
            unread = np.minimum(unread + step, ends)
            unseen = self._first_unseen(np.maximum(unseen, unread), ends, seen)
            open_lists = unseen < ends
            bound = self.impacts[self.listed[unseen[open_lists]]].sum()
            if not open_lists.any() or bound < max(least, scores[-1] if len(scores) == count else 0):
                break
            step *= 2
        return docs[scores > 0], scores[scores > 0]

    @staticmethod
    def _first_unseen(places: np.ndarray, ends: np.ndarray, seen: np.ndarray) -> np.ndarray:
        going = np.flatnonzero(places < ends)
        while len(going):
            ahead = np.minimum(places[going, None] + np.arange(64), ends[going, None])
            stop = ~seen[ahead] | (ahead == ends[going, None])
            run = np.where(stop.any(axis=1), stop.argmax(axis=1), 64)
            places[going] += run
            going = going[run == 64]
        return places


def _frequencies(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each term stands, and the task's documents and terms."""
    holding, documents, total = np.zeros(len(numbers) + 1, np.int64), 0, 0
    for batch in batches:
        for text in batch.column("text").to_pylist():
            words = terms(text)
            documents, total = documents + bool(words), total + len(words)
            holding[list(set(filter(None, map(numbers.get, words))))] += 1
    found = np.flatnonzero(holding)
    counts = pa.array([*holding[found], documents, total], pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array([*found, _DOCUMENTS, _TERMS], pa.int64()), counts], names=["term", "documents"])


def _search(
    batches: Iterator[pa.RecordBatch], items: list[np.ndarray], numbers: dict[bytes, int], weights: np.ndarray, sizes: tuple[int, int], count: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each item."""
    best: list[list[tuple]] = [[] for _ in items]
    kind = None
    for batch in batches:
        kind = batch.schema.field("id").type
        batch = batch.sort_by([("id", "ascending")])  # documents are numbered by id, those without one last
        ids = batch.column("id").to_pylist()
        lists = ImpactLists(batch.column("text").to_pylist(), numbers, weights, *sizes)
        for n, item in enumerate(items):
            least = -best[n][-1][0] if len(best[n]) == count else 0
            new = [(-int(s), ids[d] is None, ids[d]) for d, s in zip(*lists.best(item, count, least))]
            best[n] = sorted(best[n] + new, key=lambda row: row[: 2 + (not row[1])])[:count]
    if kind is not None:
        found = [(n, row[2], -row[0]) for n, rows in enumerate(best) for row in rows]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), kind, pa.int64()))], names=["item", "id", "score"])


def _ranked(docs: DataFrame, texts: list[list[str]], count: int) -> DataFrame:
    """``item`` (the place in ``texts``), ``id`` and ``score``: at least the best documents of every item."""
    asked = [set(chain.from_iterable(terms(t.encode()) for t in some)) for some in texts]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*asked)), start=1)}
    counted = docs.select("text").mapInArrow(lambda rows: _frequencies(rows, numbers), "term long, documents long")
    holding = dict(counted.groupBy("term").agg(F.sum("documents")).collect())  # a row for each term of the items
    documents, total = holding.get(_DOCUMENTS, 0), holding.get(_TERMS, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(1, len(numbers) + 1)]
    weights = np.array([0, *weights], np.int64)
    items = [np.array(sorted(n for n in map(numbers.get, some) if weights[n] > 0), np.int64) for some in asked]
    schema = f"item int, id {docs.schema['id'].dataType.simpleString()}, score long"
    return docs.mapInArrow(lambda rows: _search(rows, items, numbers, weights, (documents, total), count), schema)


def search(
    docs: DataFrame, items: DataFrame, count: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``count`` best documents of each item: its id, ``rank`` from 1, the document's id and ``score``.

    Each distinct term that an item shares with a document adds to the score:
    more if few documents have it, if it stands there often, and if the
    document is short. Scores are whole numbers, the same in every run. Equal
    ones are ranked by document id, a missing id last.

    Items go in passes of ``ITEMS_PER_PASS``, each of which reads the documents
    twice: to count the terms in all of them, and to search. A task keeps
    ``count`` documents for each item and one batch of documents at a time.

    Rows that repeat an item's id, or have none, are one item with the terms of
    all. An item without terms, or whose terms are in no document, gives no
    rows, nor do tables without rows. Null texts have no terms. Documents that
    repeat an id are ranked as documents of their own. Other columns play no
    part.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    asked = items.groupBy(F.col(item_column).alias("item_id")).agg(F.collect_set(item_text).alias("texts")).where(F.size("texts") > 0)
    spark, kind = docs.sparkSession, items.schema[item_column].dataType
    out = None
    for some in batched(asked.toLocalIterator(), ITEMS_PER_PASS):
        names = pa.table({"item": pa.array(range(len(some)), pa.int32()), "item_id": pa.array([r["item_id"] for r in some], to_arrow_type(kind))})
        found = _ranked(rows, [r["texts"] for r in some], count).join(F.broadcast(spark.createDataFrame(names)), "item").drop("item")
        out = found if out is None else out.union(found)
    if out is None:
        out = rows.select("id", F.lit(0).cast("long").alias("score"), F.lit(None).cast(kind).alias("item_id")).limit(0)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    best = out.withColumn("rank", rank).where(F.col("rank") <= count)
    return best.select(F.col("item_id").alias(item_column), "rank", F.col("id").alias(id_column), "score")
