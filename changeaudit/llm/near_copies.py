"""Group documents whose sets of word shingles are nearly the same.

Two sets that share most of their elements share some near the start of any
common order, so only the first elements of each set, its prefix, are indexed.
Elements are ordered by their hash. A rare element is indexed alone. A frequent
one, such as part of a line that many documents have, says little and is
indexed together with the next one that isn't unique. To be sure that similar
sets still meet, the prefix is longer than single elements would need: each
element that one set lacks can spoil two combinations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.llm.batches import kept, map_texts
from changeaudit.llm.linked_groups import smallest_connected
from changeaudit.llm.tables import written

#: Elements that stand in more prefixes than this are frequent.
RARE = 4
#: Members of a group that are compared in one place; larger groups are compared block by block.
BLOCK = 4_096
#: Least and most bits, powers of two, in the outline of a set that the index carries.
NARROW, WIDE = 512, 8_192
#: The outline that sorts out pairs has so many times more bits, a power of two.
FINER = 4
#: Bytes of outlines that are compared at once.
COMPARED_BYTES = 6_400_000
#: Numbers that compared texts are hashed to, to tell every task which texts may be needed; this many at most are broadcast.
SLOTS = 1 << 18
#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED = 340_000
#: Each round compares a linked group with so many times more sets than the round before, starting from one.
MORE = 16
#: Stands for a missing element of a prefix, which is a number of 48 bits.
_NONE = -1

_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    found = _WORDS(text.encode().lower().decode())  # bytes know no letters but A to Z
    if not found:
        return np.empty(0, np.uint64)
    known = kept(_WordHashes)
    hashes = np.array([known[w] for w in found], np.uint64)
    length = min(words, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def outline(hashes: np.ndarray, differing: Fraction, finer: int = 1) -> bytes:
    """Bits to tell at least how many elements two sets differ in: whether the number of elements in each part of the set is odd.

    The parts grow in number with the set and the share in which similar sets
    may differ, so that large sets are told apart as well as small ones.
    """
    needed = int(len(hashes) * differing * 10 / 3)
    parts = finer * min(max(1 << needed.bit_length(), NARROW), WIDE)
    part = (hashes & np.uint64(parts - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=parts) & 1).astype(np.uint8)).tobytes()


class _Outlines:
    """Outlines in a table for each width, which also has those of twice the width, folded."""

    def __init__(self, outlines: list[bytes]) -> None:
        self.widths = np.array([len(o) for o in outlines])
        self.tables = {}
        for width in np.unique(self.widths).tolist():
            same, double = (np.flatnonzero(self.widths == w) for w in (width, 2 * width))
            folded = np.frombuffer(b"".join([outlines[i] for i in double]), np.uint64).reshape(len(double), 2, width // 8)
            table = np.frombuffer(b"".join([outlines[i] for i in same]), np.uint64).reshape(len(same), width // 8)
            place = np.zeros(len(outlines), np.int64)
            place[same], place[double] = np.arange(len(same)), len(same) + np.arange(len(double))
            self.tables[width] = place, np.concatenate([table, folded[:, 0] ^ folded[:, 1]])

    def differences(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """In how many elements the sets of two outlines differ at least, pair by pair; their widths differ by a factor of two at most."""
        found, widths = np.zeros(len(first), np.int64), np.minimum(self.widths[first], self.widths[second])
        for width, (place, table) in self.tables.items():
            pairs, step = np.flatnonzero(widths == width), max(1, COMPARED_BYTES // width)
            for k in range(0, len(pairs), step):
                some = pairs[k : k + step]
                found[some] = np.bitwise_count(table[place[first[some]]] ^ table[place[second[some]]]).sum(axis=1, dtype=np.int64)
        return found


def _sketches(texts: list[str], words: int, differing: Fraction) -> Iterator[tuple]:
    for text in texts:
        hashes = shingle_hashes(text, words)
        starts = int(2 * differing * len(hashes)) + 1
        prefix = (hashes[: starts + 1] >> np.uint64(16)).view(np.int64)
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        yield len(hashes), crc32(text.encode()), digest, prefix, outline(hashes, differing), outline(hashes, differing, FINER)


def _may_be_similar(sizes: tuple[np.ndarray, np.ndarray], differences: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with at least so many differences can share ``percent`` of their union.

    With d differences the union is (sizes + d) / 2 and the rest of it is shared.
    """
    total = sizes[0] + sizes[1]
    return 100 * (total - differences) >= percent * (total + differences)


def _compare(rows: Iterator[pa.RecordBatch], percent: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Pairs of one group that may be similar; rows come sorted by group, then set size."""
    rest: pa.Table | None = None
    for batch in rows:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        groups = table.column("key").to_numpy()
        end = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on in the next batch
        rest = table.slice(end)
        yield from _pairs_in(table.slice(0, end), percent, limit)
    if rest is not None:
        yield from _pairs_in(rest, percent, limit)


def _pairs_in(table: pa.Table, percent: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Pairs of a set with up to ``limit`` smaller ones that may be similar, and the keys of groups that may have more pairs.

    A linked group gives up to ``limit`` pairs, those with the least differences first.
    """
    if table.num_rows < 2:
        return
    groups, nodes, linked, sizes, before = (table.column(c).to_numpy() for c in ("key", "node", "linked", "size", "before"))
    outlines = _Outlines(table.column("outline").to_pylist())
    found, left, partners = [np.empty((5, 0), np.int64)], [], np.zeros(len(nodes), np.int64)
    first, step = np.arange(len(nodes) - 1), 1
    while len(first):
        second = first + step
        near = (groups[first] == groups[second]) & (100 * sizes[first] >= percent * sizes[second])
        first, second = first[near], second[near]
        apart, full = linked[first] != linked[second], partners[second] >= limit
        new = (before[first] != before[second]) | (before[first] == _NONE)  # others share the element before, so they met there
        left.append(np.unique(groups[second[new & apart & full]]))
        asked = np.flatnonzero(apart & ~full)
        for k in range(0, len(asked), 100_000):
            a, b, unmet = (x[asked[k : k + 100_000]] for x in (first, second, new))
            differences = outlines.differences(a, b)
            fits = _may_be_similar((sizes[a], sizes[b]), differences, percent)
            partners[b[fits]] += 1
            a, b, differences = (x[fits & unmet] for x in (a, b, differences))
            pair = np.minimum(nodes[a], nodes[b]), np.maximum(nodes[a], nodes[b])
            found.append(np.stack([np.maximum(linked[a], linked[b]), differences, *pair, groups[a]]))
        step += 1
        first = first[first + step < len(nodes)]
    pairs = np.concatenate(found, axis=1)
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    pairs = pairs[:, np.diff(pairs[:4], axis=1, prepend=_NONE).any(axis=0)]  # a pair can meet under several keys
    place = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    left = np.unique(np.concatenate([*left, pairs[4, place >= limit]]))
    none = pa.nulls(len(left), pa.int64())
    columns = [pa.concat_arrays([pa.array(c), rest]) for c, rest in zip(pairs[:, place < limit], (pa.array(left), none, none, none, pa.array(left)))]
    yield pa.RecordBatch.from_arrays(columns, names=["giver", "differences", "node", "other", "open_key"])


def shared_elements(sets: DataFrame, described: DataFrame) -> DataFrame:
    """The index: sets (``node``) by the ``key`` of an element or combination that several of them have.

    ``described`` has the prefix of every document, and ``sets`` the one
    document that stands for each set. ``before`` is the element before, and
    ``linked`` the group that the set is known to belong to: none but its own yet.
    """
    elements = described.where(F.size("prefix") > 1).select("node", F.explode("prefix").alias("first"))
    # Most elements stand in one document only. Without them, neighbours that two sets share are still neighbours.
    repeated = elements.withColumn("alone", F.count("*").over(Window.partitionBy("first"))).where("alone > 1")
    repeated = repeated.join(sets.select("node"), "node", "left_semi")
    places = Window.partitionBy("node").orderBy("first")
    indexed = repeated.withColumns({"before": F.lag("first", 1, _NONE).over(places), "next": F.lead("first", 1, _NONE).over(places)})
    indexed = indexed.where((F.col("alone") <= RARE) | (F.col("next") != _NONE))
    group = Window.partitionBy("first", "next")
    members = (
        indexed.withColumn("next", F.when(F.col("alone") > RARE, F.col("next")).otherwise(_NONE))
        .withColumns({"members": F.count("*").over(group), "least": F.min("before").over(group), "most": F.max("before").over(group)})
        # Sets that all share the element before have met there.
        .where((F.col("members") > 1) & ((F.col("least") != F.col("most")) | (F.col("least") == _NONE)))
    )
    # Blocks of a large group are compared two by two, each pair of blocks under a key of its own.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    keyed = members.select("node", "before", "first", "next", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
    return keyed.select(F.xxhash64("first", "next", F.least("own", "with"), F.greatest("own", "with")).alias("key"), "node", "before", F.col("node").alias("linked"))


def candidate_pairs(index: DataFrame, described: DataFrame, percent: int, limit: int) -> DataFrame:
    """Pairs of sets under one key that aren't linked and may be similar by their outlines.

    Each linked group, at first a single set, gives up to ``limit`` pairs, so
    pairs grow with the sets and not with the square of a group. Where there
    may be more, a row without a pair names the key (``open_key``).
    """
    keyed = index.join(described.select("node", "size", F.col("small").alias("outline")), "node")
    grouped = keyed.select("key", "node", "linked", "size", "before", "outline").repartition("key").sortWithinPartitions("key", "size", "node")
    schema = "giver long, differences long, node long, other long, open_key long"
    found = grouped.mapInArrow(lambda rows: _compare(rows, percent, limit), schema)
    once = found.groupBy("giver", "differences", "node", "other").agg(F.min("open_key").alias("open_key"))
    place = F.row_number().over(Window.partitionBy("giver", F.col("node").isNull()).orderBy("differences", "node", "other"))
    given = F.col("node").isNotNull() & (F.col("place") <= limit)
    pair = (F.when(given, F.col(c)).alias(c) for c in ("node", "other"))
    return once.withColumn("place", place).select(*pair, F.when(~given, F.col("open_key")).alias("open_key"))


def still_open(index: DataFrame, open_keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The part of the index whose keys are open and hold sets of different groups, with those groups."""
    rest = index.drop("linked").join(open_keys, F.col("key") == F.col("open_key"), "left_semi")
    rest = rest.join(groups.withColumnRenamed("other", "linked"), "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    apart = rest.groupBy("key").agg(F.min("linked").alias("least"), F.max("linked").alias("most")).where("least != most")
    return rest.join(apart, "key", "left_semi").select(index.columns)


def _slot(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS)).alias("slot")


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs with the named columns of both sets, the second set's under the prefix ``other_``.

    Most sets that no pair names are left out before the shuffle. ``pairs`` is
    read more than once and should be a written table.
    """
    slots = pairs.select(F.explode(F.array("node", "other")).alias("node")).select(_slot("node")).distinct()
    sets = sets.select("node", *columns, _slot("node")).join(F.broadcast(slots), "slot", "left_semi")
    other = sets.select(F.col("node").alias("other"), *(F.col(c).alias(f"other_{c}") for c in columns))
    return pairs.join(sets.select("node", *columns), "node").join(other, "other")


def _packed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their texts compressed, as each is shuffled several times."""
    for batch in rows:
        packed = pa.array([compress(t.encode(), 1) for t in batch.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("own"), packed], names=["own", "text"])


def _verify(rows: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole texts are similar."""
    hashes = lru_cache(8)(lambda text: shingle_hashes(decompress(text).decode(), words))  # pairs of one set follow each other
    for batch in rows:
        similar = []
        for text, other in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist()):
            a, b = hashes(text), hashes(other)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
        yield batch.select(["node", "other"]).filter(pa.array(similar, pa.bool_()))


def _outlines_fit(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        if batch.num_rows:
            outlines = _Outlines(batch.column("large").to_pylist() + batch.column("other_large").to_pylist())
            sizes = batch.column("size").to_numpy(), batch.column("other_size").to_numpy()
            first = np.arange(batch.num_rows)
            yield batch.select(["node", "other"]).filter(pa.array(_may_be_similar(sizes, outlines.differences(first, first + len(first)), percent)))


def _compared_texts(docs: DataFrame, id_column: str, text_column: str, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and its compressed ``text`` for each set in ``pairs``."""
    # Ids can be null or repeat; as fields of one key, nulls match. Few texts are needed, so most others are left out before the shuffle.
    own, slot = F.struct("id", "checksum").alias("own"), _slot("id", "checksum")
    involved = pairs.select("node").union(pairs.select("other")).distinct()
    involved = written(involved.join(sets.select("node", own, slot), "node"), "compared-sets")
    text = F.col(text_column)
    texts = docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.crc32(text.cast("binary")).alias("checksum"), text.alias("text"))
    texts = texts.select(own, slot, "text").join(F.broadcast(involved.select("slot").distinct()), "slot", "left_semi")
    texts = texts.select("own", "text").mapInArrow(_packed, "own struct<id: %s, checksum: long>, text binary" % docs.schema[id_column].dataType.simpleString())
    return written(involved.join(texts.dropDuplicates(["own"]), "own").select("node", "text"), "compared-texts")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: its number of shingles and the smallest id that links lead to (``component_id``).

    Shingles are distinct runs of ``words`` words without regard to the case of
    A to Z. Documents are linked if their shared shingles make up at least
    ``percent`` percent of all shingles of the two; no candidate is left out.
    Documents with the same shingles are taken as one set from the start, so
    copies cost nothing further.

    Null, empty and white-space-only texts have no shingles and stand alone, as
    do those without a partner. Each row of ``docs`` gives one row; rows that
    repeat an id are compared as documents of their own. No other column of
    ``docs`` plays a part.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100")
    differing = Fraction(100 - percent, 100)
    schema = "size long, checksum long, digest binary, prefix array<long>, small binary, large binary"
    sketches = map_texts(docs, id_column, text_column, schema, lambda texts: _sketches(texts, words, differing))
    sketches = written(sketches.withColumnRenamed(id_column, "id").withColumn("node", F.monotonically_increasing_id()), "shingle-sketches", "zstd")
    # Of documents with one set, the first stands for all.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "checksum", "node")).alias("first")
    sets = written(sketches.where("size > 0").groupBy("digest").agg(first).select("digest", "first.*"), "shingle-sets")

    def similar(candidates: DataFrame) -> DataFrame:
        pairs = _with_both(candidates, sketches, "size", "large")
        pairs = written(pairs.mapInArrow(lambda rows: _outlines_fit(rows, percent), "node long, other long"), "similar-pairs")
        texts = _compared_texts(docs, id_column, text_column, pairs, sets)
        return _with_both(pairs, texts, "text").mapInArrow(lambda rows: _verify(rows, words, percent), "node long, other long")

    # One link for each set connects nearly all near copies of a text, and linked sets needn't be compared.
    index, limit = written(shared_elements(sets, sketches), "shared-elements"), 1
    groups = sets.select("node", F.col("node").alias("other")).limit(0)
    while not index.isEmpty():
        found = written(candidate_pairs(index, sketches, percent, limit), "candidate-pairs")
        groups = smallest_connected(similar(found.where("open_key is null").drop("open_key")).union(groups))
        index = written(still_open(index, found.select("open_key").where("open_key is not null"), groups), "shared-elements")
        limit *= MORE
    ids = sets.select("node", "digest", "id")
    grouped = ids.join(groups, "node", "left").withColumn("group", F.coalesce("other", "node"))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "group").select("digest", "component_id")
    return sketches.join(named, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
