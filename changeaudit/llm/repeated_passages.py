"""Cut passages that stand more than once in a corpus out of its documents.

Places are compared by sorting suffixes, which needs equal strings in one
place. So each string of the wanted length is assigned to a mark, the smallest
hash of a short string in it, and neighbouring strings with the same mark form a
stretch. Equal strings have equal marks, and stretches are sorted mark by mark.
Stretches whose mark is unique can't hold repeats and stay where they are, and
equal stretches are counted and only one of them is sorted. A mark with more
stretches than a task should sort, such as that of a line with different text
around it in many documents, is split up: its strings are counted one by one, by
a 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeaudit.llm.batches import map_texts
from changeaudit.llm.suffix_order import repeated_starts
from changeaudit.llm.tables import written

#: Bytes of a string that counts as a passage, and of the short strings that are hashed.
LENGTH, SHORT = 200, 48
#: Bytes of stretches that are sorted in one task, about.
TASK_BYTES = 5_000_000
#: Bytes of stretches of one mark that are sorted together at most, so that no mark makes a task much larger.
MARK_BYTES = TASK_BYTES // 4

#: Stands for a missing id, so that joins find it.
_NO_ID = -(1 << 63)
_FACTOR = 0x9E3779B97F4A7C15 | 5
_PLACE = np.uint64(4095)  # low bits of a mark tell its place among the next 4,096


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> _Powers:
        while len(self.up) < size:
            n = np.array([len(self.up)], np.uint64)[0]
            up, down = pow(_FACTOR, int(n), 1 << 64), pow(_FACTOR, -int(n), 1 << 64)
            self.up = np.concatenate([self.up, self.up * np.uint64(up)])
            self.down = np.concatenate([self.down, self.down * np.uint64(down)])
        return self


_POWERS = _Powers()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _without_repeats(starts: np.ndarray, places: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """Starts of stretches, with those cut into single strings that could hold a string twice.

    Among equal hashes the first place counts, so each string of a periodic run
    has a place of its own. Only where places start again from 0 can strings
    before and after that point share one, and then its hash also stands before it.
    """
    chosen = places[starts].astype(np.int64)
    across = np.flatnonzero(starts >> 12 != chosen >> 12)
    before = starts[across, None] + np.arange(window)
    equal = hashes[np.minimum(before, len(hashes) - 1)] == hashes[chosen[across], None]
    again = across[(equal & (before < chosen[across, None])).any(axis=1)]
    ends = np.append(starts[1:], len(places))
    return np.unique(np.concatenate([starts, *(np.arange(starts[k], ends[k]) for k in again)])) if len(again) else starts


def stretches(text: bytes, length: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of a text's strings of ``length`` bytes: where each stretch of one mark starts, the mark, a hash of its bytes."""
    count = len(text) - length + 1
    if count < 1:
        return np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    powers = _POWERS.reach(len(text) + 1)
    values = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * powers.up[: len(text)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    hashes = _mixed((sums[short:] - sums[:-short]) * powers.down[: len(text) - short + 1])
    smallest = (hashes & ~_PLACE) | (np.arange(len(hashes)).astype(np.uint64) & _PLACE)
    width, window = 1, length - short + 1
    while width < window:
        step = min(width, window - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    positions = np.arange(count).astype(np.uint64)
    places = positions + ((smallest - positions) & _PLACE)
    starts = np.flatnonzero(np.diff(places, prepend=places[0] + np.uint64(1)))
    starts = _without_repeats(starts, places, hashes >> np.uint64(12), window)
    ends = np.append(starts[1:], count) + length - 1
    content = _mixed((sums[ends] - sums[starts]) * powers.down[starts] + (ends - starts).astype(np.uint64))
    return starts.astype(np.int32), (smallest[starts] >> np.uint64(12)).astype(np.int64), content.view(np.int64)


def _marked(texts: list[str], length: int, short: int) -> Iterator[tuple]:
    for text in texts:
        data = text.encode()
        starts, marks, contents = stretches(data, length, short)
        yield crc32(data), len(data), sha256(data).hexdigest(), starts, marks, contents


def _cut_out(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that must be sorted."""
    for batch in rows:
        for row in batch.to_pylist():
            data = row["text"].encode()
            parts = row["parts"]
            bytes_ = [data[p["start"] : p["end"]] for p in parts]
            fixed = [pa.array([row[c]] * len(parts), pa.int64()) for c in ("id", "checksum")]
            columns = [*fixed, pa.array([p["mark"] for p in parts], pa.int64()), pa.array([p["start"] for p in parts], pa.int32()), pa.array(bytes_, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "checksum", "mark", "start", "bytes"])


def _strings(rows: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each string of the given stretches by its start and digest."""
    for batch in rows:
        for row in batch.to_pylist():
            data = row["text"].encode()
            starts = [k for p in row["parts"] for k in range(p["start"], p["end"] - length + 1)]
            digests = [blake2b(data[k : k + length], digest_size=16).digest() for k in starts]
            fixed = [pa.array([row[c]] * len(starts), pa.int64()) for c in ("id", "checksum")]
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(starts, pa.int32()), pa.array(digests, pa.binary())], names=["id", "checksum", "start", "digest"])


def _repeats(rows: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in the stretches of one task, as the first byte and the end of the last string."""
    table = pa.Table.from_batches(list(rows)) if (rows := list(rows)) else None
    if table is None or not table.num_rows:
        return
    parts = table.column("bytes").to_pylist()
    # UTF-8 has no byte 255, so all bytes can move up by one to leave 0 for the ends.
    joined = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8) + np.uint8(1)
    marked = np.concatenate([[False], repeated_starts(joined, length), [False]])
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    first, last = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    owner = np.searchsorted(begins, first, side="right") - 1
    shift = table.column("start").to_numpy()[owner] - begins[owner]
    ids = table.select(["id", "checksum"]).take(pa.array(owner))
    out = ids.append_column("start", pa.array(first + shift, pa.int32())).append_column("end", pa.array(last + shift + length - 1, pa.int32()))
    yield from out.to_batches()


def _merged(parts: list[dict]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["end"]) for p in parts):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def _cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        out = []
        for row in batch.to_pylist():
            data, runs = row["text"].encode(), _merged(row["parts"])
            ends = [0, *(end for _, end in runs)]
            kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(data)]))
            out.append((row["id"], row["checksum"], sum(e - s for s, e in runs), len(runs), sha256(kept).hexdigest()))
        if out:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "checksum", "n_removed", "n_spans", "kept_sha256"])


def _repeated_strings(crowded: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Strings of the stretches in ``crowded`` that start at two places, wherever their equals are.

    Equal strings are counted before they are shuffled, and their places are
    found by a join, so neither many strings nor many equal ones need one task.
    Rows that repeat a text give the same places again, which count once.
    """
    per_text = ["id", "checksum"]
    parts = written(crowded.groupBy(per_text).agg(F.collect_list(F.struct("start", "end")).alias("parts")), "crowded-stretches")
    strings = parts.join(texts, per_text).mapInArrow(lambda rows: _strings(rows, length), "id long, checksum long, start int, digest binary")
    strings = written(strings, "crowded-strings")
    place = [*per_text, "start"]
    ends = strings.groupBy("digest").agg(*(f(c).alias(f"{n}_{c}") for c in place for n, f in (("min", F.min), ("max", F.max))))
    twice = ends.where(" or ".join(f"min_{c} < max_{c}" for c in place)).select("digest")
    return strings.join(twice, "digest").select(*place, (F.col("start") + length).alias("end"))


def cut_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of each document without its repeated passages, as counts and a digest.

    Each byte that is covered by a string of ``length`` bytes that also starts
    somewhere else, in this document or another, is removed; the strings are
    those of the texts in UTF-8 as given, and none reaches over the end of a
    document. One row per document: ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs) and the digest of the remaining bytes.

    Null counts as empty. Shorter texts stay whole. Each row of ``docs`` gives
    one row, and rows that repeat an id and text count as copies of each other;
    ids are whole numbers, and other columns play no part.
    """
    schema = "checksum long, n_bytes long, sha256 string, starts array<int>, marks array<long>, contents array<long>"
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marked = written(map_texts(keyed, "id", "text", schema, lambda texts: _marked(texts, length, SHORT)), "marked-texts")

    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array((F.col("n_bytes") - length + 1).cast("int")))
    parts = marked.where(F.size("starts") > 0).select(
        "id", "checksum", F.inline(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"), F.col("marks").alias("mark"), F.col("contents").alias("content")))
    )
    same, alike = Window.partitionBy("mark", "content"), Window.partitionBy("mark")
    shared = (
        parts.withColumn("end", F.col("end") + length - 1)
        .repartition("mark")
        .withColumn("place", F.row_number().over(same.orderBy("id", "checksum", "start")))
        .withColumn("copies", F.count("*").over(same))
        .withColumn("all", F.count("*").over(alike))
        .withColumn("bytes", F.sum(F.when(F.col("place") == 1, F.col("end") - F.col("start"))).over(alike))
        .where("all > 1")
        .withColumn("differs", (F.col("place") == 1) & (F.col("all") > F.col("copies")))
        .withColumn("crowded", F.col("differs") & (F.col("bytes") > MARK_BYTES))
        .select("id", "checksum", "start", "end", "mark", (F.col("copies") > 1).alias("whole"), (F.col("differs") & ~F.col("crowded")).alias("sort"), "crowded")
    )
    shared = written(shared, "shared-stretches")

    per_text = ["id", "checksum"]
    every = keyed.select("id", F.crc32(F.col("text").cast("binary")).alias("checksum"), "text")
    texts = every.dropDuplicates(per_text)
    unsorted = shared.where("sort").groupBy(per_text).agg(F.collect_list(F.struct("start", "end", "mark")).alias("parts"))
    cut = unsorted.join(texts, per_text).mapInArrow(_cut_out, "id long, checksum long, mark long, start int, bytes binary")
    size, crowded = shared.agg(F.sum(F.when(F.col("sort"), F.col("end") - F.col("start"))), F.max("crowded")).first()
    found = cut.repartition(1 + (size or 0) // TASK_BYTES, "mark").mapInArrow(lambda rows: _repeats(rows, length), "id long, checksum long, start int, end int")
    if crowded:
        found = found.union(_repeated_strings(shared.where("crowded"), every, length))

    runs = shared.where("whole").select("id", "checksum", "start", "end").union(found)
    removed = runs.groupBy(per_text).agg(F.collect_list(F.struct("start", "end")).alias("parts"))
    changed = removed.join(texts, per_text).mapInArrow(_cut, "id long, checksum long, n_removed long, n_spans long, kept_sha256 string")
    return (
        marked.select("id", "checksum", "n_bytes", "sha256")
        .join(changed, [marked["id"] == changed["id"], marked["checksum"] == changed["checksum"]], "left")
        .select(
            F.nullif(marked["id"], F.lit(_NO_ID)).alias(id_column),
            "n_bytes",
            F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
            F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        )
    )
