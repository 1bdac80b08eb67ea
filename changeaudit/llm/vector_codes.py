"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are learned by k-means in whole numbers, so that every run gives the
same codes. After the first assignment, the parts that chose an entry form a
ball around it. Only entries within twice the ball's radius can be nearer to
any of them. For a part at distance d from its entry, only entries within 2d of
that entry can: none for a stable core, and for those further out one more
neighbour from ring to ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeaudit.llm.tables import written

#: Whole steps for 1.0: components are rounded down to the next step.
STEPS = 256
#: Components beyond this many steps count as this many, so that squared distances fit 64 bits.
FURTHEST = 1 << 26


def nearest(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, the lowest of equally near ones.

    ``points`` is (vectors, parts, width), ``books`` (parts, entries, width).
    """
    codes, errors = np.zeros(points.shape[:2], np.int64), np.empty(points.shape[:2], np.int64)
    for entry in range(books.shape[1]):
        away = np.square(points - books[:, entry]).sum(axis=2)
        closer = away < errors if entry else np.ones(away.shape, bool)
        codes[closer], errors[closer] = entry, away[closer]
    return codes, errors


def moved(points: np.ndarray, books: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`nearest`, starting from the entries that the parts had before theirs moved."""
    parts, entries, width = books.shape
    gaps = np.square(books[:, :, None] - books[:, None]).sum(axis=3).reshape(parts * entries, entries)
    order = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, order, axis=1)
    flat, centres = points.reshape(-1, width), books.reshape(-1, width)
    base = np.tile(np.arange(parts) * entries, len(points))
    ball = base + codes.reshape(-1)
    own = np.square(flat - centres[ball]).sum(axis=1)
    radius = np.zeros(len(centres), np.int64)
    np.maximum.at(radius, ball, own)
    neighbours = (gaps <= 4 * radius[:, None]).sum(axis=1)  # squared: a gap of twice the radius
    best, error = ball - base, own.copy()
    outside = np.arange(len(flat))
    for ring in range(neighbours.max(initial=0)):
        outside = outside[gaps[ball[outside], ring] <= 4 * own[outside]]
        entry = order[ball[outside], ring]
        away = np.square(flat[outside] - centres[base[outside] + entry]).sum(axis=1)
        closer = (away < error[outside]) | ((away == error[outside]) & (entry < best[outside]))
        best[outside[closer]], error[outside[closer]] = entry[closer], away[closer]
    return best.reshape(codes.shape), error.reshape(codes.shape)


def _whole(vectors: pa.Array, parts: int) -> np.ndarray:
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    return np.clip(steps, -FURTHEST, FURTHEST).astype(np.int64).reshape(len(vectors), parts, -1)


def _first_codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points = _whole(batch.column("vector"), len(books))
            yield _coded(batch, [p.tobytes() for p in points.astype("<i4")], *nearest(points, books))


def _next_codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            steps = batch.column("steps")
            yield _coded(batch, steps, *moved(_points(steps, books.shape), books, _codes(batch)))


def _points(steps: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(steps.to_pylist()), "<i4").astype(np.int64).reshape(len(steps), shape[0], shape[2])


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).astype(np.int64).reshape(batch.num_rows, -1)


def _coded(batch: pa.RecordBatch, steps: list[bytes] | pa.Array, codes: np.ndarray, errors: np.ndarray) -> pa.RecordBatch:
    steps = steps if isinstance(steps, pa.Array) else pa.array(steps, pa.binary())
    code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
    columns = [batch.column("id"), batch.column("label"), steps, code, pa.array(errors.sum(axis=1))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "label", "steps", "code", "error"])


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Members of each entry in a task and the sums of their components; ``slot`` counts entries over all parts."""
    parts, entries, width = shape
    members, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    for batch in batches:
        if batch.num_rows:
            slots = (_codes(batch) + np.arange(parts) * entries).reshape(-1)
            points = _points(batch.column("steps"), shape).reshape(-1, width)
            members += np.bincount(slots, minlength=len(members))
            for k in range(width):  # sums of a batch are exact as doubles
                sums[:, k] += np.bincount(slots, points[:, k], len(members)).astype(np.int64)
    used = np.flatnonzero(members)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(members[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["slot", "members", "sums"])


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose used entries are the means of their members, rounded down."""
    shape = books.shape
    partial = coded.select("steps", "code").mapInArrow(lambda rows: _sums(rows, shape), "slot long, members long, sums array<long>")
    columns = [F.sum(F.col("sums")[k].cast("decimal(38,0)")) for k in range(shape[2])]
    out = books.reshape(-1, shape[2]).copy()
    for slot, members, *sums in partial.groupBy("slot").agg(F.sum("members"), *columns).collect():  # a row for each entry
        out[slot] = [int(s) // members for s in sums]
    return out.reshape(shape)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``vector`` and ``label`` of the rows whose vector has finite components only."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & finite)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """A code for each vector, and the codebooks (parts, entries, width) to read it with.

    The table has the columns of id and label, ``code`` (a byte for each part)
    and ``error``, the squared distance between the vector and what its code
    stands for, in steps. Vectors are cut into ``parts`` equal parts. Codebooks
    start from the vectors with the smallest ids and are improved in ``rounds``
    rounds over all vectors; only they reach the driver.

    Left out are rows whose vector is null, has null, infinite or not-a-number
    components, or isn't as long as that of the smallest id. Fewer vectors than
    ``entries`` make smaller codebooks; none give no codes and empty codebooks.
    Rows that repeat an id are coded each, and other columns play no part.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256, as a code has a byte for each part")
    usable = usable_vectors(vectors, id_column, vector_column, label_column)
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(1).select(F.size("vector")).first()
    length = first[0] if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    start = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect() if length else []
    books = np.empty((parts, 0, length // parts), np.int64)
    if start:
        books = np.ascontiguousarray(_whole(pa.array([r["vector"] for r in start]), parts).transpose(1, 0, 2))
    types = {f.name: f.dataType.simpleString() for f in usable.schema}
    schema = f"id {types['id']}, label {types['label']}, steps binary, code binary, error long"
    usable = usable if start else usable.limit(0)
    coded = written(usable.mapInArrow(lambda rows, books=books: _first_codes(rows, books), schema), "vector-codes", "zstd")
    for _ in range(rounds if start else 0):
        books = _means(coded, books)
        coded = written(coded.mapInArrow(lambda rows, books=books: _next_codes(rows, books), schema), "vector-codes", "zstd")
    return coded.select(F.col("id").alias(id_column), F.col("label").alias(label_column), "code", "error"), books


def vector_digests(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes as text, errors by vector and by label, and a digest of the codebooks, to verify compressed vectors.

    The digest is that of all components of the codebooks as decimal numbers,
    joined by commas. Vectors without a label count as one label.
    """
    coded, books = compress_vectors(vectors, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
