"""Lexical search, source mixes and vector codes against plain-Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeaudit.llm import source_mix as M
from changeaudit.llm.lexical_search import ImpactLists, search
from changeaudit.llm.vector_codes import FURTHEST, compress_vectors, moved, nearest, vector_digests

TERMS = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
WORDS = ["red", "Blue", "é", "fish", "42", "sky", "sea", "İ", "tree", "a-b"]


def folded(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    counts = [(d, Counter(folded(t))) for d, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked, scores = {t for i, text in items if i == item for t in folded(text)}, []
        for doc, c in counts:
            damp = 10 + 90 * c.total() * documents // max(total, 1)
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t in asked & set(c)}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * damp)) for t, w in weight.items()), doc is None, doc))
        best = sorted((s for s in scores if s[0]), key=lambda s: (s[0], s[1], s[2] or 0))[:count]
        out += [(item, n, doc, -score) for n, (score, _, doc) in enumerate(best, 1)]
    return sorted(out, key=str)


def invented_texts(count: int) -> list[tuple]:
    pick = np.random.default_rng(5)
    texts = [" ".join(pick.choice(WORDS, pick.integers(0, 30), p=np.arange(1, 11) / 55)) for _ in range(count)]
    return list(enumerate(texts + texts[:40] + [None, "", " -- ", "sea " * 50_000])) + [(None, "red fish"), (3, "blue sky")]


def test_search_equals_scoring_every_document(spark):
    docs = invented_texts(300)
    items = [(1, "red fish, SEA"), (2, "é İ 42"), (2, "tree"), (3, "nowhere"), (4, None), (None, "a sky"), (5, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    found = search(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 10)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "red")], "doc_id long, text string"), spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    texts = [b"rare common"] * 5 + [b"common " * (1 + n % 7) + b"other " * 9 for n in range(5_000)]
    lists = ImpactLists(texts, {b"rare": 1, b"common": 2}, np.array([0, 9_000, 10]), 5_005, 60_000)
    read = []
    lists._first_unseen = lambda places, ends, seen: read.append(int(seen.sum())) or ImpactLists._first_unseen(places, ends, seen)
    docs, _ = lists.best(np.array([1, 2]), 5, 0)
    assert docs.tolist() == [0, 1, 2, 3, 4] and read[-1] < 100


DOCS = "doc_id long, text string, source string"


def shares(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    target, full, rest = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while rest > 1e-6:
        going = [s for s in names if s not in full]
        unit, rest = rest / sum(weight[s] for s in going), 0.0
        for s in going:
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                rest, target[s] = rest + target[s] - most * sizes[s], most * sizes[s]
                full.add(s)
    return target


def test_mix_meets_the_targets(spark):
    pick = np.random.default_rng(3)
    rows = [(n, "w " * int(pick.integers(0, 60)), str(pick.choice(["a", "b", "c", "ä"], p=[0.7, 0.1, 0.1, 0.1]))) for n in range(400)]
    rows += [(1_000, "w " * 3_000, "b"), (1_001, None, "a"), (1_002, "tiny", "z"), (1_003, "x y", None), (1_003, "x y", None), (None, "n", "a"), (1_004, None, "none")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target = shares(sizes)
    for block_words in (7, M.BLOCK_WORDS):
        found = M.mix_sources(docs, block_words=block_words).collect()
        assert sorted((r.doc_id is None, r.doc_id, r.size) for r in found if r.doc_id) == sorted((False, d, len((t or "").split())) for d, t, _ in rows if d)
        assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
        source_of = {d: s for d, _, s in rows}
        taken = defaultdict(int)
        for r in found:
            source = source_of[r.doc_id]
            taken[source] += r.taken
            assert r.source_size == sizes[source] and math.isclose(r.target, target[source], abs_tol=1e-6)
        assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert sorted(found, key=str) == sorted(M.mix_sources(docs.repartition(7)).collect(), key=str)


def test_every_stretch_of_the_mix_is_near_the_shares(spark):
    targets = spark.createDataFrame([(1, "a", 70_000, 60_000.0), (2, "b", 20_000, 30_000.0), (3, "c", 10_000, 10_000.0)], "number int, source string, source_size long, target double")
    turns = M.scheduled_blocks(targets, 10).orderBy("turn").collect()
    assert len({t.turn for t in turns}) == len(turns) == 10_000
    for start in range(0, 9_000, 500):
        seen = Counter(t.number for t in turns[start : start + 500])
        assert all(abs(seen[n] - 500 * share) <= 5 for n, share in ((1, 0.6), (2, 0.3), (3, 0.1)))
    assert sum(t.words for t in turns if t.number == 2) == 30_000


def test_mix_of_nothing(spark):
    assert M.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    found = M.mix_sources(spark.createDataFrame([(1, None, "a"), (2, "", None)], DOCS)).collect()
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in found) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]


def test_moved_entries_give_the_nearest_with_ties_to_the_lowest():
    pick = np.random.default_rng(1)
    points = pick.integers(-6, 7, (3_000, 4, 2))  # so close together that ties abound
    books = pick.integers(-6, 7, (4, 20, 2))
    before, _ = nearest(points, pick.integers(-6, 7, (4, 20, 2)))
    want = np.square(points[:, :, None] - books).sum(axis=3)
    for codes, errors in (nearest(points, books), moved(points, books, before)):
        assert (codes == want.argmin(axis=2)).all() and (errors == want.min(axis=2)).all()


VECTORS = "vec_id long, embedding array<float>, label int"


def test_vector_codes_equal_plain_k_means(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(0, 0.2, (500, 8)).astype(np.float32)
    rows = [(n, v.tolist(), None if n % 3 else n % 2) for n, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [math.nan] * 8, 1), (-4, [math.inf] + [0.0] * 7, 1), (900, [0.0] * 4, 1)]
    points = np.floor(vectors.astype(float) * 256).astype(int).reshape(500, 4, 2)
    books = points[:10].transpose(1, 0, 2).copy()
    for turn in range(3):
        away = np.square(points[:, :, None] - books).sum(axis=3)
        codes, errors = away.argmin(axis=2), away.min(axis=2).sum(axis=1)
        for part in range(4) if turn < 2 else ():
            for entry in set(codes[:, part]):
                members = points[codes[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("code", F.lit("clash")).repartition(3)
    coded, learned = compress_vectors(table, parts=4, entries=10)
    assert (learned == books).all()
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {n: (codes[n].tolist(), errors[n]) for n in range(500)}
    of_label = defaultdict(int)
    for n, _, label in rows:
        of_label[label] += errors[n]
    assert {(r.vec_id, r.label_error) for r in vector_digests(table, 4, 10).collect()} == {(n, of_label[label]) for n, _, label in rows}


def test_few_none_and_huge_vectors(spark):
    table = spark.createDataFrame([(1, [3e38, 0.5], 1), (1, [3e38, 0.5], 1), (None, [0.0, 0.0], None)], VECTORS)
    coded, books = compress_vectors(table, parts=2)
    assert books.shape == (2, 3, 1) and books.max() == FURTHEST
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0]
    assert vector_digests(table.where("vec_id > 5")).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table, parts=3)
