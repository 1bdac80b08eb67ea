"""Operators that compare documents, against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from changeaudit.llm import chats, exact_copies, leaked_items, linked_groups, near_copies, repeated_passages, suffix_order

# Columns beside id and text have names that the operators use for their own.
SCHEMA = "doc_id long, text string, node long, size string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 5, "s") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def related_texts(seed, count=150):
    """Texts of a few families whose members differ in some words, with copies and odd ones among them."""
    rnd = random.Random(seed)
    families = [[f"w{rnd.randrange(60)}" for _ in range(rnd.choice([1, 4, 9, 12, 30, 70]))] for _ in range(12)]
    texts = [None, "", " \t", "W1  w2", "w1 w2", "é " * 300]
    for _ in range(count):
        words = list(rnd.choice(families))
        for _ in range(rnd.randrange(4)):
            words[rnd.randrange(len(words))] = f"x{rnd.randrange(9)}"
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts


def test_exact_copies(spark):
    texts = related_texts(1)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies.exact_copies(documents(spark, texts)).collect()} == want
    assert exact_copies.exact_copies(documents(spark, [])).collect() == []


def groups_by_force(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(a), g) for i, (a, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 4096), (1, 80, 5)])
def test_near_copies(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "MORE", 2)
    texts = related_texts(2)
    got = near_copies.near_copies(documents(spark, texts), words=words, percent=percent)
    assert {tuple(r) for r in got.collect()} == groups_by_force(texts, words, percent)


def test_candidates_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    counts, written = [], near_copies.written

    def counted(df, name, *more):
        out = written(df, name, *more)
        if name == "candidate-pairs":
            counts[-1] += out.where("node is not null").count()
        return out

    monkeypatch.setattr(near_copies, "written", counted)
    for members in (100, 400):
        counts.append(0)
        common = [f"w{k}" for k in range(300)]
        texts = [" ".join([*common[: 7 * n % 300], f"x{n}", *common[7 * n % 300 :]]) for n in range(members)]
        found = near_copies.near_copies(documents(spark, texts)).collect()
        assert {r.component_id for r in found} == {0}
    assert counts[1] < 6 * counts[0] and counts[1] < 10 * 400, counts


def test_texts_with_a_common_passage_are_no_candidates_at_any_size(spark, monkeypatch):
    counts, written = [], near_copies.written

    def counted(df, name, *more):
        out = written(df, name, *more)
        if name == "candidate-pairs":
            counts.append(out.where("node is not null").count())
        return out

    monkeypatch.setattr(near_copies, "written", counted)
    passage = [f"w{k}" for k in range(100)]
    texts = [" ".join([*passage, *(f"x{n}-{k}" for k in range(size))]) for n, size in enumerate([*range(640, 700), *range(3000, 3040)])]
    found = near_copies.near_copies(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == set(range(100))
    assert sum(counts) < 10, counts


def test_outlines_never_tell_more_differences_than_there_are():
    rng = np.random.default_rng(8)
    differing = Fraction(1, 5)
    for size in (1, 90, 760, 1500, 6000, 12_000, 40_000):
        for own in (0, size // 20, size // 5, size // 2):
            common = rng.integers(0, 1 << 63, size, np.uint64)
            sets = [np.unique(np.concatenate([common, rng.integers(0, 1 << 63, n, np.uint64)])) for n in (own, own // 2)]
            real = len(np.setxor1d(*sets, assume_unique=True))
            for finer in (1, near_copies.FINER):
                told = near_copies._Outlines([near_copies.outline(s, differing, finer) for s in sets]).differences(np.array([0, 1]), np.array([1, 0]))
                assert told[0] == told[1] and real / 4 * (size < 12_000) <= told[0] <= real, (size, own, finer, real, told)


def test_long_chain_of_links_is_one_group(spark):
    numbers = random.Random(3).sample(range(1000), 1000)
    links = spark.createDataFrame(list(zip(numbers, numbers[1:])) + [(2000, 2001), (7, 7)], "node long, other long")
    got = {tuple(r) for r in linked_groups.smallest_connected(links).collect()}
    assert got == {(n, 0) for n in range(1, 1000)} | {(2001, 2000)}


@pytest.mark.parametrize(("at_once", "tables"), [(200_000, 2), (100, 40)])
def test_links_are_joined_in_few_rounds(spark, monkeypatch, at_once, tables):
    names, written = [], linked_groups.written
    monkeypatch.setattr(linked_groups, "written", lambda df, name: names.append(name) or written(df, name))
    monkeypatch.setattr(linked_groups, "AT_ONCE", at_once, raising=False)
    numbers = random.Random(9).sample(range(600), 600)
    links = spark.createDataFrame(list(zip(numbers, numbers[1:])) * 2, "node long, other long").repartition(8)
    got = sorted(tuple(r) for r in linked_groups.smallest_connected(links).collect())
    assert got == [(n, 0) for n in range(1, 600)]
    assert len(names) <= tables
    assert linked_groups.smallest_connected(links.limit(0)).collect() == []


def test_repeated_strings_by_suffix_order(monkeypatch):
    monkeypatch.setattr(suffix_order, "IN_MEMORY", 40)  # most of each queue goes to disk
    monkeypatch.setattr(suffix_order.ByteQueues.__init__, "__defaults__", (40,))
    rnd = random.Random(4)
    for _ in range(100):
        length, letters = rnd.choice([8, 9, 20]), rnd.choice([1, 2, 4])
        text = bytes(rnd.choice([0, *range(1, letters + 1)] if rnd.random() < 0.05 else range(1, letters + 1)) for _ in range(150))
        strings = Counter(text[k : k + length] for k in range(len(text) - length + 1))
        want = [k + length <= len(text) and 0 not in text[k : k + length] and strings[text[k : k + length]] > 1 for k in range(len(text))]
        assert suffix_order.repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == want


def cut_by_force(texts):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    want = set()
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if strings[d[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.add((i, len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return want


def test_passages_cut_out(spark):
    rnd = random.Random(5)
    passages = ["".join(rnd.choices("abcé \n", k=rnd.choice([150, 199, 200, 260, 700]))) for _ in range(12)]
    texts = [None, "", "ab" * 300, "short", *["".join(rnd.choices([*passages, "…", "own%d" % i], k=4)) for i in range(40)]]
    assert {tuple(r) for r in repeated_passages.cut_digests(documents(spark, texts)).collect()} == cut_by_force(texts)


def test_line_with_different_text_around_it_needs_no_large_task(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    repeats = repeated_passages._repeats

    def counted(rows, length):
        rows = list(rows)
        sizes.add(sum(len(b) for batch in rows for b in batch.column("bytes").to_pylist()))
        return repeats(iter(rows), length)

    monkeypatch.setattr(repeated_passages, "_repeats", counted)
    monkeypatch.setattr(repeated_passages, "MARK_BYTES", 4000, raising=False)
    rnd = random.Random(7)
    line, longer = ("".join(rnd.choices("abcdefgh ", k=k)) for k in (190, 230))
    texts = ["".join(rnd.choices("abcdefgh ", k=150)) + rnd.choice([line, line, longer]) + "".join(rnd.choices("abcdefgh ", k=150)) for _ in range(90)]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 3"))
    want = cut_by_force([*texts, texts[3]])
    got = [tuple(r) for r in repeated_passages.cut_digests(docs).collect()]
    assert len(got) == 91 and {(3 if i == 90 else i, *rest) for i, *rest in want} == set(got)
    assert sizes.value < 12_000  # the stretches of both lines have over 30,000 bytes


def test_periodic_runs_across_byte_4096_are_cut_out(spark):
    rnd = random.Random(6)
    own = ["".join(rnd.choices("abcdefgh ", k=5000)) for _ in range(4)]
    texts = [o[:4000] + run + o[4000:] for o, run in zip(own, ["x" * 260, "yz" * 120, "stu" * 100, "v" * 201])]
    want = cut_by_force(texts)
    assert [n for _, _, n, *_ in sorted(want)] == [260, 240, 300, 201]
    assert {tuple(r) for r in repeated_passages.cut_digests(documents(spark, texts)).collect()} == want


def test_documents_stay_without_any_known_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 - 3", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {(1, "some words", None), (4, "é", None)}


def test_benchmark_items_in_documents(spark):
    items = spark.createDataFrame(
        [(1, "A b c d e f g h i j K l"), (2, "b, c; d e f g h i j k"), (3, "lone"), (4, "two words"), (5, None), (None, "no id here at all")],
        "item_id long, text string",
    )
    texts = ["x a b c d e f g h i j y", "a b c d e f g h i", "A b C d e f g h i j k l", "Lone two words", None, "no id here at all", "É lone.", ""]
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in leaked_items.item_overlap(documents(spark, texts), items).collect()}
    assert got == {
        0: (12, 10, 1, True), 1: (9, 0, 0, False), 2: (12, 12, 2, True), 3: (3, 3, 2, True),
        4: (0, 0, 0, False), 5: (5, 5, 0, True), 6: (2, 1, 1, True), 7: (0, 0, 0, False),
    }
    assert leaked_items.item_overlap(documents(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_chats_from_their_log(spark):
    # A made-up log: a streamed answer, an edit, an answer written again, and texts that look like control strings.
    events = [
        (1, 1, "q", "message", "user", "Hi \\|"), (1, 2, "a", "message", "assistant", "He"), (1, 3, "a", "delta", None, "llo"),
        (1, 4, "q", "edit", "user", "Hi\n<|end|>\n"), (1, 5, "b", "message", "assistant", "first"), (1, 6, "b", "regenerate", "assistant", "sec"),
        (1, 7, "b", "delta", "assistant", "ond"), (2, 1, "q", "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    formatted = chats.format_chats(chats.final_messages(log))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned_text) for r in chats.read_chats(formatted).collect()}
    assert got == {1: ([("user", "Hi\n<|end|>\n"), ("assistant", "Hello"), ("assistant", "second")], "Hellosecond"), 2: ([("", "")], "")}
