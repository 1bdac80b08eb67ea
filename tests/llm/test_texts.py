"""Operators on single documents, against the libraries and definitions that they follow.

All texts, keys and passwords are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import weakref

import pytest

from changeaudit.llm import credentials, licences, pieces, token_counts, word_language
from changeaudit.llm.batches import TEXT_BYTES, kept, map_texts

SCHEMA = "doc_id long, text string, id string, schema string"


def documents(spark, texts):
    """Documents with columns that operators might use as names of their own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = pieces.Vocabulary.load(model_file)
    codec = pieces.PieceCodec(vocabulary)
    rnd = random.Random(7)
    short = [p.replace("▁", " ") for p in vocabulary.pieces if len(p) < 4]
    texts = ["", " ", " " * 40, "a  b ", "\n\tx", "▁", "=" * 41, "(" * 10, "aaaaaaa", "<s></s><unk><0x41>", "日本語 😀", "a\0b"]
    texts += ["".join(rnd.choices(short, k=rnd.randrange(1, 15))) for _ in range(3000)]
    texts += ["".join(rnd.choices("ab =(\n", k=rnd.randrange(1, 50))) for _ in range(1000)]
    for text in texts:
        ids = codec.encode(text)
        want = library.encode(text, add_bos=True, add_eos=True)
        assert list(ids) == want, text
        assert codec.decode(ids).decode() == library.decode(want), text


def test_encoded_documents_come_back(spark, model_file):
    texts = ["One two", None, "", "One two", "é" * 50_000]
    got = pieces.encode_documents(documents(spark, texts), pieces.Vocabulary.load(model_file)).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in enumerate(texts)}
    assert [len(r.ids) for r in got if r.doc_id in (1, 2)] == [2, 2]
    assert list(got[0].ids) == list(got[3].ids)


def test_token_counts_equal_all_ways_to_cut_a_word(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -2.6, "aba": -6.0, "▁ab": -5.9}
    vocabulary = token_counts.UnigramVocabulary(tuple(scores.items()), -9.0)

    def fewest(word):
        best = None
        for cuts in itertools.product((0, 1), repeat=len(word) - 1):
            parts, start = [], 0
            for end in [*(k for k, c in enumerate(cuts, 1) if c), len(word)]:
                parts.append(word[start:end])
                start = end
            if all(p in scores or len(p) == 1 for p in parts):
                sizes = [1 if p in scores else len(p.encode()) for p in parts]
                score = sum(scores[p] if p in scores else -9.0 * n for p, n in zip(parts, sizes))
                best = max(best or (score, -sum(sizes)), (score, -sum(sizes)))
        return -best[1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    got = token_counts.count_tokens(documents(spark, [*words, None, " \n", "a  ab\na"]), vocabulary).collect()
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in got}
    assert [counts[i] for i in range(len(words))] == [(1, fewest("▁" + w)) for w in words]
    assert [counts[len(words) + k] for k in range(3)] == [(0, 0), (0, 0), (3, 2 * fewest("▁a") + fewest("▁ab"))]


def test_phrases_are_longest_matches():
    rnd = random.Random(2)
    for _ in range(200):
        known, text = ("".join(rnd.choices("abc", k=n)) for n in (rnd.randrange(20), rnd.randrange(1, 15)))
        rest, count = text, 0
        while rest:
            length = next((n for n in range(len(rest), 0, -1) if rest[:n] in known), 1)
            rest, count = rest[length:], count + 1
        assert word_language.SuffixAutomaton(known).phrases(text) == count


def test_known_text_takes_little_memory():
    rnd = random.Random(1)
    known = "\n".join("".join(rnd.choices("abcdefghijklmnop", k=8)) for _ in range(2_000))
    tracemalloc.start()
    try:
        automaton = word_language.SuffixAutomaton(known)
        assert tracemalloc.get_traced_memory()[0] < 200 * len(known)
    finally:
        tracemalloc.stop()
    assert automaton.phrases(known[:100]) == 1


def test_languages_of_unseen_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = word_language.learn_languages(docs.where("doc_id % 2 = 0"))
    unseen = docs.where("doc_id % 2 = 1")
    right = word_language.predict_languages(unseen, model).join(unseen, "doc_id").where("lang = lang_pred").count()
    assert right >= 0.98 * unseen.count()
    empty = word_language.predict_languages(documents(spark, [None, "", "12 !"]), model).collect()
    assert {(r.lang_pred, r.score) for r in empty} == {("und", 0.0)}


def test_credentials_and_the_parts_they_complete(spark):
    access, bare = "AKIA" + "Q" * 16, "aB3" + "xYz9/" * 7 + "Qw"
    linked = f"id {access} key {bare} at https://store.example/x"
    far = f"{bare} https://store.example/x " + "." * 500 + access
    texts = [linked, far, None, 'API-KEY="short" passwd: ab', 'Api_Key = "abcdef.g" ' + "0f" * 12, f"{bare} alone", "token=token:abcdef"]
    got = {r.doc_id: r for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert got[0].spans == f"access:3:23,bare:28:68,endpoint:72:{len(linked)}"
    assert [got[i].spans for i in (1, 2, 3, 5, 6)] == [f"access:{len(far) - 20}:{len(far)}", "", "", "", ""]
    assert got[4].spans == "assign:0:19,hex:21:45" and (got[4].n_assign, got[4].n_access, got[4].n_hex) == (1, 0, 1)
    assert got[0].base_sha256 == hashlib.sha256(b"access:3:23").hexdigest()


def test_licences_stated_and_inherited(spark):
    files = [
        ("a/LICENSE", "Some words.\nReleased under the MIT License.\n"),
        ("a/b/c/x.txt", "plain"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/y.txt", None),
        ("a/b/z.txt", "licensed under cc by-nc 4.0"), ("w.txt", "The license of the work is under review by the version board."), (None, ""),
    ]
    got = {r.path: (r.licence, r.origin, r.licence_directory) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "own", None), "a/b/COPYING": ("Apache-2.0", "own", None), "a/b/z.txt": ("CC-BY-NC-4.0", "own", None),
        "a/b/c/x.txt": ("Apache-2.0", "inherited", "a/b"), "a/y.txt": ("MIT", "inherited", "a"), "w.txt": (None, "none", None), None: (None, "none", None),
    }


def test_licence_texts_notices_and_tags(spark):
    gnu = """# frob - made up for this test
# Copyright (C) 2019 Some Body
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU %sGeneral Public License as published by
# the Free Software Foundation, either version %s of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU %sGeneral Public License for more details.

import frob
print(frob.run("some", "arguments", 17))
"""
    full = {name: texts[0] for name, texts in licences.licence_texts().items()}
    files = {
        "a.py": (gnu % ("Affero ", 3, "Affero "), "AGPL-3.0"), "b.py": (gnu % ("", 2, ""), "GPL-2.0"), "c.py": (gnu % ("", 3, ""), "GPL-3.0"),
        "d.c": ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", "(MIT OR Apache-2.0)"), "e.c": ("/* SPDX-License-Identifier: ISC */", "ISC"),
        **{f"{name}/LICENSE": ("Copyright (c) 2020 Some Body\n\n" + full[name], name) for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "ISC", "MIT", "Unlicense")},
        "ISC/x.c": ("int y;", "ISC"),
    }
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.licence for r in licences.file_licences(table).collect()} == {path: name for path, (_, name) in files.items()}


def test_empty_table(spark):
    assert map_texts(documents(spark, []), "doc_id", "text", "n long", lambda texts: ((len(t),) for t in texts)).collect() == []


def test_fractions_are_no_letters_and_known_text_may_differ_in_length():
    long = "\n" + "\n".join(a + b + c for a in "abcdefgh" for b in "aeiou" for c in "lmnrst") + "\n"
    judge = word_language.LanguageModel((("aa", long), ("bb", "\nhello\nworld\n"))).judge()
    assert judge("½ ² 12")[0] == "und" and judge("½ world")[0] == "bb" and judge("hal bem")[0] == "aa"


def test_licences_without_lines_or_with_very_many(spark):
    schema = "path string, text string"
    assert licences.file_licences(spark.createDataFrame([], schema)).count() == 0
    files = [("a", None), ("b", ""), ("c", " " * 200_000 + "licence"), ("d", "- \n" * 200_000 + "licence"), ("e", "/* licence " * 50_000)]
    assert {r.origin for r in licences.file_licences(spark.createDataFrame(files, schema)).collect()} == {"none"}


def test_statements_at_a_low_similarity():
    statements = {"MIT": ["released under the MIT licence"], "ISC": ["the ISC licence"]}
    text = "released under the MIT licence, as far as anybody can tell"
    for least in (0.3, 0.8):
        score, name = licences.StatementIndex(statements, {"the": 50, "under": 20}, 100, least).match(text)
        assert (name, 0.3 <= score < 0.71) == (("MIT", True) if least == 0.3 else (None, False))


def test_texts_reach_a_function_in_parts_of_bounded_size(spark):
    long = TEXT_BYTES // 3
    rows = [((n, None if n % 2 else "x"), "a" * long if n % 3 else None) for n in range(12)]
    docs = spark.createDataFrame(rows, "id struct<n:int,s:string>, text string").coalesce(1)
    found = map_texts(docs, "id", "text", "together long", lambda texts: [(sum(map(len, texts)),)] * len(texts), keep_text=True).collect()
    assert [(tuple(r.id), r.text) for r in found] == rows
    assert max(r.together for r in found) <= TEXT_BYTES + long


def test_what_a_worker_kept_goes_before_more_is_made():
    class Table:
        pass

    first = weakref.ref(kept(Table))
    assert first() is not None
    assert kept(lambda: first() is None)
