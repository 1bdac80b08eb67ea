"""The corpus pipeline keeps one row of each text, whatever its id."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place string"
LONG = " ".join(f"word{n}" for n in range(60))
ITEM = "one two three four five six seven eight nine ten eleven"
TEXTS = [
    (1, "A text of its own that nobody repeats", "en"), (None, "This one has no id but its own words", "en"), (2, LONG, "en"), (2, LONG, "en"),
    (None, LONG + " more", None), (3, None, None), (4, "12 - ½", "en"), (5, f"before {ITEM} after", "en"), (6, "A text of its own  that nobody repeats", "en"),
    (7, "Ein Satz in einer anderen Sprache", "de"),
]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def documents(spark, rows):
    return spark.createDataFrame([(*r, "s", 1, "clash") for r in rows], SCHEMA).repartition(3)


def kept(stage, spark, rows, folder):
    found = stage(spark, documents(spark, rows), folder)
    assert found.columns == documents(spark, rows).columns
    return sorted((r.doc_id or 0, (r.text or "")[:12]) for r in found.collect())


def test_each_stage_by_its_own_input(spark, folder):
    begun = sorted((d or 0, (t or "")[:12]) for d, t, _ in TEXTS)
    without = lambda *gone: [r for r in begun if r[0] not in gone]
    assert kept(P.known_language, spark, TEXTS, folder) == without(3, 4)
    once = without(6)
    once.remove((2, LONG[:12]))
    assert kept(P.without_exact_copies, spark, TEXTS, folder) == once
    near = [r for r in once if r != (0, LONG[:12])]
    assert kept(P.without_near_copies, spark, TEXTS, folder) == near
    assert kept(P.without_benchmark_passages, spark, TEXTS, folder) == without(5)


def test_every_stage_without_documents(spark, folder):
    for _, stage in P.STAGES:
        assert stage(spark, documents(spark, []), folder).count() == 0


def test_whole_run_with_a_table_loaded_twice(spark, folder):
    documents(spark, TEXTS + TEXTS).write.parquet(f"{folder}/documents.parquet")
    found = P.run(spark, folder)
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 2, 7]
    assert found.where(F.col("decoded").contains("no id but")).count() == 1


def test_naming_languages_does_not_shuffle_the_texts(spark, folder):
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    found = P.known_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
