"""Corpus jobs over a data folder: each function takes ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``benchmark.parquet`` (``item_id``, ``text``) and ``embeddings.parquet``
(``vec_id``, ``embedding``, ``label``). Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeaudit.llm import (
    credentials,
    exact_copies,
    leaked_items,
    lexical_search,
    near_copies,
    pieces,
    repeated_passages,
    source_mix,
    token_counts,
    vector_codes,
    word_language,
)
from changeaudit.session import read_table

#: The merge-type vocabulary in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"


def piece_vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which one of each group stays."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents, decode them again, and digest both, to verify a tokenized corpus."""
    return pieces.token_digests(read_table(spark, data_dir, "documents"), piece_vocabulary())


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages that stand more than once in the corpus out of all documents."""
    return repeated_passages.cut_digests(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, to keep test questions out of training data."""
    return leaked_items.item_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a third of them (``held_out``)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = word_language.learn_languages(docs.where(~held_out))
    return word_language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under a unigram vocabulary, to size a training run."""
    vocabulary = token_counts.UnigramVocabulary.from_ranks(piece_vocabulary())
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other credentials in all documents, so that none gets into training data."""
    return credentials.find_credentials(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that differ in few words."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def closest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item, to judge by eye what the corpus teaches about it."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when the sources are mixed in fixed shares."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as 16 bytes each, with what that costs in accuracy, by vector and by label."""
    return vector_codes.vector_digests(read_table(spark, data_dir, "embeddings"))
