"""The corpus operators applied to the tables of a folder.

Each job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and works on the whole table.
Vocabularies are read from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import attribution, language, licenses, mixing, packing, quality, rules, sharding, simhash, substrings, vectors
from recordflow.plans.tables import table


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without passages of 50 words that an earlier one has."""
    return substrings.without_repeats(table(spark, sf_dir, "documents")).drop("kept_text")


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every line of every document."""
    return attribution.section_tokens(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.licence_notices(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mixing.mix(table(spark, sf_dir, "documents"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every embedding."""
    return vectors.near_vectors(table(spark, sf_dir, "embeddings"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    documents = table(spark, sf_dir, "documents")
    model = quality.train(documents.where(~held_out(5, 0)), table(spark, sf_dir, "labels").where(~held_out(5, 0)))
    return _with_fold(quality.score(documents, model), 5, 0)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = table(spark, sf_dir, "documents")
    return _with_fold(language.identify(documents, language.train(documents.where(~held_out(3, 1)))), 3, 1)


def _with_fold(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", held_out(folds, fold).alias("held_out"), *scored.columns[1:])


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed quality rules and verdict for every document."""
    entries = rules.ledger(table(spark, sf_dir, "documents"))
    measurements = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return entries.select("doc_id", *measurements, (~rules.passes("base")).alias("base_failed"), rules.passes("v1").alias("kept"), "n_lines", "failures")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    return packing.pack(table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document in a seeded shuffle into 16 equal shards."""
    text = F.coalesce("text", F.lit(""))
    digests = table(spark, sf_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffled(digests, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
