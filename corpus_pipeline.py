"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes the session, the documents that
the stage before it kept, and the folder of the tables, and returns a table
that is written as Parquet and read again by the next one. All but the last
return the columns of ``documents``, extra ones included. An empty table passes
through every stage. Rows without a ``doc_id`` can't be told apart and are left
out; rows that repeat one stay or go together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import jobs, language, mixing, packing, simhash, substrings
from recordflow.llm.text import saved, updated
from recordflow.plans.tables import table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with the language their text shows.

    Texts that are null or have no letters are rejected. If no document has a
    language to learn from, the others stay as they are.
    """
    model = language.train(docs)
    if model is None:
        return updated(docs, docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").distinct())
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    languages = found.groupBy("doc_id").agg(F.first("lang_pred").alias("lang_pred"))
    return updated(docs, languages, lang=F.col("f.lang_pred"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return updated(docs, kept)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has."""
    kept = substrings.without_repeats(docs).groupBy("doc_id").agg(F.first("kept_text").alias("kept_text"))
    return updated(docs, kept, text=F.col("f.kept_text"), n_chars=F.length("f.kept_text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    mixed = mixing.repeated(docs, mixing.mix(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences."""
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_similar),
    ("repeated passage removal", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
