"""Counting, maxima and de-duplication.

All of these are hash aggregations: Spark combines partial results inside
each map task before the shuffle, so a key that holds a large share of the
rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import word_tokens
from recordflow.operators.parsing import drop_empty_lines


def line_counts(df: DataFrame, col: str = "value") -> DataFrame:
    """``(line, count)`` for every distinct non-empty line, compared exactly."""
    return (
        drop_empty_lines(df, col)
        .groupBy(F.col(col).alias("line"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def max_per_key(df: DataFrame, key: str, value: str, out: str = "max_value") -> DataFrame:
    """The largest non-null ``value`` per ``key``."""
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.max(value).alias(out))


def explode_words(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word token, with its 1-based position among the line's tokens."""
    return df.select(
        *keep, F.posexplode(word_tokens(col)).alias("token_pos", "word")
    ).withColumn("token_pos", (F.col("token_pos") + 1).cast("int"))


def word_count(df: DataFrame, col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, count)``: occurrences of each lower-cased ASCII word."""
    words = df.select(*by, F.explode(word_tokens(col)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def _comparable(df: DataFrame, col: str):
    """A grouping-friendly stand-in for map columns (sorted entries)."""
    dtype = df.schema[col].dataType.simpleString()
    if dtype.startswith("map<"):
        return F.array_sort(F.map_entries(F.col(col)))
    return F.col(col)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row once; map columns compare as key/value sets.

    ``cols`` restricts the comparison to some columns; all columns are kept.
    """
    cols = list(cols or df.columns)
    keyed = df
    key_names = []
    for i, c in enumerate(cols):
        name = f"_k{i}"
        keyed = keyed.withColumn(name, _comparable(df, c))
        key_names.append(name)
    return keyed.dropDuplicates(key_names).drop(*key_names)


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01, out: str = "distinct") -> DataFrame:
    """One-row HyperLogLog estimate of the number of distinct ``cols`` tuples.

    Nulls are values here: a null-flag per column keeps ``(null, x)`` and
    ``(x, null)`` apart, and an all-null tuple still counts once.
    """
    key = F.struct(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    return df.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(out))


def tokenize_words(df: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One ``word`` row per lower-cased ASCII word token of ``col``."""
    return df.select(*keep, F.explode(word_tokens(col)).alias("word"))
