"""Small summaries of large sets that can be stored and combined later.

A summary holds the smallest hashes of a set's values. As hashes are spread
evenly, how far the largest of them reaches tells how many different values
there are. The smallest hashes of a union are among those of its parts, so
summaries combine in any order to the one that the union itself would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a summary: estimates are off by 1.6% on average, and smaller sets are counted exactly.
SUMMARY_SIZE = 4096


def _smallest(hashes: DataFrame, key: str, size: int) -> DataFrame:
    """The ``size`` smallest different ``hash`` values of each key."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last()))
    return hashes.select(key, "hash").distinct().withColumn("_rank", rank).where(F.col("_rank") <= size)


def value_summaries(df: DataFrame, key: str, values: Column, size: int = SUMMARY_SIZE) -> DataFrame:
    """``(key, hashes)``: a summary for each key of all its rows' ``values``, an array column.

    Keys whose rows have no values get an empty summary.
    """
    hashed = df.select(key, F.explode(values).alias("value")).select(key, F.xxhash64("value").alias("hash"))
    found = _smallest(hashed, key, size).groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
    keys = df.select(key).distinct()
    return keys.join(found, key, "left").select(key, F.coalesce("hashes", F.array().cast("array<long>")).alias("hashes"))


def distinct_in_sets(summaries: DataFrame, members: DataFrame, key: str, group: str, out: str, size: int = SUMMARY_SIZE) -> DataFrame:
    """``(group, out)``: about how many different values the keys of each group have together.

    ``members`` lists the keys of every group, each once. Only summaries are read.
    """
    met = members.join(summaries, key).select(group, F.explode_outer("hashes").alias("hash"))
    merged = _smallest(met, group, size).groupBy(group).agg(F.count("hash").alias("_n"), F.max("hash").alias("_last"))
    # Hashes run from -2^63 to 2^63.
    reached = (F.col("_last").cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    estimate = F.when(F.col("_n") < size, F.col("_n")).otherwise(F.round((size - 1) / reached))
    return merged.select(group, estimate.cast("bigint").alias(out))
