"""Key/value text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kv_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key<TAB>value`` text lines as column ``value``."""
    return df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("value"))


def kv_text_sink(df: DataFrame, path: str, key: str, value: str, sort: bool = True) -> None:
    """Write ``key<TAB>value`` lines, ascending by key, to a new folder.

    The sort is a distributed range sort: part files are in key order and
    each is sorted. Fails if ``path`` already exists.
    """
    out = df.orderBy(F.col(key).asc()) if sort else df
    kv_lines(out, key, value).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_kv_text(spark: SparkSession, path: str, key: str, value: str, key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back; the last tab separates the value."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)\A(.*)\t([^\t]*)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).cast(key_type).alias(key),
        F.regexp_extract("value", pattern, 2).cast(value_type).alias(value),
    )
