"""In-memory records as a distributed, SQL-visible table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# People as a reflected bean would expose them: columns in alphabetical order.
PERSON_SCHEMA = T.StructType(
    [T.StructField("age", T.IntegerType(), nullable=False), T.StructField("name", T.StringType())]
)


def records_table(spark: SparkSession, rows: Iterable, schema: T.StructType = PERSON_SCHEMA, view: str | None = None) -> DataFrame:
    """Distribute a small local list of rows and optionally register a view.

    Meant for small lookup data and tests; large inputs belong in files.
    """
    df = spark.createDataFrame(list(rows), schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def register_table(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` for SQL under ``view`` and return it."""
    df.createOrReplaceTempView(view)
    return df
