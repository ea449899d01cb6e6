"""Table names and readers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.files import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return read_table(spark, folder, name)
