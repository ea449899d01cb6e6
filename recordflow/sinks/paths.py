"""Path checks through Spark's Hadoop file system layer (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_parquet_or_empty(spark: SparkSession, path: str, schema):
    """Read a Parquet output with its known schema; empty when nothing was written.

    A job whose input was empty may leave no data files (or no folder), in
    which case the schema cannot be inferred from the files.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
