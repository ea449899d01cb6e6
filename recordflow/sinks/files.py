"""Dated archives, draining sinks and keyed merges into file tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.times import utc_date, utc_wall_time
from recordflow.sinks.paths import read_parquet_or_empty


DEFAULT_DAY_PATTERN = "yyyy-MM-dd"


def utc_folder_value(ts_col: str, pattern: str = DEFAULT_DAY_PATTERN):
    """The folder value of each row: its UTC date, or UTC time in ``pattern``."""
    if pattern == DEFAULT_DAY_PATTERN:
        return utc_date(ts_col)
    if "Y" in pattern:
        raise ValueError("use 'yyyy' (calendar year), not week-based 'YYYY'")
    return F.date_format(utc_wall_time(ts_col), pattern)


def dated_file_sink(
    df: DataFrame,
    path: str | None,
    ts_col: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    pattern: str = DEFAULT_DAY_PATTERN,
) -> None:
    """Write rows under ``dt=<value>`` folders by the UTC time of ``ts_col``.

    The default pattern gives ``dt=yyyy-MM-dd`` folders that read back as a
    date column; other patterns (``yyyy-MM-dd-HH`` for hourly folders) read
    back as text. The target path is required. Rows are brought together by
    folder first, large ones over several tasks, so that a folder gets few files.
    """
    if not path:
        raise ValueError("dated_file_sink needs a target path")
    out = df.withColumn("dt", utc_folder_value(ts_col, pattern))
    out.hint("rebalance", "dt").write.mode(mode).partitionBy("dt").format(fmt).save(path)


def drain_sink(df: DataFrame) -> None:
    """Run the plan for its effects (and observed metrics), keeping nothing."""
    df.write.format("noop").mode("overwrite").save()


def merge_new_keys(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    keys: Sequence[str],
    partition_col: str | None = None,
    ordered_col: str | None = None,
) -> int:
    """Upsert-by-insert: append rows whose key is not yet in the target.

    Rows of one key are copies, equal in all columns, and collapse first. The
    target is a Parquet folder, partitioned by ``partition_col`` when given; it
    may be missing or empty. When keys grow within a partition (like topic
    offsets), ``ordered_col`` limits the existing keys that are compared to
    those at or above the batch's smallest value per partition, and folders of
    partitions that the batch lacks aren't read. Running the same merge twice
    adds nothing the second time. Returns the number of rows appended.
    """
    keys = list(keys)
    # The batch feeds both the smallest values and the anti join.
    batch = rows.distinct().persist()
    try:
        existing = read_parquet_or_empty(spark, target, rows.schema).select(*keys)
        if partition_col is not None and ordered_col is not None:
            floors = batch.groupBy(partition_col).agg(F.min(ordered_col).alias("_floor"))
            existing = existing.join(floors, partition_col).where(F.col(ordered_col) >= F.col("_floor")).select(*keys)
        fresh = batch.join(existing, keys, "left_anti")
        # The appended row count is observed during the write itself.
        appended = Observation("merged_rows")
        writer = fresh.observe(appended, F.count(F.lit(1)).alias("rows")).write.mode("append")
        if partition_col is not None:
            writer = writer.partitionBy(partition_col)
        writer.parquet(target)
        return int(appended.get["rows"])
    finally:
        batch.unpersist()
