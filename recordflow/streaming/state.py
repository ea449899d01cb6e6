"""Batch-keyed outputs: per-batch folders that a replay overwrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write a batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))


SNAPSHOT_DIR = "_snapshot"
# Snapshots are stored in so many parts by the hash of their first key.
PART_COL = "_part"
SNAPSHOT_PARTS = 64


def _part(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(keys[0]), F.lit(SNAPSHOT_PARTS)).cast("int")


def upsert_log(
    path: str, keys: Sequence[str] | None = None, values: Sequence[str] | None = None, compact_every: int = 50
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function logging each batch's updated rows.

    With ``keys`` and ``values``, every ``compact_every`` batches the latest
    value of every key is also saved as a snapshot, so reading the state
    touches one snapshot and the batches after it rather than the whole log.
    Snapshots are named by batch id, so a replayed batch rewrites its own, and
    stored by the hash of the first key, so that a few keys are found in a few parts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if keys and values and compact_every and (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            state = latest_per_key(spark, path, keys, values, upto=batch_id)
            parted = state.withColumn(PART_COL, _part(keys)).hint("rebalance", PART_COL)
            parted.write.mode("overwrite").partitionBy(PART_COL).parquet(f"{path.rstrip('/')}/{SNAPSHOT_DIR}/upto={batch_id}")

    return write


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches written to the end; a crash may leave others half-written."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH_COL}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or ())


def read_batches(spark: SparkSession, path: str, schema: str | None = None, after: int = -1) -> DataFrame:
    """The finished batches of a batch-keyed output, with ``batch_id``.

    ``schema`` is needed where no batch may have finished yet; the result is
    then empty. Batches up to ``after`` are left out.
    """
    ids = [i for i in finished_batches(spark, path) if i > after]
    if not ids:
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} int")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} int")
    return reader.parquet(*[batch_path(path, i) for i in ids])


def _latest_snapshot(spark: SparkSession, path: str, upto: int | None) -> int | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SNAPSHOT_DIR}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len("upto="):]))
    ids = [i for i in ids if upto is None or i < upto]
    return max(ids) if ids else None


def latest_per_key(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    upto: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """The newest logged values of every key of an upsert log.

    Starts from the newest complete snapshot (before ``upto`` when given)
    and applies only the batches logged up to ``upto`` after it. ``only``
    (a DataFrame of keys, or of the first of them) restricts the result to
    those keys before any aggregation, and the snapshot to the parts that hold them.
    """
    snap = _latest_snapshot(spark, path, upto)
    schema = None
    if snap is not None:
        base = spark.read.parquet(f"{path.rstrip('/')}/{SNAPSHOT_DIR}/upto={snap}")
        if only is not None:
            parts = [row[0] for row in only.select(_part(keys)).distinct().collect()]  # at most SNAPSHOT_PARTS
            base = base.where(F.col(PART_COL).isin(parts))
        base = base.select(*keys, *values)
        schema = ", ".join(f"`{name}` {kind}" for name, kind in base.dtypes)
    log = read_batches(spark, path, schema, -1 if snap is None else snap).select(*keys, *values, BATCH_COL)
    if upto is not None:
        log = log.where(F.col(BATCH_COL) <= upto)
    if snap is not None:
        log = log.unionByName(base.withColumn(BATCH_COL, F.lit(snap).cast("int")))
    if only is not None:
        named = [k for k in keys if k in only.columns]
        log = log.join(only.select(*named), named, "left_semi")
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COL)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
