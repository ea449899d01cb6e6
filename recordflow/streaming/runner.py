"""Starting, running and waiting for streaming queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Process everything available now in as many batches as needed, then stop.
AVAILABLE_NOW = {"availableNow": True}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def every(interval: str) -> dict:
    """A processing-time trigger such as ``every("1 second")``."""
    return {"processingTime": interval}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk).

    Unbounded keyed state (word counts, seen-row sets) outgrows the default
    in-memory store; the provider is fixed by a query's first checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query that keeps offsets and state in ``checkpoint``.

    Started again with the same folder, it goes on after the last committed
    batch. By default it stops when the available input is processed.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        w = w.queryName(name)
    return w.start()


def await_all(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for queries that stop by themselves; raise the first failure."""
    for q in queries:
        finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
        if finished is False:
            q.stop()
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
