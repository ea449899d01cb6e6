"""Search-index documents as bulk requests.

Documents are turned into the bulk format (one action line, one document
line) inside the JVM. They are either written as files, one folder per
batch, or handed partition by partition to a transport that sends them in
chunks. Stable document ids make replays overwrite instead of duplicating.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, id_col: str | None = "doc_id", doc_col: str = "document") -> DataFrame:
    """Two-line bulk entries (action, then document) as column ``value``."""
    meta = [F.lit(index).alias("_index")]
    if id_col is not None:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col(doc_col)).alias("value"))


def write_bulk_files(docs: DataFrame, path: str, index: str, id_col: str | None = "doc_id", doc_col: str = "document") -> None:
    """Write bulk request files to ``path``, replacing what was there.

    Writing the same batch to the same path again replaces it, so a replayed
    batch leaves one copy.
    """
    bulk_lines(docs, index, id_col, doc_col).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_bulk_files(spark, path: str) -> DataFrame:
    """Read bulk files back as ``(doc_id, document)`` pairs.

    Document lines are JSON, so a raw line break never occurs inside one and
    every entry starts with a line beginning ``{"index":``. Splitting the
    text there yields one record per entry, holding both of its lines.
    Partition columns of the folder layout (such as ``batch_id``) are kept.
    """
    entries = spark.read.option("lineSep", '\n{"index":').text(path)
    pattern = r'(?s)\A(?:\{"index":)?\{[^\n]*?"_id":"((?:[^"\\]|\\.)*)"[^\n]*\n(.*?)\n?\z'
    extra = [c for c in entries.columns if c != "value"]
    return entries.select(
        F.regexp_extract("value", pattern, 1).alias("doc_id"),
        F.regexp_extract("value", pattern, 2).alias("document"),
        *extra,
    )


Transport = Callable[[list[str]], list[bool]]


def retrying(send: Transport, retries: int = 3, backoff_s: float = 0.5) -> Transport:
    """Retry a transport call with exponential back-off; re-raise when exhausted."""

    def call(entries: list[str]) -> list[bool]:
        for attempt in range(retries + 1):
            try:
                return send(entries)
            except Exception as err:  # retried; the last failure is raised
                if attempt == retries:
                    raise RuntimeError(f"bulk delivery failed after {retries + 1} attempts") from err
                time.sleep(backoff_s * (2**attempt))
        return []

    return call


def http_bulk_transport(url: str, retries: int = 3, backoff_s: float = 0.5, timeout_s: float = 30.0) -> Transport:
    """A transport that POSTs chunks to a ``_bulk`` endpoint with retries.

    Returns one acknowledgement per document: true when the cluster
    reported no error for it.
    """

    def send(entries: list[str]) -> list[bool]:
        body = ("\n".join(entries) + "\n").encode("utf-8")
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            reply = json.loads(resp.read().decode("utf-8"))
        return [not next(iter(item.values())).get("error") for item in reply.get("items", [])]

    return retrying(send, retries, backoff_s)


def deliver_partitions(docs: DataFrame, index: str, transport: Transport, batch_size: int = 500, id_col: str | None = "doc_id", doc_col: str = "document") -> DataFrame:
    """Send each partition's bulk entries through ``transport`` in chunks.

    Runs on the executors; the driver only receives one row per chunk:
    ``(documents, acknowledged)``. ``batch_size`` entries are flushed per
    request.
    """
    entries = bulk_lines(docs, index, id_col, doc_col)

    def run(batches: Iterable):
        import pandas as pd

        pending: list[str] = []
        for pdf in batches:
            for value in pdf["value"]:
                pending.append(value)
                if len(pending) >= batch_size:
                    acks = transport(pending)
                    yield pd.DataFrame({"documents": [len(pending)], "acknowledged": [sum(acks)]})
                    pending = []
        if pending:
            acks = transport(pending)
            yield pd.DataFrame({"documents": [len(pending)], "acknowledged": [sum(acks)]})

    return entries.mapInPandas(run, "documents long, acknowledged long")


def index_sink(
    docs: DataFrame,
    index: str,
    path: str | None = None,
    transport: Transport | None = None,
    batch_size: int = 500,
    id_col: str | None = "doc_id",
    doc_col: str = "document",
):
    """Deliver documents to one index, as bulk files or through a transport.

    With ``path`` the bulk entries are written there (replacing a previous
    write). With ``transport`` each partition is sent in chunks of
    ``batch_size`` and the per-chunk acknowledgement counts are returned.
    Without ``id_col`` the cluster assigns ids and replays duplicate.
    """
    if (path is None) == (transport is None):
        raise ValueError("give exactly one of path or transport")
    if path is not None:
        write_bulk_files(docs, path, index, id_col, doc_col)
        return None
    return deliver_partitions(docs, index, transport, batch_size, id_col, doc_col)
