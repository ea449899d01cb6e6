"""Streaming operators: counts, distinct rows, totals, validation, fan-out.

Each function takes a streaming DataFrame and output/checkpoint folders
and returns the started ``StreamingQuery``. State is unbounded (no
watermark): a late or repeated record always counts, as in the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.text import append_suffix
from recordflow.operators.aggregates import distinct_rows, line_counts, word_count
from recordflow.operators.events import with_day
from recordflow.operators.ordering import running_count, running_sum
from recordflow.operators.sessions import burst_units, bursts
from recordflow.sinks.files import merge_new_keys
from recordflow.sinks.index import Transport, deliver_partitions, write_bulk_files
from recordflow.sinks.paths import read_parquet_or_empty
from recordflow.streaming.runner import start
from recordflow.streaming.state import BATCH_COL, finished_batches, latest_per_key, read_batches, upsert_log, write_batch


def stream_counts(
    counts: DataFrame,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    keys: Sequence[str] | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an upsert log.

    ``keys`` are the grouping columns; with them the log is compacted into
    a snapshot every ``compact_every`` batches.
    """
    values = [c for c in counts.columns if keys and c not in keys] if keys else None
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_log(log_path, keys, values, compact_every))
    return start(writer, checkpoint, trigger)


def stream_word_count(stream: DataFrame, col: str, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative ``(word, count)``; each batch logs the words it changed."""
    return stream_counts(word_count(stream, col), log_path, checkpoint, trigger, keys=["word"])


def stream_line_counts(stream: DataFrame, col: str, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative ``(line, count)`` of non-empty lines."""
    return stream_counts(line_counts(stream, col), log_path, checkpoint, trigger, keys=["line"])


def stream_distinct(
    stream: DataFrame, path: str, checkpoint: str, cols: Sequence[str] | None = None, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Each distinct row once, on first sight, into an exactly-once file sink.

    Map columns compare as key/value sets. ``cols`` limits the comparison.
    """
    unique = distinct_rows(stream, cols)
    writer = unique.writeStream.outputMode("append").format(fmt).option("path", path)
    return start(writer, checkpoint, trigger)


def stream_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append rows to an exactly-once file sink, optionally partitioned."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, trigger)


def stream_dated(stream: DataFrame, ts_col: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows under ``dt=yyyy-MM-dd`` folders by the UTC date of ``ts_col``.

    A day's rows are brought together over as many tasks as their size asks
    for. Within a day each batch has its own folder, which a replay replaces.
    """

    def archive(batch: DataFrame, batch_id: int) -> None:
        dated = with_day(batch, ts_col, "dt").withColumn(BATCH_COL, F.lit(batch_id)).hint("rebalance", "dt")
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", BATCH_COL).parquet(path)

    return start(stream.writeStream.foreachBatch(archive), checkpoint, trigger)


def stream_total(stream: DataFrame, value: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The global ``total`` of ``value`` and the row count ``messages``.

    Complete mode: after every batch the one-row result replaces the output.
    """
    totals = stream.agg(
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("messages"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(replace)
    return start(writer, checkpoint, trigger)


def stream_validate(
    stream: DataFrame,
    predicate: Column,
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
    key: Sequence[str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Split messages into accepted and rejected outputs keyed by batch.

    With ``key`` a redelivered message (same key) is passed on only once.
    A replayed batch overwrites its own two folders.
    """
    flagged = stream.withColumn("_ok", F.coalesce(predicate, F.lit(False)))
    if key:
        flagged = flagged.dropDuplicates(list(key))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("_ok")).drop("_ok"), accepted_path, batch_id)
        write_batch(batch.where(~F.col("_ok")).drop("_ok"), rejected_path, batch_id)
        batch.unpersist()

    return start(flagged.writeStream.foreachBatch(split), checkpoint, trigger)


def stream_suffix_chain(stream: DataFrame, col: str, suffixes: Sequence[str]) -> DataFrame:
    """Stateless stages, one per suffix, applied in order."""

    def stage(suffix: str) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df.withColumn(col, append_suffix(col, suffix))

    out = stream
    for suffix in suffixes:
        out = out.transform(stage(suffix))
    return out


def stream_fan_out(branches: Sequence[Callable[[], StreamingQuery]]) -> list[StreamingQuery]:
    """Start several branches over one source, each with its own checkpoint."""
    return [branch() for branch in branches]


def stream_index(docs: DataFrame, path: str, index: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Bulk-index ``(doc_id, document)`` per batch; a replay rewrites its folder."""

    def bulk(batch: DataFrame, batch_id: int) -> None:
        write_bulk_files(batch, f"{path.rstrip('/')}/batch_id={batch_id}", index)

    return start(docs.writeStream.foreachBatch(bulk), checkpoint, trigger)


def stream_deliver(
    docs: DataFrame,
    index: str,
    transport: Transport,
    acks_path: str,
    checkpoint: str,
    batch_size: int = 500,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliver ``(doc_id, document)`` rows live through ``transport``.

    Each micro-batch is sent from the executors in chunks of ``batch_size``
    (the flush size); the per-batch document and acknowledgement counts are
    recorded under ``acks_path`` by batch id. If any document stays
    unacknowledged the batch fails and is not committed, so a restart sends
    it again; stable document ids make the resend overwrite.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        acks = deliver_partitions(batch, index, transport, batch_size).agg(
            F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents"),
            F.coalesce(F.sum("acknowledged"), F.lit(0)).cast("bigint").alias("acknowledged"),
        ).persist()
        row = acks.first()
        write_batch(acks, acks_path, batch_id)
        acks.unpersist()
        if row["documents"] != row["acknowledged"]:
            raise RuntimeError(
                f"batch {batch_id}: {row['documents'] - row['acknowledged']} documents not acknowledged"
            )

    return start(docs.writeStream.foreachBatch(deliver), checkpoint, trigger)


def stream_merge(
    stream: DataFrame,
    target: str,
    keys: Sequence[str],
    checkpoint: str,
    partition_col: str | None = None,
    ordered_col: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge each batch into a keyed table: only new keys are appended."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_keys(batch.sparkSession, batch, target, keys, partition_col, ordered_col)

    return start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


def stream_bursts(
    failures: Callable[[DataFrame], DataFrame],
    stream: DataFrame,
    key: str,
    at: str,
    row_id: str,
    count: int,
    span_s: int,
    rows_path: str,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Log where ``count`` failures of a key lie within ``span_s``, corrected by late ones.

    ``failures`` picks the failures of a batch. They are kept under
    ``rows_path`` by day, and the units of time around them are looked at anew,
    reading only the days that they touch. The log has the latest alerts of each
    key and unit, so alerts that a late row makes wrong are replaced.
    """
    day_s = 86_400
    save = upsert_log(log_path, [key, "unit"], ["alerts"])

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = failures(batch).select(key, at, row_id)
        day = F.floor(F.unix_seconds(at) / F.lit(day_s)).cast("int")
        dated = found.withColumn("day", day).withColumn(BATCH_COL, F.lit(batch_id))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", BATCH_COL).parquet(rows_path)
        kept = read_parquet_or_empty(spark, rows_path, dated.schema)
        touched = burst_units(kept.where(F.col(BATCH_COL) == batch_id), at, span_s).select(key, "unit").distinct().persist()
        # Days from the start of the unit two before to the end of the unit itself.
        first, last = (F.floor((F.col("unit") + shift) * span_s / day_s) for shift in (-2, 1))
        days = touched.select(F.explode(F.sequence(first, last)).alias("day")).distinct()
        near = kept.where(F.col("day").isin([row.day for row in days.collect()]))
        listed = burst_units(near, at, span_s).join(touched, [key, "unit"], "left_semi")
        save(bursts(listed, key, at, row_id, count, span_s), batch_id)
        touched.unpersist()

    return start(stream.writeStream.foreachBatch(watch), checkpoint, trigger)


def stream_relay(
    records: DataFrame,
    publish: Callable[[DataFrame, int], None],
    partition_col: str,
    offset_col: str,
    positions_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pass each record of a topic on once and log how far its partitions were read.

    ``publish`` gets the records of a batch that no earlier batch had. The log
    has the number of records, the first offset and the one to read next.
    """

    def relay(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        publish(batch, batch_id)
        positions = batch.groupBy(partition_col).agg(
            F.count(F.lit(1)).alias("records"), F.min(offset_col).alias("first_offset"), (F.max(offset_col) + 1).alias("next_offset")
        )
        write_batch(positions, positions_path, batch_id)
        batch.unpersist()

    unique = records.dropDuplicates([partition_col, offset_col])
    return start(unique.writeStream.foreachBatch(relay), checkpoint, trigger)


def stream_running_sum(
    stream: DataFrame,
    value: str,
    order_by: str,
    out_path: str,
    carry_path: str,
    checkpoint: str,
    extra: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running total across batches, ``order_by`` order within each batch.

    Each batch's totals are computed in parallel (see
    :func:`recordflow.operators.ordering.running_sum`) and offset by the
    total carried from the previous batch. The carry is stored per batch id,
    so a replayed batch reads the same carry and writes the same totals.
    ``extra`` receives the batch's result for further outputs.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = read_batches(spark, carry_path, "total bigint").where(F.col("batch_id") < batch_id)
        carry = int(prior.agg(F.max_by("total", "batch_id")).first()[0] or 0)
        totals = running_sum(batch.select(order_by, value), value, order_by, "total")
        totals = totals.withColumn("total", (F.col("total") + F.lit(carry)).cast("bigint")).persist()
        write_batch(totals, out_path, batch_id)
        batch_sum = totals.agg(F.coalesce(F.sum(F.coalesce(F.col(value), F.lit(0))), F.lit(0))).first()[0]
        write_batch(spark.createDataFrame([(carry + int(batch_sum),)], "total bigint"), carry_path, batch_id)
        if extra is not None:
            extra(totals, batch_id)
        totals.unpersist()

    return start(stream.writeStream.foreachBatch(process), checkpoint, trigger)


def stream_running_count(
    stream: DataFrame,
    key: str,
    order_cols: Sequence[str],
    path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """For every row, the occurrences of its key so far, kept across restarts.

    Each micro-batch is numbered in ``order_cols`` order with the ranged
    running count (a frequent key is split over many small windows, never
    gathered into one task) and offset by the key's count carried from
    earlier batches. Carried counts live in a batch-keyed log under
    ``state_path`` (compacted every ``compact_every`` batches) and only the
    keys present in a batch are read, so a replayed batch reads the same
    carry and rewrites the same rows. Batches must arrive in order.
    """
    order_cols = list(order_cols)
    save_state = upsert_log(state_path, [key], ["count"], compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(key, *order_cols).persist()
        present = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        if finished_batches(spark, state_path):
            carried = latest_per_key(spark, state_path, [key], ["count"], upto=batch_id - 1, only=present)
            carried = carried.select(key, F.col("count").alias("_carry"))
        else:
            empty = T.StructType([rows.schema[key], T.StructField("_carry", T.LongType())])
            carried = spark.createDataFrame([], empty)
        numbered = running_count(rows, key, order_cols, "_within")
        out = numbered.join(carried, key, "left").select(
            *order_cols, key, (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_within")).cast("bigint").alias("count")
        )
        write_batch(out, path, batch_id)
        totals = present.join(carried, key, "left").select(
            key, (F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_n")).cast("bigint").alias("count")
        )
        save_state(totals, batch_id)
        rows.unpersist()

    return start(stream.writeStream.foreachBatch(process), checkpoint, trigger)
