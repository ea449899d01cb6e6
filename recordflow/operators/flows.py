"""JSON flow messages: decoding, distinct pairs, metrics and publishing.

A flow message is a topic record whose value should be a JSON object with
``flowId`` and ``requestTime`` members. ``(topic_partition, msg_offset)``
identifies a record; redelivered copies are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.json import decode_number_fields, decode_text_fields, is_single_object, member_types
from recordflow.operators.events import metric_records
from recordflow.operators.ordering import prefix_before, split_frequent
from recordflow.workspace import cut_lineage

FLOW_FIELDS = ("flowId", "requestTime")
RECORD_KEY = ("topic_partition", "msg_offset")


def decode_json(df: DataFrame, col: str = "value", fields: Sequence[str] = FLOW_FIELDS, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the named members as text columns plus a ``corrupt`` flag."""
    keep = list(df.columns if keep is None else keep)
    decoded = decode_text_fields(col, fields)
    return df.select(*keep, *[decoded[f].alias(f) for f in fields], decoded["corrupt"].alias("corrupt"))


def good_messages(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose value is a single JSON object (decoded text fields added)."""
    return decode_json(df, col).where(~F.col("corrupt")).drop("corrupt")


def bad_messages(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose value is null or not a single JSON object."""
    return decode_json(df, col, keep=df.columns).where(F.col("corrupt")).select(*df.columns)


def flow_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """Each distinct ``(flowId, requestTime)`` text pair once; null equals null."""
    return good_messages(df.select(col), col).select(*FLOW_FIELDS).distinct()


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per record; redelivered copies, which are equal in all columns, collapse."""
    return df.distinct()


def first_seen(df: DataFrame, col: str = "value", ts: str = "ts") -> DataFrame:
    """Per distinct pair: the earliest record time and the number of records.

    Messages are decoded where they are read, so only the short decoded
    fields are shuffled. Redelivered copies collapse in a first aggregation
    keyed by pair and record; the second, keyed by pair alone, is combined
    map-side, so a pair carried by a large share of records stays cheap.
    """
    good = good_messages(df.select(*RECORD_KEY, ts, col), col)
    per_record = good.groupBy(*FLOW_FIELDS, *RECORD_KEY).agg(F.min(ts).alias("_ts"))
    return per_record.groupBy(*FLOW_FIELDS).agg(
        F.min("_ts").alias("first_ts"), F.count(F.lit(1)).alias("occurrences")
    )


def numeric_flows(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose value is a JSON object with a numeric ``flowId``.

    Adds ``flowId`` and ``requestTime`` as doubles; ``requestTime`` is null
    unless it is a JSON number.
    """
    nums = decode_number_fields(col, FLOW_FIELDS)
    return (
        df.withColumn("_nums", nums)
        .where(is_single_object(col) & F.col("_nums.flowId").isNotNull())
        .withColumns({f: F.col(f"_nums.{f}") for f in FLOW_FIELDS})
        .drop("_nums")
    )


def finite_flows(df: DataFrame, col: str = "value") -> DataFrame:
    """Like :func:`numeric_flows`, without the numbers beyond the range of doubles.

    Rows with such a ``flowId`` are left out; such a ``requestTime`` is null.
    Both zeros are one number.
    """
    finite = {f: F.when(F.abs(f) < float("inf"), F.col(f) + F.lit(0.0)) for f in FLOW_FIELDS}
    return numeric_flows(df, col).withColumns(finite).where("flowId is not null")


def request_profile(df: DataFrame, col: str = "value") -> DataFrame:
    """Number, smallest, average, exact median and 95th percentile, and largest request time per flow.

    Most flows are ranked by request time in one task each. The times of
    frequent flows are counted per flow and value; the number of records before
    each value, in order of flow and value, then tells its rank within the
    flow, so that no task needs all their records. Redelivered copies count once.
    """
    records = finite_flows(df.select(*RECORD_KEY, col), col).where("requestTime is not null")
    frequent, others = split_frequent(cut_lineage(records.select(*RECORD_KEY, *FLOW_FIELDS)), "flowId")

    counts = frequent.distinct().groupBy(*FLOW_FIELDS).agg(F.count("*").alias("n"))
    spread = cut_lineage(prefix_before(counts, list(FLOW_FIELDS), "n", "before"))
    per_flow = spread.groupBy("flowId").agg(F.sum("n").alias("records"), F.min("before").alias("first"))
    # Frequent flows are fewer than partitions.
    placed = spread.join(F.broadcast(per_flow), "flowId").withColumn("rank", F.col("before") - F.col("first") + F.col("n"))

    flow = Window.partitionBy("flowId")
    in_order = flow.orderBy("requestTime", *RECORD_KEY)
    # Copies of a record have the same rank.
    ranked = others.withColumn("rank", F.dense_rank().over(in_order)).withColumns(
        {"before": F.lag("rank", 1, 0).over(in_order), "records": F.max("rank").over(flow)}
    )
    return _ranked_profile(placed).unionByName(_ranked_profile(ranked.where("rank > before").withColumn("n", F.lit(1))))


def _ranked_profile(times: DataFrame) -> DataFrame:
    """The profile of flows from their times: ``n`` records each, the last at ``rank`` of the flow's ``records``."""

    def percentile(share: int) -> Column:
        return F.min(F.when(100 * F.col("rank").cast("long") >= share * F.col("records").cast("long"), F.col("requestTime")))

    mean = F.sum(F.col("requestTime") * F.col("n")) / F.sum("n")
    return times.groupBy("flowId").agg(
        F.sum("n").alias("records"), F.min("requestTime").alias("min_time"), mean.alias("mean_time"),
        percentile(50).alias("median_time"), percentile(95).alias("p95_time"), F.max("requestTime").alias("max_time"),
    )


def latest_flows(df: DataFrame, col: str = "value") -> DataFrame:
    """The latest record of every flow: the greatest time, then partition, then offset."""
    latest = F.max(F.struct("ts", *RECORD_KEY, "requestTime")).alias("latest")
    found = finite_flows(df.select(*RECORD_KEY, "ts", col), col).groupBy("flowId").agg(latest)
    return found.select("flowId", "latest.requestTime", "latest.ts", *(f"latest.{c}" for c in RECORD_KEY))


def _fields_map():
    entries = F.create_map(
        F.lit("flowId"), F.col("flowId"), F.lit("requestTime"), F.col("requestTime")
    )
    return F.map_filter(entries, lambda k, v: v.isNotNull())


def flow_metric_points(df: DataFrame, name: str = "mem", col: str = "value", ts: str = "ts") -> DataFrame:
    """Metric points from numeric flows: fields map the numbers as doubles."""
    points = metric_records(numeric_flows(df, col), name, ts, _fields_map())
    return points.select(*RECORD_KEY, "name", "timestamp", "fields", "tags")


def metric_messages(df: DataFrame, name: str = "mem", col: str = "value", ts: str = "ts") -> DataFrame:
    """Full metric points as JSON text, naming their source record."""
    points = flow_metric_points(df, name, col, ts)
    return points.select(
        F.col("topic_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.to_json(F.struct("name", "timestamp", "fields", "tags")).alias("value"),
    )


def field_messages(df: DataFrame, col: str = "value") -> DataFrame:
    """The flow's field map as flat JSON with no key; missing numbers omitted."""
    flows = numeric_flows(df, col)
    return flows.select(
        F.col("topic_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(F.struct(*FLOW_FIELDS)).alias("value"),
    )


def index_documents(df: DataFrame, id_col: Column | str, col: str = "value") -> DataFrame:
    """``(doc_id, document)`` with document ``{"data": <raw message>}``.

    A null message becomes JSON null, so every record yields a document.
    """
    doc_id = F.col(id_col) if isinstance(id_col, str) else id_col
    doc = F.to_json(F.struct(F.col(col).alias("data")), {"ignoreNullFields": "false"})
    return df.select(doc_id.alias("doc_id"), doc.alias("document"))


def record_doc_id():
    """``partition-offset`` as a stable document id."""
    return F.concat_ws("-", F.col("topic_partition").cast("string"), F.col("msg_offset").cast("string"))


def encode_json(df: DataFrame, columns: Sequence[str], out: str = "value", keep_nulls: bool = False) -> DataFrame:
    """JSON text of the named columns as one object per row.

    Null members are left out unless ``keep_nulls``.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return df.withColumn(out, F.to_json(F.struct(*[F.col(c) for c in columns]), options))


def schema_profile(df: DataFrame, col: str = "value") -> DataFrame:
    """``(path, type, records, first_ts, last_ts)`` for every member that the messages have.

    Messages have few different shapes, so records are counted by their whole
    list of members before it is taken apart. Redelivered copies count once.
    """
    # Other text is never handed to the parser.
    objects = df.select(*RECORD_KEY, "ts", F.when(is_single_object(col), F.col(col)).alias("object")).where("object is not null")
    shapes = objects.select(*RECORD_KEY, "ts", member_types("object").alias("members"))
    records = shapes.groupBy(*RECORD_KEY, "members").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    counted = {"first_ts": F.min("first_ts"), "last_ts": F.max("last_ts")}
    counts = records.groupBy("members").agg(F.count("*").alias("records"), *(c.alias(n) for n, c in counted.items()))
    members = counts.select(F.explode("members").alias("member"), "records", *counted)
    parts = {"path": "substr(member, instr(member, '/'))", "type": "substr(member, 1, instr(member, '/') - 1)"}
    named = members.select(*(F.expr(e).alias(n) for n, e in parts.items()), "records", *counted)
    return named.groupBy("path", "type").agg(F.sum("records").alias("records"), *(c.alias(n) for n, c in counted.items()))
