"""Message topics: a broker when its connector is installed, files otherwise.

With ``fmt="kafka"`` the options are the Kafka source options
(``kafka.bootstrap.servers``, ``subscribe``, ...). Any other format reads
message dumps with the topic record schema below, so the same jobs run
against a broker or against files landed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import decode_text_fields

# A topic record as a consumer sees it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def topic_source(spark: SparkSession, fmt: str = "kafka", path: str | None = None, streaming: bool = True, **options: str) -> DataFrame:
    """Records of a topic as ``RECORD_SCHEMA`` rows, as a stream or a batch."""
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        r = reader.format("kafka")
        for k, v in options.items():
            r = r.option(k, v)
        return _from_kafka(r.load())
    r = reader.format(fmt).schema(RECORD_SCHEMA)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path) if path else r.load()


def json_topic_table(records: DataFrame, name: str, fields=("flowId", "requestTime"), keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Register the topic's JSON messages as a named table of text columns.

    Messages that are not JSON objects are left out (see the quarantine
    jobs for them). The view answers SQL on batch and streaming input.
    """
    decoded = decode_text_fields("value", fields)
    table = records.select(*keep, *[decoded[f].alias(f) for f in fields], decoded["corrupt"].alias("_bad"))
    table = table.where(~F.col("_bad")).drop("_bad")
    table.createOrReplaceTempView(name)
    return table
