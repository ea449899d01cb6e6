"""Jobs over the number stream and the stand-in tick sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordering import running_sum
from recordflow.operators.relational import in_range, validate_rows
from recordflow.plans.tables import table
from recordflow.sources.ticks import SOURCE_WORDS, event_source, sequence_source, tick_range, word_source

# Numbers in (ACCEPT_LOW, ACCEPT_HIGH] are accepted.
ACCEPT_LOW = 0
ACCEPT_HIGH = 10

TICK_VALIDATION_FLAGS_SQL = "SELECT msg_id, num, coalesce(num > 0 AND num <= 10, false) AS accepted FROM num_ticks"

TICK_RUNNING_TOTAL_BATCH_SQL = """
SELECT msg_id, num, CAST(sum(coalesce(num, 0)) OVER (ORDER BY msg_id, num ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM num_ticks
"""


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "num_ticks").select("msg_id", "num")


def tick_validation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with ``accepted`` when ``0 < num <= 10`` (never null)."""
    return validate_rows(_ticks(spark, folder), in_range("num", ACCEPT_LOW, ACCEPT_HIGH))


def tick_running_total_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of ``num`` in ``msg_id`` order over the whole table."""
    return running_sum(_ticks(spark, folder), "num", "msg_id", "total")


def _count(spark: SparkSession, folder: str, name: str) -> int:
    return table(spark, folder, name).count()


def sequence_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The counting source 1..N, N being the number stream's row count."""
    return sequence_source(tick_range(spark, _count(spark, folder, "num_ticks")))


def random_word_ticks(spark: SparkSession, folder: str, seed: int = 42, words=SOURCE_WORDS) -> DataFrame:
    """One reproducible word per tick 1..N, N being the text line count."""
    return word_source(tick_range(spark, _count(spark, folder, "text_lines")), seed, words)


def greeting_event_ticks(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Reproducible greeting events for ticks 1..N, N being the event count."""
    return event_source(tick_range(spark, _count(spark, folder, "agent_events")), seed)


def tick_acceptance(df: DataFrame) -> DataFrame:
    """Add ``accepted`` for the ``(0, 10]`` rule."""
    return df.withColumn("accepted", in_range("num", ACCEPT_LOW, ACCEPT_HIGH))



TICK_REDELIVERY_REPORT_SQL = """
SELECT count(*) AS messages, CAST(sum(n) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE n > 1) AS redelivered, CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies
FROM (SELECT msg_id, count(*) AS n FROM num_ticks GROUP BY msg_id)
"""


def tick_redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct messages, rows delivered, messages delivered more than
    once, and the most copies of one message. Copies are counted per id
    (combined map-side) before the single summary row."""
    per_id = _ticks(spark, folder).groupBy("msg_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.count_if(F.col("_n") > 1).alias("redelivered"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("max_copies"),
    )
