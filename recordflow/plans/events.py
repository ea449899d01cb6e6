"""Jobs over agent events (string headers and a byte body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.events import body_text, header_value
from recordflow.functions.times import utc_wall_time
from recordflow.operators.events import (
    audit_counts,
    day_summary,
    decode_events,
    drop_header_step,
    event_envelope,
    identity_step,
    intercept,
    observed,
)
from recordflow.plans.tables import table
from recordflow.sinks.files import dated_file_sink, drain_sink
from recordflow.sinks.paths import read_parquet_or_empty
from recordflow.workspace import run_folder

EVENT_ID_COUNTS_SQL = "SELECT headers['id'] AS id, count(*) AS events FROM agent_events GROUP BY 1"

INTERCEPT_AUDIT_COUNTS_SQL = """
SELECT count(*) AS events_in, coalesce(sum(octet_length(body)), 0) AS bytes_in,
       count(*) FILTER (WHERE headers['id'] IS NULL OR headers['id'] <> '99') AS events_out,
       coalesce(sum(octet_length(body)) FILTER (WHERE headers['id'] IS NULL OR headers['id'] <> '99'), 0) AS bytes_out
FROM agent_events
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "agent_events").select("received_at", "headers", "body")


def event_body_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's ``id`` header and body decoded as UTF-8 (bad bytes -> U+FFFD)."""
    return decode_events(_events(spark, folder), keep=["received_at"])


def event_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per exact ``id`` header text; events without one form one group."""
    ev = _events(spark, folder)
    return ev.groupBy(header_value("headers", "id").alias("id")).agg(F.count(F.lit(1)).alias("events"))


def event_intercept_filter(spark: SparkSession, folder: str, drop_id: str = "99") -> DataFrame:
    """Events that survive the step dropping ``id == drop_id``, unchanged."""
    return intercept(_events(spark, folder), drop_header_step("id", drop_id))


def intercept_audit_counts(spark: SparkSession, folder: str, drop_id: str = "99") -> DataFrame:
    """Events and body bytes before and after the id-dropping step, in one pass."""
    ev = _events(spark, folder)
    kept = ~F.coalesce(header_value("headers", "id") == F.lit(drop_id), F.lit(False))
    return audit_counts(ev, kept)


def event_agent_relay(spark: SparkSession, folder: str, *steps) -> DataFrame:
    """Run events through interceptor steps into a decoding, discarding sink.

    Counters observed on both sides of the chain give the audit row; the
    default chain is the identity step.
    """
    entering, before = observed(_events(spark, folder), "relay_in")
    leaving, after = observed(intercept(entering, *(steps or (identity_step,))), "relay_out")
    drain_sink(leaving.select(body_text("body").alias("text")))
    b, a = before.get, after.get
    row = [(int(b["events"]), int(b["bytes"]), int(a["events"]), int(a["bytes"]))]
    return spark.createDataFrame(row, "events_in bigint, bytes_in bigint, events_out bigint, bytes_out bigint")


def event_dated_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive events under ``dt=yyyy-MM-dd`` (UTC day of receipt) and summarise.

    Every row is written once, duplicates included. The summary is read
    back from the archive.
    """
    target = target or f"{run_folder(spark, 'event-archive')}/events"
    dated_file_sink(_events(spark, folder), target, "received_at")
    archive = read_parquet_or_empty(
        spark, target, "received_at timestamp, headers map<string,string>, body binary, dt date"
    )
    return day_summary(archive).select("dt", "events", "body_bytes")


def text_to_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each text line as an event: header ``id`` = line_id, body = UTF-8 of the line."""
    lines = table(spark, folder, "text_lines").select("line_id", "value")
    return event_envelope(lines, "line_id", "value", keep=["line_id"])


EVENT_INGEST_LAG_SQL = """
WITH e AS (
  SELECT headers['host'] AS host,
         CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]+') THEN TRY_CAST(headers['timestamp'] AS BIGINT) END AS sent_ms,
         epoch_us(received_at) // 1000 AS received_ms
  FROM agent_events
)
SELECT host, count(*) AS events, count(sent_ms) AS stamped,
       min(received_ms - sent_ms) AS min_lag_ms, max(received_ms - sent_ms) AS max_lag_ms,
       avg(received_ms - sent_ms) AS avg_lag_ms
FROM e GROUP BY host
"""


def event_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per ``host`` header: events, events carrying a usable ``timestamp`` header,
    and the minimum, maximum and mean delay in milliseconds from that time to
    receipt. The header counts when it is plain decimal digits; events
    without a host form one group.
    """
    ev = _events(spark, folder)
    stamp = header_value("headers", "timestamp")
    sent = F.when(stamp.rlike(r"\A[0-9]+\z"), stamp.try_cast("bigint"))
    lag = F.unix_millis("received_at") - sent
    return ev.groupBy(header_value("headers", "host").alias("host")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(sent).alias("stamped"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.avg(lag).alias("avg_lag_ms"),
    )


HOURLY_EVENT_VOLUME_SQL = """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_utc, count(*) AS events,
       coalesce(sum(octet_length(body)), 0) AS body_bytes
FROM agent_events GROUP BY 1
"""


def hourly_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Events and body bytes per UTC hour of receipt (``hour_utc`` as a wall-clock time)."""
    ev = _events(spark, folder)
    micros = F.unix_micros("received_at")
    hour = utc_wall_time(F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))))
    return ev.groupBy(hour.alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.length("body")), F.lit(0)).cast("bigint").alias("body_bytes"),
    )
