"""Agent events: envelopes, interceptor chains, audits and daily layout.

An event is a row with ``headers map<string,string>`` and ``body binary``.
An interceptor step is a function from the event struct Column to a new
event struct Column; a null result drops the event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordflow.functions.events import body_text, header_value, id_header_map, utf8_bytes
from recordflow.functions.times import utc_date

Step = Callable[[Column], Column]


def event_envelope(df: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Wrap text as events: header ``id`` from ``id_col``, UTF-8 body."""
    return df.select(*keep, id_header_map(id_col).alias("headers"), utf8_bytes(text_col).alias("body"))


def decode_events(df: DataFrame, keep: Sequence[str] = ("received_at",)) -> DataFrame:
    """Lift the ``id`` header into a column and decode the body as UTF-8."""
    return df.select(
        *keep,
        header_value("headers", "id").alias("id"),
        body_text("body").alias("body_text"),
    )


def identity_step(event: Column) -> Column:
    """The pass-through interceptor step."""
    return event


def drop_header_step(key: str, value: str) -> Step:
    """A step that drops events whose header ``key`` equals ``value`` exactly."""

    def step(event: Column) -> Column:
        hit = F.coalesce(header_value(event["headers"], key) == F.lit(value), F.lit(False))
        return F.when(~hit, event)

    return step


def intercept(df: DataFrame, *steps: Step) -> DataFrame:
    """Run events through the steps in order, dropping null results.

    Columns other than the event's travel through unchanged as part of the
    struct, so the output schema equals the input schema.
    """
    cols = df.columns
    event: Column = F.struct(*[F.col(c) for c in cols])
    for step in steps or (identity_step,):
        event = step(event)
    return df.select(event.alias("_event")).where(F.col("_event").isNotNull()).select(
        *[F.col("_event")[c].alias(c) for c in cols]
    )


def audit_counts(events: DataFrame, kept: Column, body: str = "body") -> DataFrame:
    """One row of events and body bytes in, and of those where ``kept`` holds."""
    size = F.coalesce(F.length(F.col(body)), F.lit(0)).cast("bigint")
    keep = F.coalesce(kept, F.lit(False))
    return events.agg(
        F.count(F.lit(1)).alias("events_in"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes_in"),
        F.count_if(keep).alias("events_out"),
        F.coalesce(F.sum(F.when(keep, size)), F.lit(0)).cast("bigint").alias("bytes_out"),
    )


def observed(df: DataFrame, name: str, body: str = "body") -> tuple[DataFrame, Observation]:
    """Attach row and body-byte counters that fill in when ``df`` runs."""
    obs = Observation(name)
    size = F.coalesce(F.length(F.col(body)), F.lit(0)).cast("bigint")
    out = df.observe(obs, F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))
    return out, obs


def event_digest(headers: str = "headers", body: str = "body") -> Column:
    """SHA-256 of an event's headers (as sorted key/value entries) and body.

    The headers are serialised as a JSON array of sorted entries, which can
    never be a prefix of another such array, followed by the body bytes, so
    different events give different inputs. Used as a compact identity for
    seen-event state instead of the full body.
    """
    entries = F.to_json(F.array_sort(F.map_entries(F.col(headers))))
    return F.sha2(F.concat(entries.cast("binary"), F.col(body)), 256)


def with_day(df: DataFrame, ts: str, out: str = "dt") -> DataFrame:
    """Add the UTC calendar date of ``ts``."""
    return df.withColumn(out, utc_date(ts))


def day_summary(df: DataFrame, dt: str = "dt", body: str = "body") -> DataFrame:
    """Events and body bytes per day."""
    return df.groupBy(dt).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.length(F.col(body))), F.lit(0)).cast("bigint").alias("body_bytes"),
    )


def metric_records(df: DataFrame, name, ts: str, fields: Column, tags: Column | None = None) -> DataFrame:
    """Metric points: ``name``, epoch-millisecond ``timestamp``, ``fields``, ``tags``."""
    name_col = name if isinstance(name, Column) else F.lit(name)
    tags_col = tags if tags is not None else F.create_map().cast("map<string,string>")
    return df.withColumns(
        {
            "name": name_col,
            "timestamp": F.unix_millis(F.col(ts)),
            "fields": fields,
            "tags": tags_col,
        }
    )


def audit_step(df: DataFrame, step: Step, name: str = "step") -> tuple[DataFrame, Observation, Observation]:
    """Run one interceptor step with event and byte counters on both sides.

    Returns the output and the two observations; they fill in when the
    output is written (for example by a drain sink).
    """
    entering, before = observed(df, f"{name}_in")
    leaving, after = observed(intercept(entering, step), f"{name}_out")
    return leaving, before, after
