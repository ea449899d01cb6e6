"""Publishing messages to a topic, or to files standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def json_topic_sink(df: DataFrame, fmt: str = "kafka", path: str | None = None, mode: str = "errorifexists", **options: str) -> None:
    """Write ``(key, value)`` messages; no partition is chosen by us.

    ``fmt="kafka"`` sends to a broker (``topic`` and
    ``kafka.bootstrap.servers`` in ``options``) and lets it pick partitions.
    Any other format writes the messages as files under ``path``.
    """
    if fmt == "kafka":
        out = df.selectExpr("CAST(msg_key AS STRING) AS key", "CAST(value AS STRING) AS value")
        w = out.write.format("kafka")
        for k, v in options.items():
            w = w.option(k, v)
        w.save()
        return
    if not path:
        raise ValueError("a path is required when not writing to a broker")
    w = df.write.mode(mode).format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
