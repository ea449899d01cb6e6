"""Console output for tables and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def console_sink(df: DataFrame, n: int = 20, truncate: bool = True, checkpoint: str | None = None, trigger: dict | None = None):
    """Print the first ``n`` rows of a table, or start a console stream.

    For a streaming DataFrame the started query is returned; it prints up to
    ``n`` rows of every micro-batch.
    """
    if df.isStreaming:
        # Spark's own console stream would bring every row to the driver.
        writer = df.writeStream.foreachBatch(lambda batch, batch_id: batch.show(n, truncate=truncate))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    df.show(n, truncate=truncate)
    return None
