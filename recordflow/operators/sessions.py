"""Sessions, bursts and follow-ups: rows of one key that lie close together in time.

All three cut time into cells as long as the gap that matters. Rows that
belong together then lie in the same or in neighbouring cells, so the work of
a key is spread over its cells, also that of a key that holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000


def _cell(at: Column | str, seconds: int) -> Column:
    if seconds < 1:
        raise ValueError("the gap must be at least a second")
    return F.floor(F.unix_micros(at) / F.lit(seconds * SECOND))


def session_cells(df: DataFrame, key: str, at: str, gap_s: int) -> DataFrame:
    """First and last time and number of the rows of each ``key`` in each ``cell`` of time.

    Rows in a cell are at most ``gap_s`` apart, so they share a session. The
    result is an ordinary aggregation: rows may come in any order, also as a stream.
    """
    cells = df.groupBy(key, _cell(at, gap_s).alias("cell"))
    return cells.agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count("*").alias("events"))


def sessions(cells: DataFrame, key: str, gap_s: int) -> DataFrame:
    """``(key, started_at, ended_at, events)`` of each longest series without a gap over ``gap_s``."""
    in_order = Window.partitionBy(key).orderBy("cell")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = cells.withColumn("begins", F.coalesce((pause > gap_s * SECOND).cast("int"), F.lit(0)))
    numbered = begins.withColumn("session", F.sum("begins").over(in_order))
    whole = numbered.groupBy(key, "session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"))
    return whole.drop("session")


def burst_units(df: DataFrame, at: str, span_s: int) -> DataFrame:
    """Each row with every ``unit`` of time whose bursts it can change: its own and the next two.

    Whether a burst begins with a row depends on the row before it, and both
    look back over one span.
    """
    cell = _cell(at, span_s)
    return df.select("*", cell.alias("cell"), F.explode(F.sequence(cell, cell + 2)).alias("unit"))


def bursts(listed: DataFrame, key: str, at: str, row_id: str, count: int, span_s: int) -> DataFrame:
    """``(key, unit, alerts)``: where ``count`` rows of a key within ``span_s`` first come together.

    ``listed`` has the rows of :func:`burst_units`. An alert has the ``row_id``
    of the row that completes the burst, the time of the burst's first row and
    its own; rows that keep a burst going raise none.
    """
    if count < 2:
        raise ValueError("a burst has at least two rows")
    in_order = Window.partitionBy(key, "unit").orderBy(at, row_id)
    first = F.lag(at, count - 1).over(in_order)
    placed = listed.withColumn("first_at", first)
    alarming = F.coalesce(F.unix_micros(at) - F.unix_micros("first_at") <= span_s * SECOND, F.lit(False))
    raised = placed.withColumn("alarming", alarming).withColumn("begins", F.col("alarming") & ~F.coalesce(F.lag("alarming").over(in_order), F.lit(False)))
    alert = F.when(F.col("begins") & (F.col("cell") == F.col("unit")), F.struct(row_id, "first_at", F.col(at).alias("raised_at")))
    # At most a few bursts can begin within one span.
    return raised.groupBy(key, "unit").agg(F.collect_list(alert).alias("alerts"))


def followups(firsts: DataFrame, seconds: DataFrame, key: str, first_at: str, second_at: str, hours: int = 1) -> DataFrame:
    """All pairs of a first and a second row of the same ``key`` at most ``hours`` after it.

    Times have no time zone. Works on tables and, without dropping late rows, on
    streams. Both sides meet by key and cell of time, never a key's rows as a whole.
    """

    def cell(at: str) -> Column:
        return F.floor((F.datediff(at, F.lit("1970-01-01")) * 24 + F.hour(at)) / F.lit(hours))

    left = firsts.select("*", F.explode(F.sequence(cell(first_at), cell(first_at) + 1)).alias("_cell"))
    right = seconds.select(F.col(key).alias("_key"), *[c for c in seconds.columns if c != key], cell(second_at).alias("_second_cell"))
    near = F.col(second_at).between(F.col(first_at), F.col(first_at) + F.make_dt_interval(hours=F.lit(hours)))
    met = left.join(right, (F.col(key) == F.col("_key")) & (F.col("_cell") == F.col("_second_cell")) & near)
    return met.drop("_key", "_cell", "_second_cell")
