"""Stand-in sources: counting, word and greeting ticks.

Each turns a column of tick numbers (from :func:`tick_range` or the live
:func:`tick_stream`) into the records a live source would emit. Random draws come from
the MD5 of ``"<seed>:<tick>"`` texts so replays give identical rows.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from recordflow.functions.digest import seeded_draw
from recordflow.functions.events import id_header_map, utf8_bytes

# The five names the word source draws from, in its order.
SOURCE_WORDS = ("nathan", "mike", "jackson", "golda", "bertels")

# Body prefix of the greeting events.
GREETING = "Hello World :"


def sequence_source(ticks: DataFrame, tick: str = "tick") -> DataFrame:
    """``msg_id = num = tick``: the counting source 1, 2, 3, ..."""
    n = F.col(tick).cast("bigint")
    return ticks.select(n.alias("msg_id"), n.alias("num"))


def word_source(ticks: DataFrame, seed: int, words: Sequence[str] = SOURCE_WORDS, tick: str = "tick") -> DataFrame:
    """One word per tick: ``words[draw(seed:tick) mod len(words)]``."""
    if not words:
        raise ValueError("words must not be empty")
    t = F.col(tick).cast("bigint")
    draw = seeded_draw(F.lit(f"{seed}:"), t.cast("string"))
    index = (draw % F.lit(len(words))).cast("int") + 1
    table = F.array(*[F.lit(w) for w in words])
    return ticks.select(t.alias("tick"), F.element_at(table, index).alias("word"))


def event_source(ticks: DataFrame, seed: int, tick: str = "tick") -> DataFrame:
    """Greeting events: header ``id`` and body ``Hello World :<n>``, two draws."""
    t = F.col(tick).cast("bigint")
    ident = seeded_draw(F.lit(f"{seed}:id:"), t.cast("string")) % F.lit(100)
    n = seeded_draw(F.lit(f"{seed}:body:"), t.cast("string")) % F.lit(100)
    return ticks.select(
        t.alias("tick"),
        id_header_map(ident).alias("headers"),
        utf8_bytes(F.concat(F.lit(GREETING), n.cast("string"))).alias("body"),
    )


def tick_range(spark, n: int, num_partitions: int | None = None) -> DataFrame:
    """Ticks ``1..n`` generated in parallel, as column ``tick``."""
    parts = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    return spark.range(1, n + 1, 1, parts).withColumnRenamed("id", "tick")


class TickStream(DataSource):
    """Ticks 1, 2, 3, ... as a live stream that can be read again from any tick.

    A tick is its own offset, so a stream started again with its checkpoint goes
    on at the first tick not yet processed, and a repeated batch holds the same
    ticks. Options: ``ticks`` (the last one), ``firsttick`` (where a new stream
    begins), and for a paced stream ``persecond`` ticks from the epoch second
    ``since`` on.
    """

    @classmethod
    def name(cls) -> str:
        return "ticks"

    def schema(self) -> str:
        return "tick bigint"

    def streamReader(self, schema) -> TickStreamReader:
        return TickStreamReader(self.options)


@dataclass
class TickRange(InputPartition):
    """Ticks from ``first`` up to and without ``end``, read by one task."""

    first: int
    end: int


class TickStreamReader(DataSourceStreamReader):
    """Offsets name the next tick to read."""

    TASK_TICKS = 1 << 22
    BATCH_TICKS = 1 << 16

    def __init__(self, options) -> None:
        self.first = int(options.get("firsttick", 1))
        self.last = int(options["ticks"]) if "ticks" in options else None
        self.pace = float(options["persecond"]) if "persecond" in options else None
        self.since = float(options.get("since", 0))
        if self.first < 1 or (self.last is None and self.pace is None):
            raise ValueError("ticks start from 1 and need a last one or a pace")

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        reached = [] if self.pace is None else [int((time.time() - self.since) * self.pace)]
        reached += [] if self.last is None else [self.last]
        return {"next": max(self.first, min(reached) + 1)}

    def partitions(self, start: dict, end: dict) -> list[TickRange]:
        first, stop = start["next"], end["next"]
        return [TickRange(at, min(at + self.TASK_TICKS, stop)) for at in range(first, stop, self.TASK_TICKS)]

    def read(self, partition: TickRange) -> Iterator[pa.RecordBatch]:
        for first in range(partition.first, partition.end, self.BATCH_TICKS):
            ticks = range(first, min(first + self.BATCH_TICKS, partition.end))
            yield pa.RecordBatch.from_arrays([pa.array(ticks, pa.int64())], ["tick"])


def tick_stream(spark: SparkSession, **options) -> DataFrame:
    """A stream of ``tick`` with the options of :class:`TickStream`."""
    spark.dataSource.register(TickStream)
    return spark.readStream.format("ticks").options(**options).load()
