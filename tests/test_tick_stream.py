"""Live tick streams: resuming after a stop, reading again, and pacing."""

from __future__ import annotations

import hashlib

import pytest

from recordflow.plans.streams import replayable_tick_stream
from recordflow.sources.ticks import TickStreamReader, tick_stream
from recordflow.streaming.jobs import stream_append


def _expected(first: int, last: int, seed: int = 42) -> list[tuple]:
    def draw(kind: str, tick: int) -> int:
        return int(hashlib.md5(f"{seed}:{kind}:{tick}".encode()).hexdigest()[:8], 16) % 100

    ticks = range(first, last + 1)
    greetings = [("greeting", t, str(draw("id", t)), f"Hello World :{draw('body', t)}") for t in ticks]
    return sorted([("count", t, str(t), str(t)) for t in ticks] + greetings)


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_resumes_and_reads_again(spark, scratch_dir):
    for rows in (30, 50):  # the table grows between two runs
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch_dir}/num_ticks.parquet")
        assert _rows(replayable_tick_stream(spark, scratch_dir, work=f"{scratch_dir}/work")) == _expected(1, rows)
    assert _rows(replayable_tick_stream(spark, scratch_dir, work=f"{scratch_dir}/again", first_tick=41)) == _expected(41, 50)
    assert _rows(replayable_tick_stream(spark, scratch_dir, work=f"{scratch_dir}/none", first_tick=51)) == []


def test_batches_are_cut_for_tasks():
    reader = TickStreamReader({"ticks": "10"})
    reader.TASK_TICKS, reader.BATCH_TICKS = 4, 3
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [(p.first, p.end) for p in parts] == [(1, 5), (5, 9), (9, 11)]
    assert [tick for p in parts for batch in reader.read(p) for tick in batch["tick"].to_pylist()] == list(range(1, 11))


def test_paced_stream(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("recordflow.sources.ticks.time.time", lambda: 1000.0)
    paced = TickStreamReader({"persecond": "2", "since": "990"})
    assert paced.latestOffset() == {"next": 21}
    assert TickStreamReader({"persecond": "2", "since": "2000"}).latestOffset() == {"next": 1}
    assert TickStreamReader({"persecond": "2", "since": "990", "ticks": "5"}).latestOffset() == {"next": 6}
    with pytest.raises(ValueError):
        TickStreamReader({})
    monkeypatch.undo()
    stream_append(tick_stream(spark, persecond=1000, since=0, ticks=7), f"{scratch_dir}/out", f"{scratch_dir}/c").awaitTermination()
    assert sorted(r.tick for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == list(range(1, 8))
