"""Streaming jobs equal their batch counterparts across restarts and replays.

Each table is cut into chunk files ordered by its id column. Half of them
arrive, the job runs (several micro-batches), the rest arrive, and the job
is restarted on the same work folder. For jobs that write per batch, the
last committed batch is also forgotten once so that it is replayed.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
import uuid

import pyarrow.parquet as pq
from collections import Counter
import pytest

from recordflow.plans import events, streams, ticks, words
from tests.tables import rows

CHUNKS = 4


def _arrive(src_folder: str, dest: str, name: str, order: str, parts: range) -> None:
    table = pq.read_table(f"{src_folder}/{name}.parquet").sort_by(order)
    size = -(-table.num_rows // CHUNKS)
    for i in parts:
        chunk = table.slice(i * size, size)
        fname = f"{name}.parquet" if i == 0 else f"{name}.{i:04d}.parquet"
        path = f"{dest}/{fname}"
        pq.write_table(chunk, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


def _forget_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_twice(spark, job, src, name, order, scratch, replay_checkpoint=None, static=()):
    dest = f"{scratch}/in-{uuid.uuid4().hex[:6]}"
    os.makedirs(dest)
    for table in static:
        pq.write_table(pq.read_table(f"{src}/{table}.parquet"), f"{dest}/{table}.parquet")
    work = f"{scratch}/work"
    _arrive(src, dest, name, order, range(0, CHUNKS // 2))
    job(spark, dest, work=work, max_files_per_trigger=1).collect()
    _arrive(src, dest, name, order, range(CHUNKS // 2, CHUNKS))
    job(spark, dest, work=work, max_files_per_trigger=1).collect()
    if replay_checkpoint:
        _forget_last_commit(f"{work}/{replay_checkpoint}")
    return job(spark, dest, work=work, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def src(data_root):
    return f"{data_root}/odd"


def test_event_dedup(spark, src, scratch_dir):
    got = _run_twice(spark, streams.stream_event_dedup, src, "agent_events", "received_at", scratch_dir)
    table = pq.read_table(f"{src}/agent_events.parquet").to_pylist()
    expected = {(r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None),
                 tuple(sorted(dict(r["headers"]).items())), bytes(r["body"])) for r in table}
    seen = [(r.received_at, tuple(sorted(r.headers.items())), bytes(r.body)) for r in got.collect()]
    assert len(seen) == len(expected) and set(seen) == expected


def test_raw_index_one_document_per_line(spark, src, scratch_dir):
    import json

    got = _run_twice(spark, streams.stream_raw_index, src, "text_lines", "line_id", scratch_dir, "checkpoint")
    table = pq.read_table(f"{src}/text_lines.parquet").to_pylist()
    docs = {r.doc_id: json.loads(r.document) for r in got.collect()}
    assert docs == {r["line_id"]: {"data": r["value"]} for r in table}


def test_flow_quarantine(spark, src, scratch_dir):
    from tests.bruteforce import parse_object

    got = _run_twice(spark, streams.stream_flow_quarantine, src, "flow_messages", "msg_offset", scratch_dir)
    table = pq.read_table(f"{src}/flow_messages.parquet").to_pylist()
    bad = {(r["topic_partition"], r["msg_offset"], r["value"]) for r in table if parse_object(r["value"]) is None}
    assert sorted(tuple(r) for r in got.collect()) == sorted(bad, key=str) or set(map(tuple, got.collect())) == bad
    assert got.count() == len(bad)


def test_exclaim_stream(spark, src, scratch_dir):
    got = _run_twice(spark, streams.exclaim_word_stream, src, "text_lines", "line_id", scratch_dir)
    table = pq.read_table(f"{src}/text_lines.parquet").to_pylist()
    assert sorted(tuple(r) for r in got.collect()) == sorted((r["line_id"], r["value"] + "!!! Hello World!") for r in table)


def test_validated_running_sum(spark, src, scratch_dir):
    got = _run_twice(spark, streams.validated_running_sum_stream, src, "num_ticks", "msg_id", scratch_dir, "checkpoint")
    expected = ticks.tick_acceptance(ticks.tick_running_total_batch(spark, src))
    assert rows(got.collect()) == rows(expected.select("msg_id", "num", "total", "accepted").collect())


def test_tick_total_and_rejects(spark, src, scratch_dir):
    table = pq.read_table(f"{src}/num_ticks.parquet").to_pylist()
    total = _run_twice(spark, streams.stream_tick_grand_total, src, "num_ticks", "msg_id", scratch_dir, "checkpoint")
    assert tuple(total.first()) == (sum(r["num"] or 0 for r in table), len(table))
    rejects = _run_twice(spark, streams.stream_tick_reject_log, src, "num_ticks", "msg_id", f"{scratch_dir}/r", "checkpoint")
    failing = {(r["msg_id"], r["num"]) for r in table if r["num"] is None or not (0 < r["num"] <= 10)}
    got = [tuple(r) for r in rejects.collect()]
    assert len(got) == len(failing) and set(got) == failing


def test_running_counts_with_rows_out_of_order(spark, scratch_dir):
    """Rows stored out of line order, in small Arrow chunks, are numbered in line order."""
    import pyarrow as pa

    dest = f"{scratch_dir}/in"
    os.makedirs(dest)
    lines_ = [(i, "b a" if i % 3 else "a") for i in range(1, 400)]
    # Rows stored out of line order, as files may hold them.
    stored = sorted(lines_, key=lambda r: (r[0] * 7919) % 401)
    pq.write_table(pa.table({"line_id": [i for i, _ in stored], "value": [v for _, v in stored]}),
                   f"{dest}/text_lines.parquet")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = streams.stream_word_running_counts(spark, dest, work=f"{scratch_dir}/work").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    seen, expected = Counter(), []
    for line_id, value in lines_:
        for pos, word in enumerate(value.split(), start=1):
            seen[word] += 1
            expected.append((line_id, pos, word, seen[word]))
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_live_delivery_records_acknowledgements(spark, src, scratch_dir):
    from recordflow.operators.flows import index_documents
    from recordflow.sources.files import stream_table
    from recordflow.streaming.jobs import stream_deliver
    from recordflow.streaming.runner import await_all
    from recordflow.streaming.state import read_batches

    dest = f"{scratch_dir}/in"
    os.makedirs(dest)
    _arrive(src, dest, "text_lines", "line_id", range(0, CHUNKS))
    sent_dir = f"{scratch_dir}/sent"
    os.makedirs(sent_dir)

    # A stand-in transport made up for this test: stores each chunk in a local
    # file and acknowledges every document.
    def store(entries):
        with open(f"{sent_dir}/{uuid.uuid4().hex}.ndjson", "w", encoding="utf-8") as fh:
            fh.write("\n".join(entries) + "\n")
        return [True] * len(entries)

    docs = index_documents(stream_table(spark, dest, "text_lines", 1), "line_id", "value")
    q = stream_deliver(docs, "messages", store, f"{scratch_dir}/acks", f"{scratch_dir}/ckpt", batch_size=300)
    await_all([q])
    acks = read_batches(spark, f"{scratch_dir}/acks").collect()
    n = pq.read_table(f"{src}/text_lines.parquet").num_rows
    assert len(acks) == CHUNKS
    assert sum(r.documents for r in acks) == n == sum(r.acknowledged for r in acks)
    sent = [line for p in glob.glob(f"{sent_dir}/*.ndjson") for line in open(p, encoding="utf-8").read().splitlines()]
    assert len(sent) == 2 * n


def test_live_delivery_fails_batch_without_acknowledgement(spark, src, scratch_dir):
    from recordflow.operators.flows import index_documents
    from recordflow.sources.files import stream_table
    from recordflow.streaming.jobs import stream_deliver
    from recordflow.streaming.runner import await_all

    dest = f"{scratch_dir}/in"
    os.makedirs(dest)
    _arrive(src, dest, "text_lines", "line_id", range(0, 1))

    # A made-up transport that rejects every document.
    def reject(entries):
        return [False] * len(entries)

    docs = index_documents(stream_table(spark, dest, "text_lines"), "line_id", "value")
    from pyspark.errors import StreamingQueryException

    q = stream_deliver(docs, "messages", reject, f"{scratch_dir}/acks", f"{scratch_dir}/ckpt")
    with pytest.raises(StreamingQueryException, match="not acknowledged"):
        await_all([q])
    assert not glob.glob(f"{scratch_dir}/ckpt/commits/0")


def test_upsert_log_compaction(spark, scratch_dir):
    from recordflow.streaming.state import latest_per_key, upsert_log

    path = f"{scratch_dir}/log"
    write = upsert_log(path, ["k"], ["n"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows_ in enumerate(batches):
        write(spark.createDataFrame(rows_, "k string, n long"), i)
    write(spark.createDataFrame(batches[3], "k string, n long"), 3)  # a replayed batch
    assert os.path.isdir(f"{path}/_snapshot/upto=1") and os.path.isdir(f"{path}/_snapshot/upto=3")
    got = {r.k: r.n for r in latest_per_key(spark, path, ["k"], ["n"]).collect()}
    assert got == {"a": 3, "b": 5, "c": 1}
    before = {r.k: r.n for r in latest_per_key(spark, path, ["k"], ["n"], upto=2).collect()}
    assert before == {"a": 2, "b": 1, "c": 1}


def test_running_counts_with_compacted_state_and_replay(spark, src, scratch_dir):
    from recordflow.operators.aggregates import explode_words
    from recordflow.sources.files import stream_table
    from recordflow.streaming.jobs import stream_running_count
    from recordflow.streaming.runner import await_all
    from recordflow.streaming.state import read_batches

    dest = f"{scratch_dir}/in"
    os.makedirs(dest)
    _arrive(src, dest, "text_lines", "line_id", range(0, CHUNKS))
    work = f"{scratch_dir}/work"

    def run():
        tokens = explode_words(stream_table(spark, dest, "text_lines", 1).select("line_id", "value"), "value",
                               keep=["line_id"])
        q = stream_running_count(tokens, "word", ["line_id", "token_pos"], f"{work}/counts", f"{work}/state",
                                 f"{work}/ckpt", compact_every=2)
        await_all([q])

    run()
    _forget_last_commit(f"{work}/ckpt")
    run()
    assert glob.glob(f"{work}/state/_snapshot/upto=*")
    got = read_batches(spark, f"{work}/counts").select("line_id", "token_pos", "word", "count")
    assert rows(got.collect()) == rows(words.running_word_occurrence(spark, src).collect())


def test_stream_login_failures_equal_batch(spark, src, scratch_dir):
    from recordflow.plans import logins

    streamed = _run_twice(spark, streams.stream_login_failures, src, "login_attempts", "attempt_id", scratch_dir,
                          "checkpoint", static=("auth_lines",))
    assert rows(streamed.collect()) == rows(logins.login_failures_by_user(spark, src).collect())


def test_running_jobs_start_again_after_a_crash_in_the_first_write(spark, scratch_dir):
    """Only the leftovers of a first state write exist: the jobs begin anew."""
    import os

    from recordflow.streaming import jobs
    from recordflow.streaming.state import read_batches

    source = f"{scratch_dir}/in"
    spark.createDataFrame([(1, 5, "a"), (2, 6, "a")], "id long, num long, word string").write.parquet(source)
    for state in ("carry", "state"):
        os.makedirs(f"{scratch_dir}/{state}/batch_id=0/_temporary/0")
    stream = spark.readStream.schema("id long, num long, word string").parquet(source)
    once = {"availableNow": True}
    jobs.stream_running_sum(stream, "num", "id", f"{scratch_dir}/sums", f"{scratch_dir}/carry", f"{scratch_dir}/c1", trigger=once).awaitTermination()
    jobs.stream_running_count(stream, "word", ["id"], f"{scratch_dir}/counts", f"{scratch_dir}/state", f"{scratch_dir}/c2", trigger=once).awaitTermination()
    assert sorted(r.total for r in read_batches(spark, f"{scratch_dir}/sums").collect()) == [5, 11]
    assert sorted(r["count"] for r in read_batches(spark, f"{scratch_dir}/counts").collect()) == [1, 2]


def test_console_stream_prints_at_most_n_rows_per_batch(spark, scratch_dir, capsys):
    from recordflow.sinks.console import console_sink

    spark.range(50).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema("id long").parquet(f"{scratch_dir}/in")
    console_sink(stream, 3, checkpoint=f"{scratch_dir}/c", trigger={"availableNow": True}).awaitTermination()
    printed = capsys.readouterr().out
    assert sum(line.strip("| ").isdigit() for line in printed.splitlines()) == 3
