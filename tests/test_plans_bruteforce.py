"""Jobs without a SQL statement, checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from recordflow.plans import events, lines, ticks, words
from tests.bruteforce import java_split, member_text, parse_object

FOLDERS = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _decoded(rows):
    out = []
    for r in rows:
        obj = parse_object(r["value"])
        if obj is None:
            out.append((r, None, None, True))
        else:
            out.append((r, member_text(obj, "flowId"), member_text(obj, "requestTime"), False))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_event_jobs(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = _table(folder, "agent_events")
    got = Counter((r.id, r.body_text) for r in events.event_body_decode(spark, folder).collect())
    assert got == Counter((dict(r["headers"]).get("id"), r["body"].decode("utf-8", "replace")) for r in rows)
    kept = [r for r in rows if dict(r["headers"]).get("id") != "99"]
    assert events.event_intercept_filter(spark, folder).count() == len(kept)
    relay = events.event_agent_relay(spark, folder).first()
    total = sum(len(r["body"]) for r in rows)
    assert tuple(relay) == (len(rows), total, len(rows), total)
    days = Counter()
    sizes = Counter()
    for r in rows:
        d = r["received_at"].astimezone(dt.timezone.utc).date()
        days[d] += 1
        sizes[d] += len(r["body"])
    archive = {r.dt: (r.events, r.body_bytes) for r in events.event_dated_archive(spark, folder).collect()}
    assert archive == {d: (days[d], sizes[d]) for d in days}


@pytest.mark.parametrize("name", FOLDERS)
def test_split_jobs(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = _table(folder, "text_lines")
    spaces = sorted((r["line_id"], i + 1, t) for r in rows for i, t in enumerate(java_split(r["value"], " ")))
    assert sorted(tuple(r) for r in words.space_split_tokens(spark, folder).collect()) == spaces
    tabs = sorted((r["line_id"], i + 1, t) for r in rows for i, t in enumerate(java_split(r["value"], "\t")))
    assert sorted(tuple(r) for r in words.tab_split_fields(spark, folder).collect()) == tabs
    loud = sorted((i, p, t + "!!! Hello World!") for i, p, t in tabs)
    assert sorted(tuple(r) for r in words.exclaim_tab_fields(spark, folder).collect()) == loud
    envelopes = {r.line_id: (r.headers, bytes(r.body)) for r in events.text_to_events(spark, folder).collect()}
    assert envelopes == {r["line_id"]: ({"id": str(r["line_id"])}, r["value"].encode("utf-8")) for r in rows}


def test_approximations(spark, sf001):
    exact_words = words.batch_word_count(spark, sf001).count()
    estimate = words.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(estimate - exact_words) <= 0.05 * exact_words
    values = sorted(r.parsed for r in lines.valid_integers(spark, sf001).where("valid").collect())
    n = len(values)
    for r in lines.approx_int_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_tick_sources_follow_table_sizes(spark, sf001):
    n_ticks = len(_table(sf001, "num_ticks"))
    seq = sorted(tuple(r) for r in ticks.sequence_ticks(spark, sf001).collect())
    assert seq == [(i, i) for i in range(1, n_ticks + 1)]
    draws = ticks.random_word_ticks(spark, sf001, seed=5).collect()
    assert len(draws) == len(_table(sf001, "text_lines"))
    for r in draws[:200]:
        h = int(hashlib.md5(f"5:{r.tick}".encode()).hexdigest()[:8], 16)
        assert r.word == ["nathan", "mike", "jackson", "golda", "bertels"][h % 5]
    assert ticks.greeting_event_ticks(spark, sf001).count() == len(_table(sf001, "agent_events"))


def test_text_outputs_are_sorted_and_not_overwritten(spark, sf001, scratch_dir):
    from recordflow.sinks.text import kv_text_sink

    counts = words.batch_word_count(spark, sf001)
    out = f"{scratch_dir}/counts"
    kv_text_sink(counts, out, "word", "count")
    import glob

    written = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            written += [line.rsplit("\t", 1)[0] for line in fh.read().split("\n") if line]
    assert written == sorted(written, key=lambda s: s.encode("utf-8"))
    with pytest.raises(Exception):
        kv_text_sink(counts, out, "word", "count")
