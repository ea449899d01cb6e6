"""Event and flow operators on hand-made rows (made up for these tests)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from recordflow.operators.events import (
    audit_counts,
    drop_header_step,
    event_envelope,
    intercept,
    observed,
)
from recordflow.operators.flows import decode_json, field_messages, flow_metric_points, flow_pairs, index_documents
from recordflow.sinks.files import drain_sink
from recordflow.sources.ticks import SOURCE_WORDS, event_source, sequence_source, tick_range, word_source


def _events(spark):
    rows = [({"id": "7"}, bytearray(b"Hello World :42")), ({"id": "99"}, bytearray(b"Hello World :0")),
            ({"id": " 99"}, bytearray(b"x")), ({}, bytearray(b""))]
    return spark.createDataFrame(rows, "headers map<string,string>, body binary")


def test_intercept_drops_exact_id_only(spark):
    kept = intercept(_events(spark), drop_header_step("id", "99"))
    assert sorted(r.headers.get("id", "-") for r in kept.collect()) == [" 99", "-", "7"]
    assert kept.columns == ["headers", "body"]
    assert intercept(_events(spark)).count() == 4


def test_audit_counts_in_one_pass(spark):
    ev = _events(spark)
    kept = ~F.coalesce(F.col("headers")["id"] == "99", F.lit(False))
    row = audit_counts(ev, kept).first()
    assert tuple(row) == (4, 30, 3, 16)


def test_observed_relay_counts(spark):
    entering, before = observed(_events(spark), "in_t")
    leaving, after = observed(intercept(entering, drop_header_step("id", "99")), "out_t")
    drain_sink(leaving)
    assert (before.get["events"], after.get["events"]) == (4, 3)


def test_envelope_round_trip(spark):
    lines = spark.createDataFrame([(1, "héllo"), (2, ""), (3, "  x ")], "line_id long, value string")
    ev = event_envelope(lines, "line_id", "value", keep=["line_id", "value"])
    for r in ev.collect():
        assert r.headers == {"id": str(r.line_id)}
        assert bytes(r.body).decode("utf-8") == r.value


MESSAGES = [
    '{"flowId":90.0,"requestTime":2.7244873E7}',
    '{"flowId":90.00,"requestTime":27244873.0}',
    '{"flowId":90,"requestTime":27244873}',
    '{"flowId":"a"}',
    '{"flowId":"90.0","requestTime":0.0001}',
    '{"flowId":{"id":90.00},"requestTime":true}',
    ' {"requestTime":5,"flowId":null}\n',
    "{}", "", "  ", None, "[1,2]", "{", '{"flowId":90.0,,}', "42", "null", '{"flowId":1} x', "{'flowId':1}",
]


def test_decode_json_text_rendering(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "msg_offset long, value string")
    rows = {r.msg_offset: (r.flowId, r.requestTime, r.corrupt) for r in decode_json(df).collect()}
    assert rows[0] == ("90.0", "2.7244873E7", False)
    assert rows[1] == ("90.0", "2.7244873E7", False)
    assert rows[2] == ("90", "27244873", False)
    assert rows[3] == ("a", None, False)
    assert rows[4] == ("90.0", "1.0E-4", False)
    assert rows[5] == ('{"id":90.0}', "true", False)
    assert rows[6] == (None, "5", False)
    assert rows[7] == (None, None, False)
    for i in range(8, len(MESSAGES)):
        assert rows[i] == (None, None, True), MESSAGES[i]
    pairs = {tuple(r) for r in flow_pairs(df).collect()}
    assert ("90.0", "2.7244873E7") in pairs and ("90", "27244873") in pairs and (None, None) in pairs
    assert len(pairs) == 7


def test_numeric_flows_and_messages(spark):
    df = spark.createDataFrame(
        [(0, i, None, m) for i, m in enumerate(MESSAGES)], "topic_partition int, msg_offset long, ts timestamp, value string"
    ).withColumn("ts", F.timestamp_seconds(F.lit(1704067200)))
    points = {r.msg_offset: r for r in flow_metric_points(df, "mem").collect()}
    assert sorted(points) == [0, 1, 2]
    assert points[0].fields == {"flowId": 90.0, "requestTime": 27244873.0}
    assert points[0].timestamp == 1704067200000 and points[0].tags == {} and points[0].name == "mem"
    msgs = {r.source_offset: json.loads(r.value) for r in field_messages(df).collect()}
    assert msgs[0] == {"flowId": 90.0, "requestTime": 27244873.0}


def test_index_documents_keep_raw_text(spark):
    df = spark.createDataFrame([(1, 'say "hi"'), (2, 'say "hi"'), (3, None)], "id long, value string")
    docs = {r.doc_id: json.loads(r.document) for r in index_documents(df, "id").collect()}
    assert docs == {1: {"data": 'say "hi"'}, 2: {"data": 'say "hi"'}, 3: {"data": None}}


def test_tick_sources(spark):
    import hashlib

    ticks = tick_range(spark, 5)
    assert [tuple(r) for r in sequence_source(ticks).orderBy("msg_id").collect()] == [(i, i) for i in range(1, 6)]
    words = {r.tick: r.word for r in word_source(ticks, 3).collect()}
    for t, w in words.items():
        h = int(hashlib.md5(f"3:{t}".encode()).hexdigest()[:8], 16)
        assert w == SOURCE_WORDS[h % 5]
    for r in event_source(ticks, 3).collect():
        i = int(hashlib.md5(f"3:id:{r.tick}".encode()).hexdigest()[:8], 16) % 100
        n = int(hashlib.md5(f"3:body:{r.tick}".encode()).hexdigest()[:8], 16) % 100
        assert r.headers == {"id": str(i)} and bytes(r.body) == f"Hello World :{n}".encode()


def test_event_digest_ignores_header_order_only(spark):
    from recordflow.operators.events import event_digest

    rows = [({"id": "1", "h": "x"}, bytearray(b"a")), ({"h": "x", "id": "1"}, bytearray(b"a")),
            ({"id": "1", "h": "x"}, bytearray(b"b")), ({"id": "1"}, bytearray(b"")), ({}, bytearray(b'[{"key":"id"}]'))]
    df = spark.createDataFrame(rows, "headers map<string,string>, body binary")
    digests = [r.d for r in df.select(event_digest().alias("d")).collect()]
    assert digests[0] == digests[1]
    assert len(set(digests)) == 4
