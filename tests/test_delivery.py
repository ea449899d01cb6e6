"""Delivery to a search cluster and between topics, over files arriving in steps."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from recordflow.operators.delivery import delivery_outcomes
from recordflow.plans import streams
from recordflow.sinks.index import read_bulk_files
from recordflow.streaming.state import read_batches
from tests.bruteforce import is_number, parse_object
from tests.tables import duck, rows
from tests.test_streaming import _run_twice


def test_outcomes_follow_the_first_settling_reply(spark):
    statuses = {1: [200, 429], 2: [429, None, 201], 3: [503, 400, 200], 4: [429] * 3 + [200], 5: [500], None: [200]}
    replies = [(i, line, status) for line, own in statuses.items() for i, status in enumerate(own)]
    table = spark.createDataFrame([*replies, replies[0], replies[2]], "reply_id long, line_id long, status int")
    found = {r.line_id: (r.attempts, r.status, r.outcome) for r in delivery_outcomes(table, max_attempts=3).collect()}
    assert found == {
        1: (1, 200, "delivered"), 2: (3, 201, "delivered"), 3: (2, 400, "refused"), 4: (3, 429, "given up"), 5: (1, 500, "waiting"),
    }


def test_only_the_first_replies_of_a_document_are_shuffled(spark, odd_dir):
    outcomes = delivery_outcomes(spark.read.parquet(f"{odd_dir}/index_replies.parquet"))
    assert "WindowGroupLimit" in outcomes._jdf.queryExecution().toString()


def test_search_index_delivery(spark, odd_dir, scratch_dir):
    got = _run_twice(
        spark, streams.search_index_delivery, odd_dir, "text_lines", "line_id", scratch_dir, "checkpoint", static=["index_replies"]
    ).collect()
    assert rows(got) == rows(duck(odd_dir).execute(streams.SEARCH_INDEX_DELIVERY_SQL).fetchall())
    resent = {int(r.doc_id) for r in read_bulk_files(spark, f"{scratch_dir}/work/resend").collect()}
    assert resent == {r.line_id for r in got if r.outcome in ("waiting", "unanswered")}


def test_topic_broker_delivery(spark, odd_dir, scratch_dir):
    got = _run_twice(spark, streams.topic_broker_delivery, odd_dir, "flow_messages", "msg_offset", scratch_dir, "checkpoint")
    assert rows(got.collect()) == rows(duck(odd_dir).execute(streams.TOPIC_BROKER_DELIVERY_SQL).fetchall())
    published = spark.read.json(f"{scratch_dir}/work/published").collect()
    numeric = {
        (r["topic_partition"], r["msg_offset"]): parsed["flowId"]
        for r in pq.read_table(f"{odd_dir}/flow_messages.parquet").to_pylist()
        if (parsed := parse_object(r["value"])) and is_number(parsed.get("flowId"))
    }
    assert len(published) == len(numeric)
    assert {(r.source_partition, r.source_offset): json.loads(r.value)["flowId"] for r in published} == numeric
