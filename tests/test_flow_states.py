"""Per-flow profiles and latest states equal plain-Python statements of them."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest

from recordflow.operators.flows import latest_flows, request_profile
from recordflow.operators.relational import ancestors
from recordflow.plans import streams
from recordflow.sources.files import read_table
from tests.bruteforce import is_number, parse_object
from tests.tables import rows
from tests.test_streaming import _run_twice

MESSAGES = "topic_partition int, msg_offset bigint, ts timestamp, value string"


def _double(value) -> float | None:
    """A JSON number within the range of doubles."""
    try:
        number = float(value) if is_number(value) else math.inf
    except OverflowError:
        return None
    return number + 0.0 if math.isfinite(number) else None


def _records(messages) -> dict[tuple, tuple]:
    """Time, flow and request time of each record whose flow is a number."""
    found = {}
    for partition, offset, ts, value in messages:
        parsed = parse_object(value)
        if parsed is not None and _double(parsed.get("flowId")) is not None:
            found[partition, offset] = ts, _double(parsed["flowId"]), _double(parsed.get("requestTime"))
    return found


def _profile(messages) -> list[tuple]:
    times = defaultdict(list)
    for _, flow, time in _records(messages).values():
        if time is not None:
            times[flow].append(time)
    result = []
    for flow, own in times.items():
        own.sort()
        median, p95 = (own[-(-len(own) * share // 100) - 1] for share in (50, 95))
        result.append((flow, len(own), own[0], math.fsum(own) / len(own), median, p95, own[-1]))
    return result


def _latest(messages) -> list[tuple]:
    latest = {}
    for (partition, offset), (ts, flow, time) in _records(messages).items():
        latest[flow] = max(latest.get(flow, ((datetime.datetime.min, 0, 0), None)), ((ts, partition, offset), time), key=lambda x: x[0])
    return [(flow, time, *at) for flow, (at, time) in latest.items()]


def _messages(spark, folder):
    return [tuple(r) for r in read_table(spark, folder, "flow_messages").select("topic_partition", "msg_offset", "ts", "value").collect()]


def test_profile_of_frequent_and_rare_flows(spark):
    """Made-up messages: a flow with half of them, repeated times, redelivered copies, a reused offset.

    No join shuffles the records, also when tables are too large to be broadcast.
    """
    day = datetime.datetime(2024, 3, 4)
    values = [f'{{"flowId":{0 if i % 2 else i % 40},"requestTime":{i * 7 % 50 / 4}}}' for i in range(400)]
    messages = [(i % 3, i, day, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(messages + messages[::5] + [(9, 1, day, '{"flowId":2}'), (2, 2, day, '{"flowId":77,"requestTime":1}')], MESSAGES)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = request_profile(df)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = {r[0]: r[1:] for r in found.collect()}
    finally:
        spark.conf.set(limit, old)
    expected = {r[0]: r[1:] for r in _profile(messages)} | {77.0: (1, 1.0, 1.0, 1.0, 1.0, 1.0)}
    assert got.keys() == expected.keys()
    for flow, profile in expected.items():
        assert got[flow] == pytest.approx(profile, rel=1e-12)
    assert request_profile(df.limit(0)).collect() == []


def test_latest_flow_stream_across_restarts(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    got = _run_twice(spark, streams.stream_flow_latest, folder, "flow_messages", "msg_offset", scratch_dir, "checkpoint")
    assert rows(got.collect()) == rows(_latest(_messages(spark, folder)))


def test_odd_numbers(spark):
    day = datetime.datetime(2024, 3, 4)
    values = [
        '{"flowId":-0.0,"requestTime":1}', ' {"flowId":0,"requestTime":3} ', '{"flowId":0e5,"requestTime":1e999}',
        '{"flowId":1e999,"requestTime":2}', '{"flowId":"0","requestTime":2}', '{"flowId":7}', '{"flowId":7,"requestTime":"5"}', None, "{}",
    ]
    messages = [(0, i, day + datetime.timedelta(seconds=i), value) for i, value in enumerate(values)]
    df = spark.createDataFrame(messages + messages[:1], MESSAGES)
    assert rows(request_profile(df).collect()) == [(0.0, 2, 1.0, 2.0, 1.0, 3.0, 3.0)]
    assert rows(latest_flows(df).collect()) == rows([(0.0, None, messages[2][2], 0, 2), (7.0, None, messages[6][2], 0, 6)])


def test_ancestors_of_chains_and_circles(spark):
    chain = [(i, i - 1) for i in range(1, 21)] + [(0, None)]
    circle = [(100, 101), (101, 102), (102, 100), (103, 102), (200, 200), (300, 999)]
    got = rows(ancestors(spark.createDataFrame(chain + circle, "id int, up int"), "id", "up").collect())
    expected = [(i, j, i - j) for i in range(21) for j in range(i + 1)]
    expected += [(100 + i, 100 + (i + d) % 3, d) for i in range(3) for d in range(3)]
    expected += [(103, 103, 0), (103, 102, 1), (103, 100, 2), (103, 101, 3), (200, 200, 0), (300, 300, 0)]
    assert got == rows(expected)
