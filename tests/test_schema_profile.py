"""What JSON messages contain, against walking through each of them."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from recordflow.operators.flows import schema_profile
from tests.bruteforce import parse_object
from tests.tables import rows

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def members(value: dict, above: str = ""):
    for name, inner in value.items():
        path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
        yield path, KINDS[type(inner)]
        if isinstance(inner, dict):
            yield from members(inner, path)


def expected(records: list[dict]) -> list[tuple]:
    found: dict[tuple, dict] = {}
    for r in records:
        for member in members(parse_object(r["value"]) or {}):
            found.setdefault(member, {})[r["topic_partition"], r["msg_offset"]] = r["ts"]
    return [(*m, len(seen), min(seen.values()), max(seen.values())) for m, seen in found.items()]


def test_unusual_messages(spark):
    """Made-up messages with repeated, empty and escaped names, long numbers and text that is no object."""
    deep = '{"a":' * 40 + "1" + "}" * 40
    texts = ['{"a":1,"a":"x"}', '{"":{"a/b~c":[{"no":1}]}}', '{"n":' + "9" * 900 + "}", '{"\\ud800":true}', "[]", "{}", "{", None, ' {"a":null}\n', deep]
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "topic_partition int, msg_offset long, value string").selectExpr("*", "timestamp_seconds(msg_offset) as ts")
    found = {(r.path, r.type): r.records for r in schema_profile(df.unionByName(df)).collect()}
    assert found.pop(("/a" * 40, "number")) == 1
    assert {k: n for k, n in found.items() if not k[0].startswith("/a/")} == {
        ("/a", "string"): 1, ("/", "object"): 1, ("//a~1b~0c", "array"): 1, ("/n", "number"): 1, ("/?", "boolean"): 1, ("/a", "null"): 1, ("/a", "object"): 1}
    assert json.loads(deep) and schema_profile(df.limit(0)).count() == 0
