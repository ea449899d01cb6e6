"""Climbing from parent to parent, also along long chains and circles."""

from __future__ import annotations

import random

import pytest

from recordflow.operators.relational import ancestors


def climbed(parents: dict[int, int | None]) -> set[tuple]:
    found = {}
    for node in parents:
        at, depth = node, 0
        while at in parents and (node, at) not in found:
            found[node, at] = depth
            at, depth = parents[at], depth + 1
    return {(*pair, depth) for pair, depth in found.items()}


draw = random.Random(3)
SHAPES = {
    "forest": {i: draw.choice([None, i, draw.randint(1, 60), 999]) for i in range(1, 61)},
    "chain": {i: i + 1 for i in range(700)},
    "circle": {i: (i + 1) % 700 for i in range(700)},
    "none": {},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_ancestors_equal_a_plain_climb(spark, shape):
    parents = SHAPES[shape]
    table = spark.createDataFrame(list(parents.items()), "id long, up long")
    assert {tuple(r) for r in ancestors(table, "id", "up").collect()} == climbed(parents)
