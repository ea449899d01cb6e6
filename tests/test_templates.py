"""Log line templates keep their rules, whatever the lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from recordflow.operators.templates import ANY_WORD, _tokens, line_templates


def check(lines: dict[int, str], found: dict[int, str]) -> None:
    """Every rule for templates, stated over all lines and all pairs of groups."""
    split = {i: [w for w in re.split("[ \t]+", line) if w] for i, line in lines.items()}
    assert set(found) == {i for i, words in split.items() if words}
    groups, one_group = defaultdict(list), {}
    for i, template in found.items():
        groups[template, split[i][0]].append(split[i])
        assert one_group.setdefault(tuple(split[i]), template) == template
    kinds = defaultdict(list)
    for (template, first), members in groups.items():
        assert len({len(words) for words in members}) == 1
        shared = [at[0] if len(set(at)) == 1 else None for at in zip(*members)]
        assert template == " ".join(ANY_WORD if word is None else word for word in shared)
        assert 2 * sum(word is not None for word in shared) >= len(shared)
        kinds[len(shared), first].append(shared)
    for (size, _), templates in kinds.items():
        for one, other in combinations(templates, 2):
            assert 2 * sum(a == b and a is not None for a, b in zip(one, other)) < size


def _found(spark, lines: dict[int, str]) -> dict[int, str]:
    rows = line_templates(spark.createDataFrame(list(lines.items()), "line_id long, value string"), "line_id", "value").collect()
    assert len({r.line_id for r in rows}) == len(rows)
    return {r.line_id: r.template for r in rows}


def test_message_types_are_found(spark):
    """Made-up log lines of three types."""
    lines = ["user ann logged in", "user  bo\tlogged in", "user ann logged in ", "disk sda1 is 81 % full", "disk sdb is 99 % full", "stop", "", " \t", "stop now"]
    found = _found(spark, dict(enumerate(lines)))
    assert [found.get(i) for i in range(len(lines))] == [*["user <*> logged in"] * 3, *["disk <*> is <*> % full"] * 2, "stop", None, None, "stop now"]


@pytest.mark.parametrize("seed", range(3))
def test_rules_hold_for_random_lines(spark, seed):
    draw = random.Random(seed)
    lines = {i: " ".join(draw.choices(["a", "b", "c", "d", f"x{i}", ANY_WORD], [6, 4, 2, 1, 2, 0.2], k=draw.randint(1, 7))) for i in range(400)}
    check(lines, _found(spark, lines))


def test_rules_hold_for_log_files(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/text_lines.parquet").to_pylist()
    lines = {row["line_id"]: row["value"] for row in table}
    check(lines, _found(spark, lines))


def test_words_are_counted_without_their_texts(spark):
    texts = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["a"])], "number long, split array<string>")
    counted = _tokens(texts, "number", "split")
    assert "BroadcastExchange" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in counted.collect()) == [(1, 0, 2), (1, 1, 1), (2, 0, 2), (2, 1, 1), (3, 0, 1)]
