"""Near names and the last change before a row, against comparing all pairs."""

from __future__ import annotations

from functools import lru_cache

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.operators.names import _neighbourhood, near_names
from recordflow.operators.ordering import latest_before

NAMES = st.lists(st.text("abé\U0001f600", max_size=6), max_size=12)


@lru_cache(maxsize=None)
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(NAMES, NAMES)
def test_near_names(spark, typed, issued):
    typed = [*typed, "anna", "x" * 100_000, None]
    issued = [*issued, "nana", "ann", "anna", "annabel", None]
    got = near_names(spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame([(i,) for i in issued], "issued string"), "typed", "issued")
    expected = {(t, i, edits(t, i)) for t in typed if t is not None and len(t) < 100 for i in issued if i is not None and 1 <= edits(t, i) <= 2}
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_no_known_names(spark):
    none = spark.createDataFrame([], "issued string")
    assert near_names(spark.createDataFrame([("ann",)], "typed string"), none, "typed", "issued").count() == 0


def test_short_hashes_tell_texts_apart(spark):
    """Every name gives its own text, and what is left of it without one or two of its characters."""
    names = spark.range(1000).selectExpr("concat('é', id + 1000) AS name").select("name", F.explode(_neighbourhood("name")).alias("left"))
    low, high = names.agg(F.min("left"), F.max("left")).first()
    assert 0 <= low and high < 2**40
    texts = {t for i in range(1000, 2000) for t in _shorter({f"é{i}"}) | _shorter(_shorter({f"é{i}"})) | {f"é{i}"}}
    assert names.select("left").distinct().count() == len(texts)


def _shorter(texts: set[str]) -> set[str]:
    return {t[:i] + t[i + 1 :] for t in texts for i in range(len(t))}


MOVES = st.lists(st.tuples(st.sampled_from(["a", "a", "b", None]), st.integers(0, 9), st.integers(0, 99)), max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(MOVES, MOVES)
def test_latest_before(spark, rows, changes):
    changes = [(k, t, i) for i, (k, t, _) in enumerate(changes) if k]
    left = spark.createDataFrame([(i, k, t) for i, (k, t, _) in enumerate(rows)], "id long, who string, t long")
    right = spark.createDataFrame(changes, "who string, at long, no long")
    got = {r.id: r.latest and tuple(r.latest) for r in latest_before(left, "who", "t", right, "at", "no", ranges=5).collect()}
    assert got == {i: max(((at, no) for who, at, no in changes if who == k and at < t), default=None) for i, (k, t, _) in enumerate(rows)}
