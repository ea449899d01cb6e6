"""Global numbering and running totals equal the single-partition answers."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import recordflow.operators.ordering as ordering


def test_fixture_numbering(spark):
    df = spark.createDataFrame([(v,) for v in [10, 2, -3, 2, 7]], "value int")
    got = sorted(tuple(r) for r in ordering.global_row_number(df, "value").collect())
    assert got == [(1, -3), (2, 2), (3, 2), (4, 7), (5, 10)]


def test_range_bucket_clamps(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 16305, 16306, 48918, 70000]], "value int")
    assert [r.bucket for r in ordering.range_bucket(df, "value", 65223, 4).collect()] == [0, 0, 0, 1, 3, 3]


def test_running_sum_fixture(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 13)], "msg_id long, num long")
    got = [r.total for r in ordering.running_sum(df, "num", "msg_id").orderBy("msg_id").collect()]
    assert got == [1, 3, 6, 10, 15, 21, 28, 36, 45, 55, 66, 78]
    big = spark.range(1, 65537).selectExpr("id AS msg_id", "id AS num")
    assert ordering.running_sum(big, "num", "msg_id").agg({"total": "max"}).first()[0] == 2147516416


def test_running_count_fixture(spark):
    df = spark.createDataFrame([(1, i + 1, w) for i, w in enumerate("aabac")], "line_id long, token_pos int, word string")
    got = [r["count"] for r in ordering.running_count(df, "word", ["line_id", "token_pos"]).orderBy("token_pos").collect()]
    assert got == [1, 2, 1, 3, 1]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from([358, 358, 358, -7, 0, 1, 2, 65536, -65537, 2**31 - 1, -(2**31)]), max_size=60),
       st.integers(min_value=1, max_value=5))
def test_row_number_matches_sorted_list(spark, values, chunk):
    old = ordering.EXPAND_CHUNK
    ordering.EXPAND_CHUNK = chunk
    try:
        df = spark.createDataFrame([(v,) for v in values], "value int").repartition(3)
        got = sorted(tuple(r) for r in ordering.global_row_number(df, "value").collect())
    finally:
        ordering.EXPAND_CHUNK = old
    assert got == [(i + 1, v) for i, v in enumerate(sorted(values))]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 40), st.one_of(st.none(), st.integers(-5, 12), st.just(10**12))), max_size=50),
       st.integers(1, 9))
def test_running_sum_matches_sequential(spark, rows, width):
    # Rows sharing an id are copies of the first one with that id.
    first = {}
    for mid, num in rows:
        first.setdefault(mid, num)
    rows = sorted((mid, first[mid]) for mid, _ in rows)
    df = spark.createDataFrame(rows, "msg_id long, num long").repartition(2)
    result = ordering.running_sum(df, "num", "msg_id", ranges=width).collect()
    total, expected = 0, []
    for mid, num in rows:
        total += num or 0
        expected.append((mid, num, total))

    def order(t):
        return (t[0], t[1] is None, t[1] or 0, t[2])

    assert sorted(((r.msg_id, r.num, r.total) for r in result), key=order) == sorted(expected, key=order)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["p", "p", "p", "q"]), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9))),
                max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 7))
def test_running_max_before_matches_sequential(spark, rows, width):
    if not rows:
        return
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(3)
    got = {(r.k, r.o): r.max_before for r in
           ordering.running_max_before(df, "k", ["o"], "v", ranges=width).collect()}
    expected = {}
    for k, o, v in rows:
        earlier = [v2 for k2, o2, v2 in rows if k2 == k and o2 < o and v2 is not None]
        expected[(k, o)] = max(earlier) if earlier else None
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from([358, 358, 358, 358, -7, 0, 1, 2, 65536, 2**31 - 1]), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=6))
def test_numbered_in_order_partitions_follow_positions(spark, values, block):
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(3)
    parts = ordering.numbered_in_order(df, "value", block_rows=block).rdd.glom().collect()
    flat = [tuple(r) for part in parts for r in part]
    assert flat == [(i + 1, v) for i, v in enumerate(sorted(values))]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 3), st.sampled_from(["a", "a", "a", "b", "c"])),
                max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 7))
def test_running_count_matches_sequential(spark, rows, width):
    if not rows:
        return
    df = spark.createDataFrame(rows, "line_id long, token_pos int, word string").repartition(3)
    got = {(r.line_id, r.token_pos): r["count"] for r in
           ordering.running_count(df, "word", ["line_id", "token_pos"], ranges=width).collect()}
    seen, expected = {}, {}
    for line_id, pos, word in sorted(rows):
        seen[word] = seen.get(word, 0) + 1
        expected[(line_id, pos)] = seen[word]
    assert got == expected


def test_running_count_of_null_and_repeated_keys(spark):
    """A frequent null key, copies of a row and no rows at all."""
    rows = [(None, i // 2) for i in range(40)] + [("a", 5), ("a", 5), ("b", 1)]
    df = spark.createDataFrame(rows, "word string, line_id long")
    got = sorted((str(r.word), r["count"], r.line_id) for r in ordering.running_count(df, "word", ["line_id"], ranges=6).collect())
    assert got == sorted([("None", i + 1, i // 2) for i in range(40)] + [("a", 1, 5), ("a", 2, 5), ("b", 1, 1)])
    assert ordering.running_count(df.limit(0), "word", ["line_id"]).collect() == []


def test_running_count_moves_rows_once(spark):
    """After the window, what the earlier ranges hold comes to the rows; the rows aren't shuffled again."""
    df = spark.range(1000).selectExpr("if(id % 3 = 0, 'often', string(id)) AS word", "id AS line_id")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to be broadcast
    try:
        plan = ordering.running_count(df, "word", ["line_id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, old)
    above, window, _ = plan.partition("Window [row_number()")
    assert window and "Exchange" not in above


def test_only_frequent_keys_are_split_off(spark):
    df = spark.range(1000).selectExpr("if(id % 3 = 0, null, string(id)) AS word")
    frequent, others = ordering.split_frequent(df, "word", 10)
    assert [r.word for r in frequent.collect()] == [None] * 334
    assert others.where("word is null").count() == 0 and others.count() == 666


def test_one_far_id_leaves_ranges_equal(spark):
    """Consecutive ids and one very large id: no range holds far more rows than the average."""
    ids = spark.range(100_000).unionByName(spark.range(10**15, 10**15 + 1))
    counts = [r["count"] for r in ordering.in_ranges(ids, ["id"], 10).groupBy("_range").count().collect()]
    assert len(counts) == 10 and max(counts) < 2 * 100_000 / 10


def test_frequent_value_spreads_over_blocks(spark):
    """A third of the rows share one value: no partition gets more than its block."""
    values = spark.range(90_000).selectExpr("cast(if(id % 3 = 0, 7, id) as int) as value")
    parts = ordering.numbered_in_order(values, "value", block_rows=1000)
    sizes = parts.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert [r[0] for r in sizes] == [1000] * 90
