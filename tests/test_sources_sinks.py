"""Sources and sinks: files written here are read back."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from recordflow.operators.aggregates import tokenize_words
from recordflow.operators.events import audit_step, drop_header_step
from recordflow.operators.flows import encode_json
from recordflow.operators.ordering import numeric_sort
from recordflow.operators.parsing import parse_int_column
from recordflow.operators.relational import digest_column, sql_query
from recordflow.operators.text import split_on_space, split_on_tab
from recordflow.sinks.files import dated_file_sink, drain_sink, merge_new_keys
from recordflow.sinks.index import index_sink, read_bulk_files
from recordflow.sinks.text import kv_text_sink, read_kv_text
from recordflow.sinks.topic import json_topic_sink
from recordflow.sources.files import text_scan
from recordflow.sources.records import records_table
from recordflow.sources.topics import RECORD_SCHEMA, json_topic_table, topic_source


def test_text_scan_line_ends(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.txt")
    with open(path, "wb") as fh:
        fh.write(b"a\nb\r\nc\rd\n\nlast")
    assert [r.value for r in text_scan(spark, path).collect()] == ["a", "b", "c", "d", "", "last"]
    kept = [r.value for r in text_scan(spark, path, line_sep="\n").collect()]
    assert kept == ["a", "b\r", "c\rd", "", "last"]


def test_kv_text_round_trip_and_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("b\tx", 2), ("a", 1), ("B", 3)], "line string, count long")
    out = os.path.join(scratch_dir, "kv")
    kv_text_sink(df, out, "line", "count")
    back = sorted(tuple(r) for r in read_kv_text(spark, out, "line", "count").collect())
    assert back == [("B", 3), ("a", 1), ("b\tx", 2)]
    with pytest.raises(Exception):
        kv_text_sink(df, out, "line", "count")


def test_records_table_and_sql(spark):
    people = records_table(spark, [(1, "abc"), (2, "abc"), (3, "abc"), (1, "abc"), (1, "abc"), (2, "test")], view="person")
    assert people.columns == ["age", "name"]
    older = sql_query(spark, "SELECT * FROM person WHERE age > 1")
    assert sorted(tuple(r) for r in older.collect()) == [(2, "abc"), (2, "test"), (3, "abc")]


def test_numeric_sort_and_int_column(spark):
    df = spark.createDataFrame([("10",), ("2",), ("",), ("-3",), ("2",), ("+07",)], "value string")
    assert [r.value for r in numeric_sort(df).collect()] == [-3, 2, 2, 7, 10]
    bad = spark.createDataFrame([("1",), (" 5",)], "value string")
    with pytest.raises(Exception):
        parse_int_column(bad, "value").collect()
    assert [r.value for r in parse_int_column(bad, "value", on_error="drop").collect()] == [1]


def test_split_and_token_operators(spark):
    df = spark.createDataFrame([("a  b  ",), ("a b\t\tc\t",)], "line string")
    assert [r.token for r in split_on_space(df.limit(1), "line").collect()] == ["a", "", "b"]
    assert [r.word for r in split_on_tab(df.where(F.col("line").contains("\t"))).collect()] == ["a b", "", "c"]
    assert sorted(r.word for r in tokenize_words(df, "line").collect()) == ["a", "a", "b", "b", "c"]


def test_digest_and_json_columns(spark):
    df = spark.createDataFrame([("abc", 90.0, None)], "p string, flowId double, requestTime double")
    assert digest_column(df, "p").first().digest == "900150983cd24fb0d6963f7d28e17f72"
    assert json.loads(encode_json(df, ["flowId", "requestTime"]).first().value) == {"flowId": 90.0}
    assert json.loads(encode_json(df, ["flowId", "requestTime"], keep_nulls=True).first().value) == {
        "flowId": 90.0, "requestTime": None}


def test_dated_sink_requires_path_and_reads_back_dates(spark, scratch_dir):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2019, 12, 30, tzinfo=dt.timezone.utc), "x")], "ts timestamp, v string")
    with pytest.raises(ValueError):
        dated_file_sink(df, None, "ts")
    out = os.path.join(scratch_dir, "dated")
    dated_file_sink(df, out, "ts")
    assert os.path.isdir(os.path.join(out, "dt=2019-12-30"))
    assert spark.read.parquet(out).first().dt == dt.date(2019, 12, 30)


def test_index_sink_files_and_transport(spark, scratch_dir):
    docs = spark.createDataFrame([(1, '{"data":"say \\"hi\\""}'), (2, '{"data":null}')], "doc_id long, document string")
    out = os.path.join(scratch_dir, "bulk")
    index_sink(docs, "messages", path=out)
    back = {r.doc_id: json.loads(r.document) for r in read_bulk_files(spark, out).collect()}
    assert back == {"1": {"data": 'say "hi"'}, "2": {"data": None}}

    # A transport made up for this test: acknowledges every document it is given.
    def accept_all(entries):
        return [True] * len(entries)

    acks = index_sink(docs.repartition(2), "messages", transport=accept_all, batch_size=1).collect()
    assert sum(r.documents for r in acks) == 2 and sum(r.acknowledged for r in acks) == 2
    with pytest.raises(ValueError):
        index_sink(docs, "messages")


def test_topic_files_round_trip(spark, scratch_dir):
    import datetime as dt

    rows = [(0, 1, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), None, '{"flowId":90.0,"requestTime":1}'),
            (0, 2, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), None, "bad")]
    out = os.path.join(scratch_dir, "topic")
    json_topic_sink(spark.createDataFrame(rows, RECORD_SCHEMA), "parquet", out)
    records = topic_source(spark, "parquet", out, streaming=False)
    table = json_topic_table(records, "flows_view")
    assert [tuple(r) for r in spark.sql("SELECT flowId, requestTime FROM flows_view").collect()] == [("90.0", "1")]
    assert table.count() == 1


def test_merge_is_idempotent(spark, scratch_dir):
    rows = spark.createDataFrame([(0, 1, "a"), (0, 1, "a"), (1, 5, "b")], "p int, o long, v string")
    target = os.path.join(scratch_dir, "landed")
    assert merge_new_keys(spark, rows, target, ["p", "o"], "p", "o") == 2
    assert merge_new_keys(spark, rows, target, ["p", "o"], "p", "o") == 0
    more = spark.createDataFrame([(1, 5, "b"), (1, 6, "c")], "p int, o long, v string")
    assert merge_new_keys(spark, more, target, ["p", "o"], "p", "o") == 1
    assert spark.read.parquet(target).count() == 3


def test_audit_step(spark):
    ev = spark.createDataFrame([({"id": "7"}, bytearray(b"ab")), ({"id": "99"}, bytearray(b"c"))],
                               "headers map<string,string>, body binary")
    out, before, after = audit_step(ev, drop_header_step("id", "99"), "t")
    drain_sink(out)
    assert (before.get["events"], before.get["bytes"], after.get["events"], after.get["bytes"]) == (2, 3, 1, 2)


def test_line_counts_from_text_files(spark, scratch_dir):
    from recordflow.plans.lines import duplicate_line_counts_in_files

    src = os.path.join(scratch_dir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("b\na\nb\n\n \nB\nb \n")
    with open(os.path.join(src, "b.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a\nx\r\n")
    got = sorted(tuple(r) for r in duplicate_line_counts_in_files(spark, src, os.path.join(scratch_dir, "out")).collect())
    assert got == [(" ", 1), ("B", 1), ("a", 2), ("b", 2), ("b ", 1), ("x\r", 1)]


def test_numbered_text_files_are_in_position_order(spark, scratch_dir):
    import glob

    from recordflow.operators.ordering import numbered_in_order

    values = [5, 3, 3, 9, -1, 3, 7, 0, 3, 3] * 7
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(4)
    out = os.path.join(scratch_dir, "numbered")
    kv_text_sink(numbered_in_order(df, "value", block_rows=8), out, "position", "value", sort=False)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == [f"{i + 1}\t{v}" for i, v in enumerate(sorted(values))]
    assert len(glob.glob(f"{out}/part-*")) > 1


def test_cli_resolves_jobs():
    from recordflow.cli import resolve
    from recordflow.plans.lines import yearly_max_temperature

    assert resolve("lines.yearly_max_temperature") is yearly_max_temperature
    with pytest.raises(SystemExit):
        resolve("yearly_max_temperature")
    with pytest.raises(SystemExit):
        resolve("lines.nothing_here")


def test_dated_sink_hourly_pattern_in_utc(spark, scratch_dir):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2019, 12, 30, 23, 30, tzinfo=dt.timezone.utc), "x")], "ts timestamp, v string")
    old = spark.conf.get("spark.sql.session.timeZone")
    out = os.path.join(scratch_dir, "hourly")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        dated_file_sink(df, out, "ts", pattern="yyyy-MM-dd-HH")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert os.path.isdir(os.path.join(out, "dt=2019-12-30-23"))
    with pytest.raises(ValueError):
        dated_file_sink(df, os.path.join(scratch_dir, "weekly"), "ts", pattern="YYYY-MM-dd")


def test_merge_into_many_partitions(spark, scratch_dir):
    rows = spark.createDataFrame([(p, o, "v") for p in range(6) for o in range(3)], "p int, o long, v string")
    target = os.path.join(scratch_dir, "wide")
    assert merge_new_keys(spark, rows, target, ["p", "o"], "p", "o") == 18
    more = spark.createDataFrame([(p, o, "v") for p in range(6) for o in range(2, 5)], "p int, o long, v string")
    assert merge_new_keys(spark, more, target, ["p", "o"], "p", "o") == 12
    assert spark.read.parquet(target).count() == 30


def test_broker_source_is_wired_to_the_kafka_format(spark):
    # No broker connector is installed here: the reader must ask for it by name.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic_source(spark, "kafka", **{"kafka.bootstrap.servers": "localhost:1", "subscribe": "flows"})


def test_text_scan_skips_byte_order_mark(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bom.txt")
    with open(path, "wb") as fh:
        fh.write("\ufeffa\r\nb\n".encode("utf-8"))
    assert [r.value for r in text_scan(spark, path).collect()] == ["a", "b"]


def test_merge_into_a_target_whose_first_load_was_empty(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 1, "v"), (1, 1, "v")], "p int, o long, v string")
    target = os.path.join(scratch_dir, "empty-first")
    assert merge_new_keys(spark, rows.limit(0), target, ["p", "o"], "p", "o") == 0
    assert merge_new_keys(spark, rows, target, ["p", "o"], "p", "o") == 1
    assert spark.read.parquet(target).count() == 1


def test_archive_has_few_files_per_day(spark, scratch_dir):
    df = spark.range(400, numPartitions=40).selectExpr("id", "timestamp_seconds(86400 * (id % 3)) as ts")
    out = os.path.join(scratch_dir, "days")
    dated_file_sink(df, out, "ts")
    days = [d for d in os.listdir(out) if d.startswith("dt=")]
    assert len(days) == 3
    assert all(sum(f.endswith(".parquet") for f in os.listdir(os.path.join(out, d))) <= 2 for d in days)


def test_byte_order_marks_stay_in_keys(spark, scratch_dir):
    from recordflow.plans import lines

    spark.createDataFrame([(1, "\ufeff2000101+7"), (2, "\ufeff2000101-3")], "line_id long, value string").write.parquet(f"{scratch_dir}/temp_lines.parquet")
    assert [tuple(r) for r in lines.yearly_max_temperature(spark, scratch_dir).collect()] == [("\ufeff200", 7)]
    spark.createDataFrame([("\ufeffA",)], "value string").write.parquet(f"{scratch_dir}/text_lines.parquet")
    assert [tuple(r) for r in lines.duplicate_line_counts(spark, scratch_dir).collect()] == [("\ufeffA", 1)]
