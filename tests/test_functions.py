"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from recordflow.functions import (
    append_suffix,
    body_text,
    epoch_millis,
    java_split,
    md5_hex,
    seeded_draw,
    strict_int,
    utc_date,
    word_tokens,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_strict_int_accepts_only_plain_decimal_integers(spark):
    values = ["10", "+07", "-0", "007", "2147483647", "-2147483648", " 5", "5 ", "5.0", "x", "2147483648",
              "", "1e3", "0x1F", "\u0663", "5\n", "5\r", None]
    got = _one(spark, values, strict_int("v"))
    assert got == [10, 7, 0, 7, 2147483647, -2147483648] + [None] * 12


def test_word_tokens_lowercase_ascii_words(spark):
    got = _one(spark, ["Hello, hello WORLD_1 it's café 你好", "", "   ", "İstanbul", None], word_tokens("v"))
    assert got[0] == ["hello", "hello", "world_1", "it", "s", "caf"]
    assert got[1] == [] and got[2] == []
    # Unicode's full lower-casing turns U+0130 into "i" and a combining dot.
    assert got[3] == ["i", "stanbul"]
    assert got[4] is None


def test_java_split_drops_trailing_empty_fields(spark):
    got = _one(spark, ["a  b  ", " a", "", "  ", "a", "a b"], java_split("v", " "))
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a"], ["a", "b"]]
    tabs = _one(spark, ["a b\t\tc\t", "\t\t", "x"], java_split("v", "\t"))
    assert tabs == [["a b", "", "c"], [], ["x"]]


def test_java_split_treats_separator_literally(spark):
    assert _one(spark, ["a.b..", "..a"], java_split("v", ".")) == [["a", "b"], ["", "", "a"]]


def test_suffix_chain(spark):
    out = _one(spark, ["nathan", ""], append_suffix(append_suffix("v", "!!!"), " Hello World!"))
    assert out == ["nathan!!! Hello World!", "!!! Hello World!"]


def test_md5_hex_is_lower_case_utf8_digest(spark):
    # Made-up passwords.
    values = ["", "abc", "pässwörd", None]
    got = _one(spark, values, md5_hex("v"))
    assert got[:3] == [hashlib.md5(v.encode("utf-8")).hexdigest() for v in values[:3]]
    assert got[1] == "900150983cd24fb0d6963f7d28e17f72"
    assert got[3] is None


def test_seeded_draw_matches_md5_prefix(spark):
    df = spark.createDataFrame([(7,)], "t long")
    got = df.select(seeded_draw(F.lit("42:"), F.col("t").cast("string"))).first()[0]
    assert got == int(hashlib.md5(b"42:7").hexdigest()[:8], 16)


def test_body_text_replaces_invalid_utf8(spark):
    bodies = [b"Hello World :1", b"", b"ab\xff\xfecd\xe2\x82", b"\xed\xa0\x80x", b"\xf0\x9f\x98"]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "b binary")
    got = [r[0] for r in df.select(body_text("b")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in bodies]


def test_utc_date_and_epoch_millis_ignore_session_zone(spark):
    import datetime as dt

    ts = dt.datetime(2019, 12, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("ts").alias("d"), epoch_millis("ts").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2019, 12, 30)
    assert row.m == 1577750399999
