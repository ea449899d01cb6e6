"""Text expressions equal plain-Python statements on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions import java_split, strict_int, word_tokens
from tests.bruteforce import java_split as py_split

# Letters, digits, separators and signs, plus characters whose case mapping
# is special: dotted capital I, Kelvin sign, sharp s, capital and final
# sigma, e acute, angstrom sign, a CJK letter, an emoji, an Arabic-Indic
# digit, a no-break space and a line separator.
ALPHABET = list("aAzZ09_ ,\t\r\n+-.e'") + [
    "\u0130", "\u212a", "\u00df", "\u03a3", "\u03c2", "\u00e9", "\u212b", "\u4f60", "\U0001f600", "\u0663",
    "\u00a0", "\u2028",
]
LINES = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=14), min_size=1, max_size=30)
NUMBERS = st.lists(
    st.one_of(
        st.integers(-(2**33), 2**33).map(str),
        st.from_regex(r"\A[+-]?0*[0-9]{1,12}\Z", fullmatch=True),
        st.text(alphabet=st.sampled_from(list("+-0123456789 .e\n\u0663")), max_size=12),
    ),
    min_size=1,
    max_size=30,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r.out for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


def _py_int(s: str):
    if re.fullmatch(r"[+-]?[0-9]+", s, flags=re.ASCII) and "\n" not in s:
        n = int(s)
        return n if -(2**31) <= n < 2**31 else None
    return None


@SETTINGS
@given(NUMBERS)
def test_strict_int(spark, values):
    assert _column(spark, values, strict_int("v")) == [_py_int(v) for v in values]


@SETTINGS
@given(LINES)
def test_word_tokens(spark, values):
    expected = [[t for t in re.split(r"[^A-Za-z0-9_]+", v.lower()) if t] for v in values]
    assert _column(spark, values, word_tokens("v")) == expected


@SETTINGS
@given(LINES, st.sampled_from([" ", "\t", ","]))
def test_java_split(spark, values, sep):
    assert _column(spark, values, java_split("v", sep)) == [py_split(v, sep) for v in values]


@SETTINGS
@given(LINES)
def test_lower_agrees_with_python(spark, values):
    assert _column(spark, values, F.lower("v")) == [v.lower() for v in values]


PERSON_ALPHABET = list("ab ,,,0123456789+-.\"") + ["\u00e9", "\t"]
PERSON_LINES = st.lists(st.text(alphabet=st.sampled_from(PERSON_ALPHABET), max_size=10), min_size=1, max_size=30)


@SETTINGS
@given(PERSON_LINES)
def test_people_parse(spark, values):
    from recordflow.operators.parsing import parse_people

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = {r.line_id: (r.age, r.name, r.valid) for r in parse_people(df).collect()}
    for i, v in enumerate(values):
        fields = py_split(v, ",")
        age = _py_int(fields[1]) if len(fields) >= 2 else None
        expected = (age, fields[0], True) if age is not None else (None, None, False)
        assert got[i] == expected, v
