"""Parsing raw text lines into typed records.

Every parser adds a boolean ``valid`` column and takes ``on_error``:

* ``"keep"`` (default): keep every row, with nulls and ``valid = false``;
* ``"drop"``: keep only valid rows;
* ``"fail"``: stop the job at the first invalid row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import java_split, strict_int
from recordflow.functions.util import as_col

ON_ERROR = ("keep", "drop", "fail")


def _apply_on_error(df: DataFrame, on_error: str, what: str) -> DataFrame:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    if on_error == "drop":
        return df.where(F.col("valid"))
    if on_error == "fail":
        check = F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.lit(f"invalid {what} line"))
        )
        return df.where(check)
    return df


def drop_empty_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop lines of length zero (and nulls); white-space-only lines stay."""
    return df.where(F.length(F.col(col)) > 0)


def parse_int_lines(
    df: DataFrame, col: str = "value", out: str = "parsed", on_error: str = "keep"
) -> DataFrame:
    """Parse each line strictly as a 32-bit integer into ``out``."""
    parsed = df.withColumn(out, strict_int(col))
    parsed = parsed.withColumn("valid", F.col(out).isNotNull())
    return _apply_on_error(parsed, on_error, "integer")


@dataclass(frozen=True)
class FixedField:
    """A field of a fixed-width line.

    ``start`` is 1-based. ``length`` None means "to the end of the line".
    ``kind`` is ``"text"`` (kept as is) or ``"int"`` (strict 32-bit integer).
    """

    name: str
    start: int
    length: int | None = None
    kind: str = "text"


# Weather readings: yyyy, then month and day (not checked), then a signed
# integer temperature of any width from the ninth character on.
READING_FIELDS = (
    FixedField("year", 1, 4, "text"),
    FixedField("temperature", 9, None, "int"),
)


def _slice(c: Column, f: FixedField) -> Column:
    if f.length is None:
        text = F.substr(c, F.lit(f.start))
        need = f.start
    else:
        text = F.substr(c, F.lit(f.start), F.lit(f.length))
        need = f.start + f.length - 1
    return F.when(F.length(c) >= need, text)


def parse_fixed_width(
    df: DataFrame,
    col: str = "value",
    fields: Sequence[FixedField] = READING_FIELDS,
    on_error: str = "keep",
) -> DataFrame:
    """Cut fixed-width lines into fields.

    A text field is null when the line is too short to hold it. A line is
    valid when every int field is present and parses; text fields are not
    checked. Invalid lines get null int fields.
    """
    c = F.col(col)
    out = df
    checks = []
    for f in fields:
        piece = _slice(c, f)
        if f.kind == "int":
            piece = strict_int(piece)
            checks.append(piece.isNotNull())
        elif f.kind != "text":
            raise ValueError(f"unknown field kind {f.kind!r}")
        out = out.withColumn(f.name, piece)
    valid = F.lit(True)
    for check in checks:
        valid = valid & check
    out = out.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return _apply_on_error(out, on_error, "fixed-width")


def parse_readings(df: DataFrame, col: str = "value", on_error: str = "keep") -> DataFrame:
    """Parse ``yyyyMMdd<temperature>`` readings into ``year`` and ``temperature``."""
    return parse_fixed_width(df, col, READING_FIELDS, on_error)


def parse_delimited(
    df: DataFrame,
    col: str = "value",
    fields: Sequence[tuple[str, str]] = (("name", "text"), ("age", "int")),
    sep: str = ",",
    on_error: str = "keep",
) -> DataFrame:
    """Split delimited lines into positional fields (no quoting).

    Trailing empty fields are discarded first; a line needs at least as many
    fields as declared, and extra fields are ignored. Int fields must parse
    strictly.
    """
    parts = java_split(F.col(col), sep)
    out = df.withColumn("_parts", parts)
    valid = F.size(F.col("_parts")) >= len(fields)
    for i, (name, kind) in enumerate(fields):
        piece = F.try_element_at(F.col("_parts"), F.lit(i + 1))
        if kind == "int":
            piece = strict_int(piece)
            valid = valid & piece.isNotNull()
        elif kind != "text":
            raise ValueError(f"unknown field kind {kind!r}")
        out = out.withColumn(name, piece)
    valid = F.coalesce(valid, F.lit(False))
    out = out.withColumn("valid", valid).drop("_parts")
    for name, _ in fields:
        out = out.withColumn(name, F.when(F.col("valid"), F.col(name)))
    return _apply_on_error(out, on_error, "delimited")


def parse_people(df: DataFrame, col: str = "value", on_error: str = "keep") -> DataFrame:
    """Parse ``name,age`` lines into ``age int`` and ``name string``."""
    return parse_delimited(df, col, (("name", "text"), ("age", "int")), ",", on_error)


def keep_field_count(
    df: DataFrame, col: str, n: int, sep: str = ",", names: Sequence[str] | None = None
) -> DataFrame:
    """Keep lines with exactly ``n`` fields, empty fields counted.

    Unlike :func:`parse_delimited`, trailing empty fields count here, so
    ``"ed,"`` has two fields and ``"cy,h,"`` three. The fields are returned
    verbatim under ``names`` (default ``f1..fn``).
    """
    names = list(names or [f"f{i + 1}" for i in range(n)])
    if len(names) != n:
        raise ValueError("names must have n entries")
    parts = F.split(as_col(col), re.escape(sep), -1)
    kept = df.withColumn("_parts", parts).where(F.size("_parts") == n)
    for i, name in enumerate(names):
        kept = kept.withColumn(name, F.col("_parts")[i])
    return kept.drop("_parts")


def parse_int_column(df: DataFrame, col: str, on_error: str = "fail", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) a text column by its strict 32-bit integer.

    Defaults to failing the job on a bad value, as a hand-written integer
    parser would; ``"drop"`` skips such rows and ``"keep"`` leaves nulls.
    """
    target = out or col
    parsed = df.withColumn("_parsed", strict_int(col)).withColumn("valid", F.col("_parsed").isNotNull())
    parsed = _apply_on_error(parsed, on_error, "integer")
    return parsed.withColumn(target, F.col("_parsed")).drop("_parsed", "valid")
