"""Expressions for agent events: string headers plus a byte body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.util import as_col


def header_value(headers: Column | str, key: str) -> Column:
    """The header's value as stored, or null when the key is absent."""
    return F.try_element_at(as_col(headers), F.lit(key))


def body_text(body: Column | str) -> Column:
    """Decode a body as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(as_col(body).cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of text, unchanged."""
    return as_col(text).cast("binary")


def id_header_map(id_col: Column | str) -> Column:
    """A header map with the single entry ``id`` set to the value as text."""
    return F.create_map(F.lit("id"), as_col(id_col).cast("string"))
