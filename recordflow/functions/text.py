"""Text parsing and tokenising expressions.

Each function returns a ``Column`` so it can be used in ``select``/``where`` on
batch and streaming DataFrames alike, without Python UDFs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.util import as_col

# A strict decimal integer: optional sign, ASCII digits, nothing else.
# \A and \z anchor the whole text; "$" would let a final newline through.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Runs of characters that are not ASCII letters, digits or underscore
# separate words (the ASCII meaning of the regex class \W).
NON_WORD_PATTERN = r"[^A-Za-z0-9_]+"


def strict_int(col: Column | str) -> Column:
    """Parse text as a signed 32-bit integer, or null when it is not one.

    Accepts an optional ``+``/``-`` and ASCII digits only (leading zeros are
    fine). Spaces, carriage returns, decimals, exponents, hex and non-ASCII
    digits give null, as does a value outside the 32-bit range.
    """
    c = as_col(col)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast("int"))


def word_tokens(col: Column | str) -> Column:
    """Lower-case by Unicode rules, then split into ASCII word tokens.

    Returns an array of the non-empty tokens; ``café`` gives ``caf`` and text
    in other scripts gives nothing. Null input gives null.
    """
    parts = F.split(F.lower(as_col(col)), NON_WORD_PATTERN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def java_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields are kept. The empty string gives one empty
    field and text made only of separators gives none. Null gives null.
    """
    c = as_col(col)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def append_suffix(col: Column | str, suffix: str) -> Column:
    """Append a fixed suffix to text, with no trimming or case change."""
    return F.concat(as_col(col), F.lit(suffix))
