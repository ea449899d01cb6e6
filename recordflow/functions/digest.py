"""Checksums and reproducible pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.util import as_col


def md5_hex(col: Column | str) -> Column:
    """32 lower-case hex characters of the MD5 of the text's UTF-8 bytes.

    An unsalted checksum for matching digest lists, not password storage.
    """
    return F.md5(as_col(col).cast("binary"))


def seeded_draw(*parts: Column | str) -> Column:
    """An unsigned 32-bit number drawn from the MD5 of the joined parts.

    The parts are concatenated as text, hashed, and the first eight hex digits
    read as an unsigned integer (bigint). Equal inputs always give equal
    draws, so replays and re-runs reproduce the same values.
    """
    text = F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(text.cast("binary")), 1, 8), 16, 10).cast("bigint")
