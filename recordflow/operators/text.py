"""Line splitting and suffix operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import append_suffix as append_suffix_col
from recordflow.functions.text import java_split


def split_on(df: DataFrame, col: str, sep: str, out: str = "word", pos: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per field of ``col`` split at ``sep`` (trailing empties dropped).

    With ``pos`` the 1-based field position is added under that name.
    """
    if pos is None:
        return df.select(*keep, F.explode(java_split(col, sep)).alias(out))
    exploded = df.select(*keep, F.posexplode(java_split(col, sep)).alias("_p", out))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias(pos), out)


def split_on_space(df: DataFrame, col: str = "value", out: str = "token", pos: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Tokens split at every single space; case and inner empty tokens kept."""
    return split_on(df, col, " ", out, pos, keep)


def split_on_tab(df: DataFrame, col: str = "line", out: str = "word", pos: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Fields split at every tab, one ``word`` row per field."""
    return split_on(df, col, "\t", out, pos, keep)


def append_suffix(df: DataFrame, col: str, suffix: str) -> DataFrame:
    """``col`` followed by ``suffix``, unchanged otherwise."""
    return df.withColumn(col, append_suffix_col(col, suffix))
