"""Names that people probably meant: those within two edits of what they typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _shortened(texts: Column) -> Column:
    """Every text of an array without one of its characters."""

    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(texts, without_one)))


def _neighbourhood(name: str) -> Column:
    """Hashes of a name and of what is left of it without one or two characters.

    They fill most of the shuffle. 40 bits keep them short, and different texts
    still rarely meet; those that do are told apart when edits are counted.
    """
    one = _shortened(F.array(name))
    texts = F.array_distinct(F.concat(F.array(name), one, _shortened(one)))
    return F.transform(texts, lambda text: F.shiftrightunsigned(F.xxhash64(text), 24))


def near_names(unknown: DataFrame, known: DataFrame, name: str, known_name: str) -> DataFrame:
    """``(name, known_name, edits)`` for distinct names one or two edits apart.

    An edit inserts, removes or replaces one character. Two names within two
    edits leave the same text once at most two characters are removed from each,
    so they meet under the hash of that text; the edits are then counted. Names
    longer than any known one by more than two characters can't be near and
    aren't taken apart, however long they are. Null names are left out.
    """
    targets = known.select(known_name).where(F.col(known_name).isNotNull()).distinct()
    longest = targets.agg(F.max(F.length(known_name))).first()[0]
    typed = unknown.select(name).where(F.length(name) <= (-1 if longest is None else longest + MAX_EDITS)).distinct()
    left = typed.select(name, F.explode(_neighbourhood(name)).alias("_left"))
    right = targets.select(known_name, F.explode(_neighbourhood(known_name)).alias("_left"))
    # Spark takes the many texts of a name for a single row and would broadcast them all.
    met = left.hint("merge").join(right, "_left")
    near = met.select(name, known_name, F.levenshtein(name, known_name, MAX_EDITS).alias("edits"))
    return near.where(F.col("edits").between(1, MAX_EDITS)).distinct()
