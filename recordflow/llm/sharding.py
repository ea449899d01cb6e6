"""Reproducible shuffling of a table into shards through a Feistel permutation.

Rows are numbered in the order of their key, and a keyed permutation of these
numbers gives each row its place in the shuffled order. Nothing about the
shuffle is stored: the place follows from the number and the seed alone, and
the number from the place, so a reader can compute which shard and slot holds
a row, or which row comes next after a restart.

A Feistel network permutes the numbers below a power of four. The places that
fall beyond the number of rows are permuted again until they land below it
(cycle walking), which keeps the permutation one to one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text import saved
from recordflow.operators.ordering import prefix_before

SHARDS = 16
SEED = 42
#: Times that each half is mixed with the other.
ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned numbers."""
    mixed = values + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


class Shuffle:
    """A permutation of the numbers from 0 to ``rows`` - 1, fixed by ``seed``."""

    def __init__(self, rows: int, seed: int = SEED) -> None:
        self.rows = rows
        self.half = np.uint64(max(1, -(-(max(rows, 1) - 1).bit_length() // 2)))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = [int(k) for k in np.random.SeedSequence(seed % (1 << 64)).generate_state(ROUNDS, np.uint64)]

    def _once(self, numbers: np.ndarray) -> np.ndarray:
        left, right = numbers >> self.half, numbers & self.mask
        for key in self.keys:
            left, right = right, left ^ _mixed(right, key) & self.mask
        return left << self.half | right

    def _back(self, places: np.ndarray) -> np.ndarray:
        left, right = places >> self.half, places & self.mask
        for key in reversed(self.keys):
            left, right = right ^ _mixed(left, key) & self.mask, left
        return left << self.half | right

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        out = step(np.asarray(numbers).astype(np.uint64))
        while len(beyond := np.flatnonzero(out >= np.uint64(self.rows))):
            out[beyond] = step(out[beyond])
        return out.astype(np.int64)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each row number in the shuffled order."""
        return self._walk(numbers, self._once)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """The row number at each place of the shuffled order."""
        return self._walk(places, self._back)


def shuffled(rows: DataFrame, key: Sequence[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with the ``shard`` and ``slot`` that each gets in a seeded shuffle.

    Shards are numbered from 0 and hold equally many rows, at most one apart;
    the slots of each go from 0 without a gap. The same rows and seed give the
    same result however the table is partitioned, as long as rows with equal
    ``key`` columns are equal. Null keys come first, and repeated rows get
    places of their own. An empty table gives no rows. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced, others stay as they are.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Equal keys are told apart by their place in the input, so that a key with very many rows can be split.
    keyed = rows.select(F.struct(*key).alias("key"), F.struct("*").alias("row"), F.monotonically_increasing_id().alias("copy"), F.lit(1).alias("one"))
    numbered = saved(prefix_before(keyed, ["key", "copy"], "one", "number").select("row", "number"), "numbered-rows")
    shuffle = Shuffle(numbered.count(), seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffle.places(numbers.to_numpy()))

    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    placed = numbered.withColumn("place", place("number"))
    return placed.select(*kept, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write rows from :func:`shuffled` to one folder per shard, in order of their slots.

    A large shard has several files, which follow each other by name. ``path``
    must not exist yet.
    """
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
