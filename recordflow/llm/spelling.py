"""Spelling variants: words one edit apart, grouped under their most common form.

A word is described by how often it has each letter. One inserted, deleted or
replaced letter moves these counts by a squared distance of one or two, and
squared distances of many words at once follow from one matrix product of
their counts. Pairs that are near by their counts and at most one apart in
length are then compared letter by letter.

**Bringing near words together.** The letters are dealt into four groups. An
edit touches the counts of at most two letters, so two groups stay unchanged.
Each word is therefore listed under the counts of every two groups, near words
meet in at least one of these six lists, and a pair counts only in the first.
Long lists are cut into tiles that are compared two at a time, so no task has
to hold a whole list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text import per_batch, saved
from recordflow.workspace import cut_lineage

#: Letters of a word: ASCII and the accented ones of Western European languages.
LETTER = "[A-Za-zÀ-ÿ]"
ASCII_CAPITALS, ASCII_SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Groups that the letters are dealt into, and the lists that a word is in.
GROUPS = 4
LISTS = tuple(combinations(range(GROUPS), 2))
#: Words of a list that are compared with each other in one piece.
TILE_WORDS = 8192
#: Words compared at once with those of similar length.
BLOCK_WORDS = 512
#: Letters at each end of a word that are compared first.
EDGE = 3
#: Words in lists that are compared together, at least.
TOGETHER = 128
#: Rows that a task holds, about.
TASK_ROWS = 1 << 17
#: Bytes of letters compared at once.
COMPARED_BYTES = 1 << 24


def letter_runs(text: Column | str, shortest: int = 1) -> Column:
    """All runs of letters in a text that have at least ``shortest``."""
    return F.regexp_extract_all(text, F.lit(f"({LETTER}{{{shortest},}})"))


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, ASCII_CAPITALS, ASCII_SMALL))


def frequent_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for the long and repeated ones among the rows of ``words``."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class _Words:
    """Letters of many words, whose code points are all below 256."""

    def __init__(self, words: pa.Array) -> None:
        letters = [word.encode("latin-1") for word in words.to_pylist()]
        self.lengths = np.fromiter(map(len, letters), np.int64, len(letters))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(letters), np.uint8)
        #: The first and last letters of each word as numbers; an edit leaves one of the two as it is.
        self.heads, self.tails = (np.frombuffer(b"".join(part.ljust(4) for part in parts), np.uint32) for parts in ([w[:EDGE] for w in letters], [w[-EDGE:] for w in letters]))

    def group_keys(self) -> np.ndarray:
        """One row per group of letters: a hash of each word's counts of them."""
        weights = np.random.default_rng(1).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
        groups = np.arange(256) % GROUPS
        keys = [np.add.reduceat(np.where(groups == g, weights, np.uint64(0))[self.letters], self.starts) for g in range(GROUPS)]
        return np.array(keys).reshape(GROUPS, -1).view(np.int64)

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """How often each of the ``rows`` has each letter, in numbers whose products are exact."""
        row = np.repeat(np.arange(len(rows)), self.lengths[rows])
        place = np.arange(len(row)) - np.repeat(np.cumsum(self.lengths[rows]) - self.lengths[rows], self.lengths[rows])
        letter = self.letters[self.starts[rows][row] + place]
        used, column = np.unique(letter, return_inverse=True)
        table = np.bincount(row * len(used) + column, minlength=len(rows) * len(used)).reshape(len(rows), -1)
        return table.astype(np.float32 if self.lengths[rows].max() < 4096 else np.float64)

    def one_edit(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Whether one edit turns each of ``short`` into the word of ``long``, which may be one longer."""
        same = np.zeros(len(short), bool)
        sizes = np.frexp(self.lengths[long])[1]
        for size in np.unique(sizes):
            pairs = np.flatnonzero(sizes == size)
            for chunk in np.array_split(pairs, len(pairs) * (1 << int(size)) // COMPARED_BYTES + 1):
                same[chunk] = self._one_edit(short[chunk], long[chunk])
        return same

    def _one_edit(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        place = np.arange(self.lengths[long].max())
        inside = place < self.lengths[short][:, None]
        of_short = np.take(self.letters, self.starts[short][:, None] + place, mode="clip")
        of_long, next_of_long = (np.take(self.letters, self.starts[long][:, None] + place + k, mode="clip") for k in (0, 1))
        differs = (of_short != of_long) & inside
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), len(place))
        shifted = (of_short != next_of_long) & inside & (place >= first[:, None])
        return np.where(self.lengths[short] == self.lengths[long], differs.sum(axis=1) == 1, ~shifted.any(axis=1))


def _list_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every word once for each of its lists."""
    groups = _Words(batch["word"]).group_keys() if batch.num_rows else np.zeros((GROUPS, 0), np.int64)
    keys = np.concatenate([groups[a] * 3 + groups[b] * 5 + number for number, (a, b) in enumerate(LISTS)])
    numbers = np.repeat(np.arange(len(LISTS), dtype=np.int32), batch.num_rows)
    row = pa.array(np.tile(np.arange(batch.num_rows), len(LISTS)))
    return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(keys), batch["word"].take(row), batch["n"].take(row)], ["list", "key", "word", "n"])


def _near_rows(words: _Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``rows`` whose letter counts and lengths are as near as one edit leaves them."""
    rows = rows[np.argsort(words.lengths[rows])]
    counts, lengths = words.counts(rows), words.lengths[rows]
    heads, tails = words.heads[rows], words.tails[rows]
    squares = np.einsum("ij,ij->i", counts, counts)
    left, right = [], []
    for start in range(0, len(rows), BLOCK_WORDS):
        stop = min(start + BLOCK_WORDS, len(rows))
        end = np.searchsorted(lengths, lengths[stop - 1] + 1, "right")
        distance = squares[start:end] - 2 * (counts[start:stop] @ counts[start:end].T) + squares[start:stop, None]
        close = np.flatnonzero(distance <= 2)
        i, j = np.divmod(close[distance.ravel()[close] > 0], end - start)  # words of the same letters take two edits
        i, j = start + i, start + j
        ahead = (i < j) & (lengths[j] - lengths[i] <= 1) & ((heads[i] == heads[j]) | (tails[i] == tails[j]) | (lengths[i] < 2 * EDGE))
        left.append(rows[i[ahead]])
        right.append(rows[j[ahead]])
    return np.concatenate(left), np.concatenate(right)


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of some lists: how many near words it meets there, and the most common."""
    table = table.combine_chunks()
    spelled, n = table["word"].combine_chunks(), table["n"].to_numpy()
    words = _Words(spelled)
    number, key, tile, other = (table[c].to_numpy() for c in ("list", "key", "tile", "other"))
    order = np.lexsort([other, tile, key, number])
    starts = np.flatnonzero(np.any([np.diff(c[order], prepend=~c[order[0]]) != 0 for c in (other, tile, key, number)], axis=0))
    met = np.empty(len(order), np.int64)
    met[order] = np.repeat(starts, np.diff(np.append(starts, len(order))))
    # Short lists are compared together, which costs less than one by one.
    together = starts[np.unique(starts // TOGETHER, return_index=True)[1]]
    i, j = (np.concatenate(side) for side in zip(*(_near_rows(words, rows) for rows in np.split(order, together[1:]))))
    # Of two different tiles, only words of one and the other are compared.
    home = table["home"].to_numpy()
    meant = (met[i] == met[j]) & ((home[i] != home[j]) | (tile[i] == other[i]))
    i, j = i[meant], j[meant]
    groups = words.group_keys()
    unchanged = groups[:, i] == groups[:, j]
    meant = np.argmax([unchanged[a] & unchanged[b] for a, b in LISTS], axis=0) == number[i]
    i, j = i[meant], j[meant]
    near = words.one_edit(i, j)
    word, near = np.concatenate([i[near], j[near]]), np.concatenate([j[near], i[near]])
    rank = np.empty(len(order), np.int64)
    rank[pc.sort_indices(spelled).to_numpy()] = np.arange(len(order))
    best = np.lexsort([rank[near], -n[near], word])
    firsts = np.flatnonzero(np.diff(word[best], prepend=-1))
    found, form = word[best][firsts], near[best][firsts]
    return pa.table({"word": spelled.take(pa.array(found)), "n_near": np.diff(np.append(firsts, len(best))), "form": spelled.take(pa.array(form)), "form_n": n[form]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word that others are one edit away from.

    ``n_near`` counts them, and ``form`` is the most common of them, the first in
    code-point order among equals, with its count. ``words`` has each ``word``
    once, made of :data:`LETTER`, and its count ``n``.
    """
    listed = saved(per_batch(words.select("word", "n"), _list_words, "list int, key long, word string, n long"), "listed-words")
    long_lists = cut_lineage(listed.groupBy("list", "key").agg(F.count("*").alias("size")).where(F.col("size") > TILE_WORDS))
    long_lists = long_lists.withColumn("tiles", F.ceil(F.col("size") / TILE_WORDS))
    more = long_lists.agg(F.sum(F.col("size") * (F.col("tiles") - 1))).first()[0] or 0
    tasks = max(1, (listed.count() + more) // TASK_ROWS)
    tiled = listed.join(long_lists.drop("size"), ["list", "key"], "left").fillna(1, ["tiles"])
    tiled = tiled.withColumn("home", F.pmod(F.xxhash64("word"), "tiles"))
    met = tiled.withColumn("with", F.explode(F.expr("sequence(0L, tiles - 1)")))
    met = met.select("list", "key", "word", "n", "home", F.least("home", "with").alias("tile"), F.greatest("home", "with").alias("other"))
    task = F.pmod(F.xxhash64("list", "key", "tile", "other"), F.lit(tasks))
    found = met.groupBy(task.alias("task")).applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of forms end, from each ``word`` and its ``form``."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the ``words``.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The most common of them is the word's ``form`` if it is at least ``ratio``
    times as common as the word, else null. ``root`` is where the forms of forms
    end, or the word itself. An empty table gives no rows. Words of any length
    are compared in full, and columns other than ``word`` and ``n`` are ignored.
    """
    words = saved(words.select("word", "n"), "counted-words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = saved(near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ), "near-words")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
