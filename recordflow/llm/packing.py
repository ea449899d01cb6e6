"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the packing, and there
are at most as many lengths as a sequence has tokens. So the plan is made from
this small histogram, in runs of equal sequences, whatever the corpus holds:

* Pieces above a third of the capacity fit at most twice into a sequence. From
  the longest down, each is matched with the longest other one that still fits.
* The rest, from the longest down, go where the least room remains (best fit).

Spark then numbers the pieces of each length and looks up each one's place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from operator import neg

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.text import per_batch, saved

#: Parts into which the pieces of one length are numbered.
PARTS = 1024
#: Words whose tokens a Python worker remembers, at least; at most twice as many.
REMEMBERED = 500_000
#: Marks that follow a word. They are tokens of their own, so a space before them changes none.
MARKS_AFTER_WORD = r"([0-9a-z])([.,;:!?$%&*#)\"]+)"
#: Texts whose words are looked up together.
TEXTS = 1000
#: Bytes of new words encoded at once.
ENCODED_BYTES = 1 << 20


class WordTokens:
    """Token ids of texts for a vocabulary that ignores case and white space and splits marks from words.

    No token of such a vocabulary spans two words, so a word's tokens are
    looked up once and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole, *parts = (self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("A  Word,\nx1.", "a", "word", ",", "x1", "."))
        if whole != sum(parts, []) or [token.id for token in self.tokenizer.model.tokenize("word")] != parts[1]:
            raise ValueError(f"{path} must ignore case and white space and split marks from words")
        #: Tokens of words met since the memory was last full, and before that.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _remember(self, words: list[bytes], ids: bytes, cuts: np.ndarray) -> None:
        """Keep the part of ``ids`` up to each of the ``cuts`` as the tokens of the next word."""
        ends = (4 * cuts).tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def _learn_plain(self, words: list[bytes]) -> None:
        """Encode words of small ASCII letters, which need no preparation."""
        tokenize = self.tokenizer.model.tokenize
        found = [[token.id for token in tokenize(word.decode())] for word in words]
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        self._remember(words, ids, np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))

    def _learn(self, words: list[bytes]) -> None:
        """Encode words joined to one text, which costs far less than one by one."""
        text = b" ".join(words).decode("utf-8", "replace")
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(ids) // 4)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
        self._remember(words, ids, np.append(np.searchsorted(starts, spaces), len(starts)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; each different word is looked up once."""
        texts = texts.fill_null("")
        # Special tokens are told from other text by their case.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        parted = pc.replace_substring_regex(texts, MARKS_AFTER_WORD, r"\1 \2")
        split = pc.ascii_split_whitespace(parted)
        coded = split.flatten().dictionary_encode()
        found = self._tokens(coded.dictionary.cast(pa.binary()).to_pylist())
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        lengths = sizes[word]
        stops = np.append(0, np.cumsum(lengths))
        kind = np.int32 if max(stops[-1], len(ids)) < 1 << 31 else np.int64
        shift = ((np.cumsum(sizes) - sizes)[word] - stops[:-1]).astype(kind)
        tokens = ids[np.repeat(shift, lengths) + np.arange(stops[-1], dtype=kind)]
        edges = stops[split.offsets.to_numpy()]
        return (tokens[start:stop] for start, stop in zip(edges, edges[1:]))

    def _tokens(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [word for word in words if word not in known]
        if older:
            known.update((word, older[word]) for word in new if word in older)
            new = [word for word in new if word not in known]
        self._learn_plain([word for word in new if word.isalpha() and word.islower()])
        new = [word for word in new if word not in known]
        size, start = 0, 0
        for place, word in enumerate(new, 1):  # in texts of bounded size
            size += len(word)
            if size > ENCODED_BYTES or place == len(new):
                self._learn(new[start:place])
                size, start = 0, place
        return list(map(known.__getitem__, words))


_vocabularies: dict[str, WordTokens] = {}


def _pieces(path: str, capacity: int, end_id: int):
    """Cut each text's ids, closed by ``end_id``, into pieces of at most ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if path not in _vocabularies:
            _vocabularies[path] = WordTokens(path)
        tokens = _vocabularies[path]
        rows: list[tuple[int, int, int, int]] = []
        counts = []
        for at in range(0, batch.num_rows, TEXTS):
            for found_ids in tokens.encode(batch["text"].slice(at, TEXTS)):
                ids = found_ids.tobytes() + end
                found = [(k, 4 * capacity * k) for k in range(-(-len(ids) // (4 * capacity)))]
                counts.append(len(found))
                rows += [(k, start // 4, min(capacity, (len(ids) - start) // 4), zlib.crc32(ids[start : start + 4 * capacity])) for k, start in found]
        ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else ((),) * 4, kinds)]
        return pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Runs of equal sequences ``(number, [(length, pieces), ...])`` that hold all pieces."""
    left = dict(counts)
    open_at: dict[int, list[tuple[int, list]]] = {}

    def put(number: int, pieces: list[tuple[int, int]]) -> None:
        if number:
            open_at.setdefault(capacity - sum(length * n for length, n in pieces), []).append((number, pieces))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            fitting = large[bisect_left(large, length - capacity, key=neg) :]
            other = next((o for o in fitting if left[o] > (o == length)), None)
            if other is None:
                number, pieces = left[length], [(length, 1)]
            elif other == length:
                number, pieces = left[length] // 2, [(length, 2)]
            else:
                number, pieces = min(left[length], left[other]), [(length, 1), (other, 1)]
            put(number, pieces)
            for used, each in pieces:
                left[used] -= number * each
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for room in [*sorted(room for room in open_at if room >= length), capacity]:
            while left[length] and (room == capacity or open_at[room]):
                each = min(room // length, left[length])
                number, pieces = (left[length] // each, []) if room == capacity else open_at[room].pop()
                filled = min(number, left[length] // each)
                put(filled, [*pieces, (length, each)])
                put(number - filled, pieces)
                left[length] -= filled * each
    return [run for runs in open_at.values() for run in runs]


def _places(runs: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where the pieces of each length go, in order of their number.

    Rows: length, number of the first piece, pieces in each sequence, first
    sequence, offset in the sequence; sorted by length and number.
    """
    rows, taken, sequence = [], {}, 0
    for number, pieces in runs:
        offset = 0
        for length, each in pieces:
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + number * each
            offset += length * each
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece.

    A document is the token ids of its text followed by ``end_id``; a null or
    empty text is ``end_id`` alone. Only documents longer than ``capacity``
    are cut. ``tokenizer`` is the path of a word vocabulary for the tokenizers
    library that every executor can read. Each row is packed, so rows that
    repeat a ``doc_id`` are packed as often; an empty table gives no rows.
    Other columns are ignored.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = saved(per_batch(documents.select("doc_id", "text"), _pieces(tokenizer, capacity, end_id), columns), "pieces")
    # One row for each length, of which there are at most `capacity`.
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan(histogram, capacity))

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))
    parted = pieces.withColumn("part", part)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = parted.withColumn("number", in_part - 1).join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = (batch[c].to_numpy().astype(np.int64) for c in ("length", "number"))
        _, start, each, sequence, offset = places[np.searchsorted(edges, (length << 48) + number, "right") - 1].T
        nth = number - start
        new = [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in names), *new], [*names, "sequence_id", "offset"])

    edges = (places[:, 0] << 48) + places[:, 1]
    names = [c.split()[0] for c in columns.split(", ")]
    return per_batch(numbered.select(*names, "number"), place, columns + ", sequence_id long, offset long")
