"""Removal of passages that an earlier document already has.

A *window* is a run of ``min_words`` consecutive words. Every word covered by
a window whose words also stand in a document with a smaller ``doc_id`` is
removed.

The words of earlier documents are held in suffix automata, through which
later documents are streamed: the automaton tells at each word how many words
up to it stand in an earlier document. One automaton of a whole corpus can't
be broadcast, so the corpus is cut into shards that can only match within
themselves:

1. Of every window, the half-window with the smallest hash is its *anchor*.
   Equal windows have equal anchors, wherever they stand. Neighbouring windows
   with one anchor form a *passage*.
2. Passages are grouped by anchor and content. A passage that an earlier
   document has in full is removed without looking at it again.
3. What remains are the different passages around one anchor, mostly the edges
   of copied text. Each anchor's passages are a shard with an automaton of its
   own; each passage is streamed through it before it is added.

If very many different passages share an anchor, their windows are compared by
hash instead, which aggregates without bringing them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordflow.llm.text import per_batch, saved, with_text_bytes

#: What a text is known by: rows may repeat a ``doc_id`` with another text.
TEXT = ("doc_id", "copy")
#: Different passages around one anchor that an automaton takes.
SHARD_PASSAGES = 1000
#: Base of the polynomial hashes of word sequences, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C1B
INVERSE = pow(BASE, -1, 1 << 64)


class SuffixAutomaton:
    """All runs of words in the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of exactly the runs that reach ``target`` from ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run known that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


class _Sequences:
    """Hashes of runs of words, from prefix sums of a polynomial modulo 2^64."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        powers = np.full(len(words) + 1, BASE, np.uint64)
        powers[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:-1], dtype=np.uint64)])
        powers[1:] = INVERSE
        self.scale = np.cumprod(powers)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A hash of the words from each ``start`` up to ``stop``, and of their number."""
        mixed = (self.sums[stop] - self.sums[start]) * self.scale[start] + (stop - start).astype(np.uint64)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)


def passages(words: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start and end of each passage of a text."""
    windows = len(words) - min_words + 1
    if windows < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    size = (min_words + 1) // 2
    sequences = _Sequences(words)
    starts = np.arange(len(words) - size + 1)
    hashes = sequences.of(starts, starts + size)
    anchor = np.lib.stride_tricks.sliding_window_view(hashes, min_words - size + 1).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    stop = np.append(first[1:], windows) + min_words - 1
    return hashes[anchor[first]], sequences.of(first, stop), first, stop


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _rows(batch_ids: pa.Array, counts: list[int]) -> pa.Array:
    """Each id as often as its count."""
    return batch_ids.take(pa.array(np.repeat(np.arange(len(counts)), counts)))


def _find_passages(min_words: int):
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [passages((text or b"").split(), min_words) for text in batch["text"].to_pylist()]
        columns = [np.concatenate([np.zeros(0, kind), *part]) for kind, part in zip((np.uint64, np.uint64, np.int64, np.int64), zip(*found))]
        keys = [_rows(batch[c], [len(f[0]) for f in found]) for c in TEXT]
        return pa.RecordBatch.from_arrays([*keys, *map(_longs, columns)], [*TEXT, "anchor", "content", "start", "stop"])

    return find


def _cut_out(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The words of the passages marked in each text."""
    out: dict[str, list] = {"doc_id": [], "copy": [], "anchor": [], "start": [], "crowded": [], "words": []}
    for doc_id, copy, text, marks in zip(*(batch[c].to_pylist() for c in (*TEXT, "text", "marks"))):
        words = text.split()
        for mark in marks:
            out["doc_id"].append(doc_id)
            out["copy"].append(copy)
            out["words"].append(b" ".join(words[mark["start"] : mark["stop"]]))
            for name in ("anchor", "start", "crowded"):
                out[name].append(mark[name])
    kinds = {"doc_id": pa.int64(), "copy": pa.int64(), "anchor": pa.int64(), "start": pa.int64(), "crowded": pa.bool_(), "words": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(out[name], kind) for name, kind in kinds.items()], list(kinds))


def _covered(lengths: Iterator[int], min_words: int) -> Iterator[tuple[int, int]]:
    """Spans covered by matches of at least ``min_words`` words."""
    start = stop = 0
    for end, length in enumerate(lengths, 1):
        if length < min_words:
            continue
        if end - min_words > stop:
            if stop:
                yield start, stop
            start = end - min_words
        elif not stop:
            start = end - min_words
        stop = end
    if stop:
        yield start, stop


def _stream_shards(min_words: int):
    """Stream passages, sorted by anchor and document, through their anchor's automaton."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("anchor", *TEXT, "start", "words"))))
        found: list[tuple[int, int, int, int]] = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            automaton = SuffixAutomaton()
            for doc_id, own in groupby(shard, key=lambda row: row[1]):
                texts = [(copy, start, words.split()) for _, _, copy, start, words in own]
                if len(automaton.next) > 1:
                    found += [(doc_id, copy, start + a, start + b) for copy, start, words in texts for a, b in _covered(automaton.matches(words), min_words)]
                for _, _, words in texts:
                    automaton.add(words)
            if len(found) > 10_000:
                yield _spans(found)
                found = []
        yield _spans(found)

    return stream


def _spans(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*TEXT, "start", "stop"])


def _windows(min_words: int):
    """Every window of a passage by its hash."""

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for start, text in zip(batch["start"].to_pylist(), batch["words"].to_pylist()):
            words = text.split()
            first = np.arange(len(words) - min_words + 1)
            hashes.append(_Sequences(words).of(first, first + min_words))
            starts.append(first + start)
        keys = [_rows(batch[c], [len(s) for s in starts[1:]]) for c in TEXT]
        return pa.RecordBatch.from_arrays([*keys, _longs(np.concatenate(hashes)), pa.array(np.concatenate(starts))], [*TEXT, "window", "start"])

    return of


def _texts(documents: DataFrame) -> DataFrame:
    return with_text_bytes(documents.select("doc_id", "text", F.xxhash64("text").alias("copy")), *TEXT)


def repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, copy, start, stop)``: words of each text that an earlier document has.

    ``copy`` is a hash of the text, which tells rows with one ``doc_id`` apart.

    Spans count words from zero, leave out ``stop`` and may overlap.
    """
    texts = _texts(documents)
    columns = "doc_id long, copy long, anchor long, content long, start long, stop long"
    found = saved(per_batch(texts, _find_passages(min_words), columns), "passages")
    contents = found.groupBy("anchor", "content").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    contents = saved(contents, "passage-contents")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("first_doc").alias("low"), F.max("last_doc").alias("high"))
    shared = contents.join(anchors.where("low < high"), "anchor").select("anchor", "content", "first_doc", "contents")
    marked = saved(found.join(shared, ["anchor", "content"]).where("doc_id > first_doc or contents > 1"), "passage-marks")

    whole = marked.where("doc_id > first_doc").select(*TEXT, "start", "stop")
    crowded = (F.col("contents") > SHARD_PASSAGES).alias("crowded")
    marks = marked.where("doc_id = first_doc").groupBy(*TEXT).agg(F.collect_list(F.struct("anchor", "start", "stop", crowded)).alias("marks"))
    edges = per_batch(texts.join(marks, list(TEXT)), _cut_out, "doc_id long, copy long, anchor long, start long, crowded boolean, words binary")
    edges = saved(edges, "passage-edges")
    shards = edges.where("not crowded").repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    streamed = shards.mapInArrow(_stream_shards(min_words), "doc_id long, copy long, start long, stop long")
    windows = per_batch(edges.where("crowded"), _windows(min_words), "doc_id long, copy long, window long, start long")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"))
    hashed = windows.join(earliest, "window").where("doc_id > first_doc").select(*TEXT, "start", (F.col("start") + min_words).alias("stop"))
    return whole.unionByName(streamed).unionByName(hashed)


def _left_over(text: bytes, keep: np.ndarray) -> bytes:
    """A text without the words that aren't kept and the white space after them."""
    octets = np.frombuffer(text, np.uint8)
    space = (octets == 32) | (octets >= 9) & (octets <= 13)
    starts = np.append(np.flatnonzero(~space & np.append(True, space[:-1])), len(text))
    cuts = starts[np.flatnonzero(np.diff(keep.astype(np.int8), prepend=1, append=1))].tolist()
    return b"".join(text[start:stop] for start, stop in zip([0, *cuts[1::2]], [*cuts[::2], len(text)]))


def _keep(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts and the kept text; a text that loses nothing stays as it is."""
    n_words, n_removed, digests, kept = [], [], [], []
    for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
        words = (text or b"").split()
        drop = np.zeros(len(words) + 1, np.int64)
        for span in spans or ():
            drop[span["start"]] += 1
            drop[span["stop"]] -= 1
        keep = np.cumsum(drop[:-1]) == 0
        removed = len(words) - int(keep.sum())
        left = b" ".join(words if not removed else [w for w, k in zip(words, keep) if k])
        n_words.append(len(words))
        n_removed.append(removed)
        digests.append(hashlib.sha256(left).hexdigest())
        kept.append(_left_over(text, keep) if removed else text)
    new = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary())]
    return pa.RecordBatch.from_arrays([batch["doc_id"], *new], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def without_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept_text)`` of every text.

    ``kept_sha256`` is the digest of the kept words joined by one space, and
    ``kept_text`` the text without the removed words, whose other line breaks and
    spaces stay. Null
    and empty texts have no words and stay as they are; texts shorter than a
    window lose nothing; rows that repeat a ``doc_id``, with the same or
    another text, are one document and remove nothing from each other. Of equal documents the one with the
    smallest ``doc_id`` stays whole. Other columns are ignored.
    """
    spans = repeated_spans(documents, min_words).groupBy(*TEXT).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = _texts(documents).join(spans, list(TEXT), "left")
    kept = per_batch(joined, _keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text binary")
    return kept.withColumn("kept_text", F.col("kept_text").cast("string"))
