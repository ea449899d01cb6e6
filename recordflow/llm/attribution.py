"""Token counts of the sections of a text.

A text is encoded once, as a whole, because cutting it first would change the
tokens at the cuts. The vocabulary is lossless, so the lengths of the tokens
give each one's place in the text, and a join of these intervals with the
sections' intervals attributes every token to exactly one section.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm.text import per_batch, with_text_bytes

#: How a byte-pair vocabulary of this kind splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space so long that they are encoded without looking for the pattern, whose search would fail.
LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Which section gets a token that lies in several.
RULES = ("first", "last", "most")

_encodings: dict[str, tuple] = {}


def _encoding(path: str) -> tuple:
    """The encoder and the length in bytes of every token."""
    if path not in _encodings:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _encodings[path]


def token_ids(encoder, text: str) -> list[int]:
    """The tokens of a text of any length.

    The pattern takes a run of white space as one piece, except for its last
    character if something follows.
    """
    ids, start = [], 0
    for run in LONG_SPACES.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[start : run.start()]) + encoder._encode_single_piece(text[run.start() : stop])
        start = stop
    return ids + encoder.encode_ordinary(text[start:])


def lines(text: bytes) -> np.ndarray:
    """Where each line starts; a line includes the newline that ends it."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return np.concatenate([[0], starts[starts < len(text)]])


def attribute(stops: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from where tokens stop and sections start.

    A token in several sections counts for the ``first`` one, the ``last``
    one, or the one that has ``most`` of its bytes (the first of equals).
    """
    begins = np.append(0, stops)[:-1]
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, stops - 1, "right") - 1
    owner = last if rule == "last" else first
    if rule == "most":
        owner = first.copy()
        edges = np.append(starts, stops[-1] if len(stops) else 0)
        for token in np.flatnonzero(first != last):
            sections = np.arange(first[token], last[token] + 1)
            shares = np.minimum(edges[sections + 1], stops[token]) - np.maximum(edges[sections], begins[token])
            owner[token] = sections[shares.argmax()]
    return np.bincount(owner, minlength=len(starts))


def section_tokens(documents: DataFrame, vocabulary: str, rule: str = "first", sections: Callable[[bytes], np.ndarray] = lines) -> DataFrame:
    """``(doc_id, section, start, length, n_tokens)`` for every section of every text.

    ``start`` and ``length`` count UTF-8 bytes, and the counts of a text's
    sections add up to the tokens of the whole text. ``sections`` returns the
    rising starts of a text's sections, the first being zero; by default each
    line is one. ``vocabulary`` is the path of a file of byte-pair ranks that
    every executor can read. A null or empty text has one section without
    tokens; very long texts and runs of white space are counted like any other.
    Rows that repeat a ``doc_id`` each give their sections; an empty
    table gives no rows. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, sizes = _encoding(vocabulary)
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for row, text in enumerate(batch["text"].to_pylist()):
            text = text or b""
            ids = np.array(token_ids(encoder, text.decode()), np.int64)
            starts = sections(text)
            lengths = np.diff(starts, append=len(text))
            found = (np.full(len(starts), row), np.arange(len(starts)), starts, lengths, attribute(np.cumsum(sizes[ids]), starts, rule))
            for column, values in zip(columns, found):
                column.append(values)
        rows, *rest = (np.concatenate([np.zeros(0, np.int64), *column]) for column in columns)
        return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), *map(pa.array, rest)], ["doc_id", "section", "start", "length", "n_tokens"])

    return per_batch(with_text_bytes(documents, "doc_id"), count, "doc_id long, section long, start long, length long, n_tokens long")
