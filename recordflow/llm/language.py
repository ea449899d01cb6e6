"""Language identification with a string kernel.

Two texts are alike as far as they contain the same byte sequences of one to
three bytes, whatever their frequency (a blended-spectrum presence kernel).
A text is described by its kernel values against a few landmark texts
(Nyström approximation), on which one ridge regression per language is
trained. A batch of texts is scored by two matrix products.

A long text has nearly every sequence, whatever its language. So presence is
taken within equal windows that cover the text, and a text's description is the
mean of theirs: its scores are the means of the scores of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.text import per_batch, with_text_bytes

#: Longest byte sequence.
LONGEST = 3
#: Places that sequences are hashed to.
PLACES = 4096
#: Most bytes of a window.
WINDOW = 4096
#: Labelled texts learned from: at most so many of a language, and in all.
SAMPLE_PER_LANGUAGE, SAMPLE = 500, 4000
#: Sampled texts that serve as landmarks.
LANDMARKS = 200
#: Weight of the ridge penalty for each training text.
RIDGE = 1e-4
#: Texts scored at once.
BATCH = 256
UNKNOWN = "und"


def has_letter(text: bytes) -> bool:
    """Whether a text in UTF-8 has a letter; numbers such as one half or squared aren't letters."""
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def presence(octets: np.ndarray) -> np.ndarray:
    """Which places the sequences of up to ``LONGEST`` bytes hash to."""
    octets = octets.astype(np.uint32)
    found = np.zeros(PLACES, bool)
    codes = octets
    for size in range(1, LONGEST + 1):
        if size > 1:
            codes = (codes[:-1] << np.uint32(8)) | octets[size - 1 :]
        found[((codes + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLACES.bit_length() + 1)] = True
    return found


def described(text: bytes) -> np.ndarray:
    """The mean presence in the text's windows, each scaled to length one.

    Products of descriptions are kernel values between 0 and 1.
    """
    octets = np.frombuffer(text.lower(), np.uint8)
    windows = max(-(-len(octets) // WINDOW), 1)
    size = -(-len(octets) // windows)
    total = np.zeros(PLACES, np.float32)
    for start in range(0, windows * size, max(size, 1)):
        # Sequences that begin in the window may end behind it.
        found = presence(octets[start : start + size + LONGEST - 1])
        total += found / np.float32(np.sqrt(max(found.sum(), 1)))
    return total / np.float32(windows)


@dataclass(frozen=True)
class Model:
    """Landmark texts and each language's weights on their kernel values."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """A row per text and a column per language; about 1 for its own and 0 for others."""
        return texts @ self.landmarks.T @ self.weights


def _sample(documents: DataFrame) -> DataFrame:
    """A reproducible sample of the labelled texts, with as many of each language.

    It has the smallest hashes of each language. A language's count tells below
    which value a few times as many are expected, and only those are ranked.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "lang")
    counts = labelled.groupBy("lang").count().orderBy("lang").limit(SAMPLE)
    hashed = labelled.join(F.broadcast(counts), "lang").withColumn("order", F.xxhash64("doc_id"))  # at most SAMPLE rows
    share = F.least(F.lit(1.0), 4 * SAMPLE_PER_LANGUAGE / F.col("count"))
    low = hashed.where(F.col("order") <= (2 * share - 1) * 2.0**63).select("doc_id", "lang", "order")
    ranked = low.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id")))
    chosen = ranked.where(F.col("rank") <= SAMPLE_PER_LANGUAGE).orderBy("rank", "lang").limit(SAMPLE)
    return with_text_bytes(documents, "doc_id").join(F.broadcast(chosen), "doc_id")  # at most SAMPLE rows


def train(documents: DataFrame) -> Model | None:
    """Learn from ``text`` and ``lang``; None if no text has a language."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [described(text).tobytes() for text in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["rank"], batch["lang"], pa.array(found, pa.binary())], ["rank", "lang", "found"])

    rows = per_batch(_sample(documents).select("rank", "lang", "text"), describe, "rank int, lang string, found binary").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending"), ("found", "ascending")])
    texts = np.frombuffer(b"".join(rows["found"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    labels = np.array(rows["lang"].to_pylist(), object)
    languages = tuple(sorted(set(labels)))
    landmarks = texts[:LANDMARKS]
    kernel = (texts @ landmarks.T).astype(float)
    among = (landmarks @ landmarks.T).astype(float)
    wanted = (labels[:, None] == np.array(languages, object)).astype(float)
    weights = np.linalg.lstsq(kernel.T @ kernel + RIDGE * len(texts) * (among + 1e-6 * np.eye(len(landmarks))), kernel.T @ wanted, rcond=None)[0]
    return Model(languages, landmarks, weights.astype(np.float32))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from the whole text alone.

    ``score`` lies between 0 and 1. A text that is null, empty or has no
    letters, and every text if there is no model, is ``und`` with score 0.
    Other columns are ignored; an empty table gives no rows.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if model and text and has_letter(text)]
        for start in range(0, len(known), BATCH):
            rows = known[start : start + BATCH]
            found = model.scores(np.stack([described(texts[i]) for i in rows]))
            scores[rows] = np.clip(found.max(axis=1), 0, 1)
            for i, best in zip(rows, found.argmax(axis=1)):
                languages[i] = model.languages[best]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return per_batch(with_text_bytes(documents, "doc_id"), predict, "doc_id long, lang_pred string, score double")
