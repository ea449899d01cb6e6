"""SimHash near-duplicates, found through Golay codewords.

A text's fingerprint has 64 bits: bit ``i`` is set if it is set in more than
half of the hashes of the text's shingles. Texts whose fingerprints differ in
at most two bits are near duplicates.

**Finding them.** A fingerprint is cut into three segments. Two differing
bits leave at least one segment unchanged, and the segment after it has at
most two changes. The perfect binary Golay code puts each 23-bit word within
three bits of exactly one codeword, so words at most two bits apart share a
codeword among those nearest to the words one bit around each. A fingerprint
therefore gets up to six keys for each unchanged segment (its value and a
codeword of the next segment), near duplicates meet under one of them, and
their distance is then checked.

**Crowded keys.** Where many different fingerprints share a key, they aren't
compared in pairs. Each is listed under itself and the 64 fingerprints one bit
away: two of them are at most two bits apart exactly if they are listed
together, and no list exceeds 65 fingerprints.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordflow.llm.components import connected_components
from recordflow.llm.text import per_batch, saved, with_text_bytes

SEED = 42
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the Golay code.
GENERATOR = 0b101011100011
#: Different fingerprints under one key beyond which they aren't compared in pairs.
CROWDED = 512
#: Hashes whose bits are unpacked at once.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text in UTF-8; zero if it has no words.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every text, as a signed long."""

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return per_batch(with_text_bytes(documents, "doc_id"), of, "doc_id long, bits long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _corrections() -> np.ndarray:
    """The at most three bits to flip, by the word's remainder modulo the generator."""
    table = np.zeros(1 << 11, np.int64)
    for bits in chain.from_iterable(combinations(range(23), k) for k in range(4)):
        error = sum(1 << b for b in bits)
        table[_remainder(error)] = error
    return table


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each 23-bit word and to its 23 neighbours.

    One row per word, each index once, other places -1. Words at most two
    bits apart have an index in common.
    """
    flips = np.array([0, *(1 << b for b in range(23))])
    rests = np.array([_remainder(int(f)) for f in flips])
    rest = np.zeros(len(words), np.int64)
    for bit in range(23):
        rest ^= np.where(words >> bit & 1, rests[bit + 1], 0)
    near = words[:, None] ^ flips
    found = np.sort((near ^ _corrections()[rest[:, None] ^ rests]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _with_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every fingerprint under all its keys."""
    bits = batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
    parts = [(bits >> np.uint64(start) & np.uint64((1 << size) - 1)).astype(np.int64) for start, size in SEGMENTS]
    rows, keys = [], []
    for i, same in enumerate(parts):
        codewords = golay_keys(parts[(i + 1) % len(parts)])
        row, place = np.nonzero(codewords >= 0)
        rows.append(row)
        keys.append((i << 34 | same[row] << 12) + codewords[row, place])
    row = pa.array(np.concatenate(rows))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *(batch[c].take(row) for c in ("bits", "first_doc"))], ["key", "bits", "first_doc"])


def near_links(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between the ``first_doc`` of fingerprints that differ in few bits.

    ``classes`` has each fingerprint ``bits`` once. Fingerprints under crowded
    keys are linked to the smallest one near them, which joins the same groups.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most two bits")
    keyed = saved(per_batch(classes.select("bits", "first_doc"), _with_keys, "key long, bits long, first_doc long"), "simhash-keys")
    shared = keyed.groupBy("key").count().where("count > 1")
    meeting = saved(keyed.join(shared, "key"), "simhash-meetings")
    left, right = (meeting.where(F.col("count") <= CROWDED).alias(side) for side in "lr")
    close = F.expr(f"l.key = r.key and l.first_doc < r.first_doc and bit_count(l.bits ^ r.bits) <= {max_bits}")
    links = left.join(right, close).select(F.col("l.first_doc").alias("a"), F.col("r.first_doc").alias("b"))
    crowded = meeting.where(F.col("count") > CROWDED).select("bits", "first_doc").distinct()
    return links.unionByName(_links_by_neighbours(crowded, max_bits))


def _links_by_neighbours(classes: DataFrame, max_bits: int) -> DataFrame:
    flips = [0] if max_bits == 0 else [0, *(1 << b for b in range(63)), -(1 << 63)]
    around = classes.withColumn("flip", F.explode(F.array(*(F.lit(f).cast("long") for f in flips))))
    if max_bits == 1:  # listed together by a fingerprint that is one of the two
        own = around.where("flip = 0").select(F.col("bits").alias("at"), F.col("first_doc").alias("b"))
        others = around.where("flip <> 0").select(F.expr("bits ^ flip").alias("at"), F.col("first_doc").alias("a"))
        return others.join(own, "at").select("a", "b")
    smallest = F.min("first_doc").over(Window.partitionBy(F.expr("bits ^ flip")))
    return around.select(F.col("first_doc").alias("a"), smallest.alias("b")).where("a <> b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reached through texts whose
    fingerprints differ in at most ``max_bits`` bits. Null and empty texts have
    fingerprint zero and are linked like any other; rows that repeat a
    ``doc_id`` each count; an empty table gives no rows. Other columns are ignored.
    """
    prints = saved(fingerprints(documents, shingle_words), "simhash-prints")
    classes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "simhash-classes")
    groups = connected_components(near_links(classes, max_bits))
    grouped = classes.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        "bits", F.coalesce("component_id", "first_doc").alias("component_id")
    )
    return prints.join(grouped, "bits").select("doc_id", "bits", "component_id")
