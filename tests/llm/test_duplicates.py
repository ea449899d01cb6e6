"""SimHash groups, similar vectors and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from recordflow.llm import simhash, substrings, vectors
from recordflow.llm.components import connected_components
from tests.llm.corpus import SCHEMA, components, documents, random_texts, words


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    pairs = [*chain, *((200, i) for i in range(201, 230)), (5, 7), (7, 6), (6, 5), (9, 9)]
    pairs += [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(70)]
    draw.shuffle(pairs)
    both = {*pairs, *((b, a) for a, b in pairs)}
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == components(nodes, lambda a, b: (a, b) in both)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The Cat\tsat on É the  mat"
    low = "the cat sat on É the mat".split()
    hashes = [xxh64_intdigest(" ".join(low[i : i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(text.encode(), 3) == expected
    assert simhash.fingerprint(b"Two words", 3) == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


def test_words_two_bits_apart_share_a_golay_key():
    draw = np.random.default_rng(3)
    one = draw.integers(0, 1 << 23, 4000)
    flips = [1 << draw.integers(0, 23, 4000) for _ in range(2)]
    for two in (one, one ^ flips[0], one ^ flips[0] ^ flips[1]):
        for a, b in zip(simhash.golay_keys(one), simhash.golay_keys(two)):
            assert (set(a) & set(b)) - {-1}
    assert (simhash.golay_keys(one) >= 0).sum(axis=1).max() <= 6


@pytest.mark.parametrize("crowded", [512, 1])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_near_fingerprints_are_grouped(spark, monkeypatch, crowded, bits):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for _ in range(120):
        prints.add(draw.choice(sorted(prints)) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    ids = {p: i for i, p in enumerate(sorted(prints))}
    rows = [(p - (p >> 63 << 64), i) for p, i in ids.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, first_doc long"), bits)
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    value = {i: p for p, i in ids.items()}
    expected = components(value, lambda a, b: bin(value[a] ^ value[b]).count("1") <= bits)
    assert {i: got.get(i, i) for i in value} == expected


def test_near_duplicate_documents(spark):
    texts = random_texts(7, count=50)
    rows = simhash.near_duplicates(documents(spark, texts).withColumnRenamed("source", "bits")).collect()
    prints = {i: simhash.fingerprint(t and t.encode(), 3) for i, t in enumerate(texts)}
    expected = components(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.bits % (1 << 64) for r in rows} == prints


def test_near_duplicates_of_no_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    twice = documents(spark, ["a b c d", None])
    assert sorted(r.component_id for r in simhash.near_duplicates(twice.unionByName(twice)).collect()) == [0, 0, 1, 1]
    with pytest.raises(ValueError):
        simhash.near_duplicates(empty, max_bits=3)


def _cosine(a, b) -> float:
    size = max(len(a), len(b))
    a, b = (np.pad(np.array(x, float), (0, size - len(x))) for x in (a, b))
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


@pytest.mark.parametrize("tile", [8192, 20])
def test_similar_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(11)
    good = list(draw.normal(size=(40, 12)))
    good += [good[i % 15] + draw.normal(scale=0.12, size=12) for i in range(90)]
    good += [good[3], good[3], good[4] * 7, good[5][:9]]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(good)]
    bad = [None, [], [0.0] * 12, [1.0, None], [1.0, float("nan")], [float("inf")] * 12]
    data = [*rows, *((1000 + i, v) for i, v in enumerate(bad))]
    found = vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(4)).collect()
    vector = dict(rows)
    links = {(a, b) for a in vector for b in vector if a != b and _cosine(vector[a], vector[b]) >= 0.95}
    root = components(vector, lambda a, b: (a, b) in links)
    expected = {i: (sum((i, j) in links for j in vector), root[i], root[i] == i) for i in vector}
    expected |= {1000 + i: (0, 1000 + i, True) for i in range(len(bad))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


def test_no_comparable_vectors(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in vectors.near_vectors(rows).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def _kept(texts: list[str | None], size: int) -> list[list[str]]:
    """Each text's words without windows that an earlier text has."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for text in texts:
        own = words(text)
        windows = [tuple(own[i : i + size]) for i in range(len(own) - size + 1)]
        drop = {i + k for i, window in enumerate(windows) if window in seen for k in range(size)}
        kept.append([w for i, w in enumerate(own) if i not in drop])
        seen.update(windows)
    return kept


@pytest.mark.parametrize(("size", "shard"), [(8, 1000), (8, 0), (5, 2), (2, 1000), (1, 1000)])
def test_repeated_passages_are_removed(spark, monkeypatch, size, shard):
    monkeypatch.setattr(substrings, "SHARD_PASSAGES", shard)
    texts = random_texts(size, count=80)
    texts += ["same " * 30, "same " * 12 + "x", " ".join(map(str, range(40))), "y " + " ".join(map(str, range(40))) + " z"]
    got = {r.doc_id: r for r in substrings.without_repeats(documents(spark, texts), size).collect()}
    for i, kept in enumerate(_kept(texts, size)):
        own = words(texts[i])
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(own) - len(kept))
        assert got[i].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert words(got[i].kept_text) == kept
        assert len(own) > len(kept) or got[i].kept_text == texts[i]


def test_repeated_rows_of_a_document_stay(spark):
    twice = documents(spark, ["a b c d e f g h"])
    found = substrings.without_repeats(twice.unionByName(twice), 3).collect()
    assert [r.n_removed for r in found] == [0, 0]
    assert substrings.without_repeats(twice.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    """One id has two texts and a null one; an earlier document has part of one of them."""
    passage = " ".join(f"w{i}" for i in range(8))
    rows = [(1, f"a {passage} b"), (2, f"long before {passage} after"), (2, "another short text"), (2, None), (2, passage), (3, f"{passage} c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text or "") for r in substrings.without_repeats(docs, 5).collect())
    assert found == [(1, 10, 0, rows[0][1]), (2, 0, 0, ""), (2, 3, 0, "another short text"), (2, 8, 8, ""), (2, 11, 8, "long before after"), (3, 9, 8, "c")]


def test_very_long_text_repeats(spark):
    text = " ".join(str(i % 9973) for i in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, "x " + text)], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed) for r in substrings.without_repeats(docs).collect()}[2] == (300_001, 300_000)


def test_layout_of_the_rest_stays(spark):
    lines = "def f(x):\n    return x\n\n"
    passage = "\n".join("abcdefgh")
    docs = spark.createDataFrame([(1, passage), (2, f"{lines}{passage}\n  - one\n\t- two\n"), (3, f"\n {passage}")], "doc_id long, text string")
    assert {r.doc_id: r.kept_text for r in substrings.without_repeats(docs, 8).collect()} == {1: passage, 2: lines + "- one\n\t- two\n", 3: "\n "}
