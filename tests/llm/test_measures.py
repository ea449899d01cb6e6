"""Rules, mixing, packing, attribution and classifiers on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import attribution, jobs, language, mixing, packing, quality, rules
from tests.llm.corpus import SCHEMA, documents, random_texts, words


def _measures(text: str | None) -> tuple[int, ...]:
    own = words(text)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_rule_measurements(spark):
    texts = [*random_texts(2, count=60, longest=120), "a\n b\na\n\n\na ", "x y z " * 40, "w " * 30, "#*$%&|<> \n#*$%&|<>"]
    columns = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    entries = rules.ledger(documents(spark, texts).withColumn("words", F.lit("clash")))
    got = {r.doc_id: r for r in entries.collect()}
    for i, text in enumerate(texts):
        measured = dict(zip(columns, _measures(text)))
        assert {c: got[i][c] for c in columns} == measured
        failed = {"too_few_words": measured["n_words"] < 50, "repeated_words": 100 * measured["n_repeat_words"] > 50 * measured["n_words"]}
        for rule, expected in failed.items():
            assert bool(got[i].failures >> list(rules.RULES).index(rule) & 1) == expected
    assert entries.limit(0).count() == 0


def test_repeated_words_around_a_similar_hash(spark):
    # The hashes of the two different windows have the same lower 36 bits.
    found = rules.ledger(documents(spark, ["a b 115066 x a b 991936 y a b 115066"])).first()
    assert found.n_repeat_words == 6


def test_ablation_counts_what_a_rule_decides_alone(spark):
    ledger = spark.createDataFrame([(0b01,), (0b11,), (0b10,), (0b10,), (0b100,), (0,)], "failures long")
    assert {tuple(r) for r in rules.ablation(ledger, "base").collect()} == {("too_few_words", 2, 1), ("repeated_words", 3, 2)}
    assert ledger.where(rules.passes("base")).count() == 2
    assert ledger.where(rules.passes("v1")).count() == 1


def _water_filling(sizes: dict, weights, most: float) -> dict:
    ordered = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    total, full = sum(sizes.values()), set()
    while True:
        free = sum(w for s, w in weight.items() if s not in full)
        left = total - sum(most * sizes[s] for s in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mix_reaches_its_targets(spark):
    draw = random.Random(4)
    sources = [draw.choice(["b", "b", "b", "b", "b", "b", "é", "z", "Z", "a", None, "𝒳"]) for _ in range(300)]
    texts = [draw.choice([None, "", "w " * draw.randint(1, 40)]) if i % 9 == 0 else "w " * draw.randint(1, 40) for i in range(300)]
    corpus = documents(spark, texts, sources)
    mixed = mixing.mix(corpus)
    rows = {r.doc_id: r for r in mixed.collect()}
    sizes = defaultdict(int)
    taken = defaultdict(int)
    for i, text in enumerate(texts):
        sizes[sources[i]] += len(words(text))
        taken[sources[i]] += rows[i].taken
        assert rows[i].size == len(words(text)) and 0 <= rows[i].taken <= 3 * rows[i].size
    targets = _water_filling(sizes, (5, 2, 1), 3)
    for i, source in enumerate(sources):
        assert rows[i].source_size == sizes[source] and rows[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert {tuple(r) for r in mixing.mix(corpus.repartition(5)).collect()} == {tuple(r) for r in rows.values()}
    made = mixing.repeated(corpus, mixed)
    assert made.columns == corpus.columns
    again = defaultdict(int)
    for r in made.collect():
        again[r.doc_id] += len(words(r.text))
    assert again == {i: r.taken for i, r in rows.items() if r.taken}


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mixing.mix(documents(spark, [None, ""])).collect()] == [0, 0]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.vocabulary


def test_plan_is_close_to_the_least_number_of_sequences():
    draw = random.Random(6)
    counts = Counter(min(100, int(draw.paretovariate(0.9) * 3)) for _ in range(5000))
    runs = packing.plan(counts, 100)
    used = Counter()
    for number, pieces in runs:
        assert sum(length * each for length, each in pieces) <= 100
        for length, each in pieces:
            used[length] += number * each
    assert used == counts
    least = -(-sum(length * n for length, n in counts.items()) // 100)
    assert least <= sum(number for number, _ in runs) <= 1.02 * least


def test_packed_pieces_hold_all_tokens(spark, vocabulary):
    from tokenizers import Tokenizer

    # Made-up text with marks that a tokenizer might treat specially.
    texts = [*random_texts(9, count=40), "<|endoftext|> don't á A̱ ́x\x1cy 12 ΑΣ", "w1 " * 150, "(e.g.)…" * 20]
    path = vocabulary("word_bpe_49k.json")
    rows = packing.pack(documents(spark, texts), path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [(k, 64 * k, min(64, len(ids) - 64 * k)) for k in range(-(-len(ids) // 64))]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(documents(spark, ["a"]).limit(0), path).count() == 0


@pytest.mark.parametrize("rule", attribution.RULES)
def test_section_tokens_add_up(spark, vocabulary, rule):
    texts = [*random_texts(12, count=30), "one\n\n\n  two\nthree\n"]
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoder, _ = attribution._encoding(path)
    found = defaultdict(list)
    for r in attribution.section_tokens(documents(spark, texts), path, rule).orderBy("doc_id", "section").collect():
        found[r.doc_id].append(r)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert sum(r.n_tokens for r in found[i]) == len(encoder.encode_ordinary(text or ""))
        assert b"".join(data[r.start : r.start + r.length] for r in found[i]) == data


def test_tokens_across_sections_follow_the_rule():
    stops, starts = np.array([2, 7, 9]), np.array([0, 3, 8])  # tokens 0-2, 2-7, 7-9
    counts = {rule: attribution.attribute(stops, starts, rule).tolist() for rule in attribution.RULES}
    assert counts == {"first": [2, 1, 0], "last": [1, 1, 1], "most": [1, 2, 0]}


def test_languages_of_unseen_texts(spark):
    # Made-up languages: each draws its words from its own syllables.
    draw = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "tsch", "ung"], "cc": ["ção", "nh", "oso"]}
    langs = [draw.choice(sorted(syllables)) for _ in range(200)]
    texts = [" ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30)) for lang in langs]
    corpus = documents(spark, [*texts, None, "", "12 !?"], langs=[*langs, None, None, "aa"])
    model = language.train(corpus.where("doc_id < 100"))
    found = {r.doc_id: r for r in language.identify(corpus, model).collect()}
    assert sum(found[i].lang_pred == langs[i] for i in range(100, 200)) >= 99
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    assert language.train(corpus.where("lang is null")) is None
    assert {r.lang_pred for r in language.identify(corpus, None).collect()} == {"und"}


def test_languages_of_long_texts(spark):
    # Made-up languages with the same letters, some of them more frequent in each.
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    weights = {"aa": [5] * 13 + [1] * 13, "bb": [1] * 13 + [5] * 13}

    def text(lang: str, count: int) -> str:
        return " ".join("".join(draw.choices(letters, weights[lang], k=5)) for _ in range(count))

    langs = ["aa", "bb"] * 40
    texts = [text(lang, 300) for lang in langs] + [text(lang, 80_000) for lang in ("aa", "bb")]
    corpus = documents(spark, texts, langs=[*langs, None, None])
    found = language.identify(corpus.where("doc_id >= 80"), language.train(corpus)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {80: "aa", 81: "bb"}
    assert all(r.score > 0.8 for r in found)


def test_language_sample_has_the_smallest_hashes(spark):
    corpus = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text"),
        F.when(F.col("id") < 10, "rare").when(F.col("id") < 600, "some").otherwise("common").alias("lang"),
    )
    chosen = {(r.lang, r.doc_id) for r in language._sample(corpus).select("lang", "doc_id").collect()}
    by_hash = defaultdict(list)
    for r in corpus.withColumn("hash", F.xxhash64("doc_id")).orderBy("hash").collect():
        by_hash[r.lang].append((r.lang, r.doc_id))
    assert chosen == {row for own in by_hash.values() for row in own[: language.SAMPLE_PER_LANGUAGE]}


def test_quality_ranks_unseen_texts(spark):
    draw = random.Random(10)
    plain = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(400)]
    good = [" ".join(draw.choices(plain, k=80)) + "." for _ in range(150)]
    junk = [" ".join(draw.choices(plain, k=4) * 20) + " $$$" * draw.randint(0, 9) for _ in range(50)]
    corpus = documents(spark, [*good, *junk, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)] + [(1, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score(corpus, quality.train(corpus, labels)).collect()}
    assert sum(found[i].predicted == int(i < 150) for i in range(1, 200, 2)) >= 98
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found.values())
    assert quality.train(corpus, labels.where("quality = 1")) is None


def test_quality_is_learned_from_all_labelled_texts(spark):
    texts = ["word " * (i % 97) for i in range(4200)]
    labels = spark.createDataFrame([(i, int(i % 84 > 0)) for i in range(4200)], "doc_id long, quality int")
    model = quality.train(documents(spark, texts), labels)
    measured = np.array([quality.measure(text.encode()) for text in texts])
    assert np.allclose(model.mean, measured.mean(axis=0)) and np.allclose(model.scale, measured.std(axis=0) + 1e-6)
    preferences = np.sort(model.preference(measured))
    assert np.isclose(model.quantile, preferences[49:51].mean())


def test_long_runs_of_white_space_have_the_same_tokens(monkeypatch):
    encoder, _ = attribution._encoding(jobs.vocabulary("byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(attribution, "LONG_SPACES", re.compile(attribution.LONG_SPACES.pattern.replace("100000", "3")))
    draw = random.Random(6)
    for _ in range(300):
        text = "".join(draw.choices([" ", "\n", "\t", "\xa0", " ", "a", "1", ".", "\x1c"], [9, 4, 1, 1, 1, 2, 1, 1, 1], k=30))
        assert attribution.token_ids(encoder, text) == encoder.encode_ordinary(text)


def test_very_long_white_space(spark):
    text = "a" + " " * 5_000_000 + "b"
    rows = attribution.section_tokens(documents(spark, [text, None]), jobs.vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: r.length for r in rows} == {0: len(text), 1: 0} and max(r.n_tokens for r in rows) > 0


def test_only_letters_have_a_language():
    assert not any(language.has_letter(text.encode()) for text in ("", "12 ½ ² ① _ !", "١"))
    assert all(language.has_letter(text.encode()) for text in ("1 a", "数", "ª"))
