"""Near words, forms and roots against comparing all pairs of words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def found(spark, counts: dict[str, int]) -> list[tuple]:
    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("form", F.lit("ignored"))
    return [tuple(r) for r in spelling.variants(table).collect()]


def made_up_words(seed: int, letters: str = "abeé") -> dict[str, int]:
    """Random words and some of their misspellings, with very different counts."""
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(120)}
    for word in sorted(words)[:60]:
        place = draw.randrange(len(word))
        words |= {word[:place] + draw.choice(letters) + word[place:], word[:place] + word[place + 1 :] or "a"}
    return {word: draw.choice([1, 2, 5, 20, 20, 300, 4000]) for word in sorted(words)}


@pytest.mark.parametrize("tile", [8192, 7])
def test_variants_of_random_words(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)
    counts = made_up_words(tile)
    rows = found(spark, counts)
    assert len(rows) == len(counts) and set(rows) == expected(counts)


def test_chains_ties_anagrams_and_very_long_words(spark):
    long = "ab" * 3_000
    counts = {
        "letters": 1000, "lettars": 100, "lettar": 10, "lettr": 1,  # a chain of forms
        "planets": 50, "platens": 50, "planetz": 5, "planetx": 50, "planetÿ": 50,  # an anagram and equal counts
        long: 30, long + "c": 2, long[:-1]: 3, long[::-1]: 1,
    }
    assert set(found(spark, counts)) == expected(counts)


def test_no_words(spark):
    assert found(spark, {}) == []
    assert found(spark, {"alone": 3}) == [("alone", None, "alone", 3, 0, None)]


def test_words_of_texts(spark):
    texts = [(None,), ("",), ("1-2",), ("Straße×Ünder_Été Straße",), ("Z" * 200_000,), ("ŁabcŁ",)]
    runs = spark.createDataFrame(texts, "text string").select(F.explode(spelling.letter_runs("text", 3)).alias("word"))
    lowered = runs.select(spelling.lower_ascii(F.col("word")).alias("word"))
    assert sorted(r.word for r in lowered.collect()) == sorted(["straße×Ünder", "Été", "straße", "abc", "z" * 200_000])
    assert [tuple(r) for r in spelling.frequent_words(lowered, 5, 2).collect()] == []
    assert [tuple(r) for r in spelling.frequent_words(lowered.union(lowered), 7, 2).collect() if len(r.word) < 20] == [("straße×Ünder", 2)]
