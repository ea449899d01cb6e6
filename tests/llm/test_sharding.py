"""Shuffling into shards: a permutation, equal shards, and the same result however rows arrive."""

from __future__ import annotations

import numpy as np
import pytest

from recordflow.llm.sharding import Shuffle, shuffled, write_shards
from tests.llm.corpus import documents, random_texts


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 1000, 4097])
def test_places_are_a_permutation_that_can_be_reversed(rows):
    shuffle = Shuffle(rows, seed=7)
    places = shuffle.places(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert shuffle.numbers(places).tolist() == list(range(rows))


def test_seeds_give_different_and_well_mixed_orders():
    one, two = (Shuffle(10_000, seed).places(np.arange(10_000)) for seed in (1, 2))
    assert (one == two).mean() < 0.01
    assert abs(np.corrcoef(np.arange(10_000), one)[0, 1]) < 0.05
    assert Shuffle(5, -1).places(np.arange(5)).tolist() == Shuffle(5, -1).places(np.arange(5)).tolist()


def _placed(df):
    return sorted((r.doc_id, r.text or "", r.shard, r.slot) for r in df.collect())


def test_shards_are_equal_and_do_not_depend_on_partitions(spark):
    texts = [*random_texts(3), "long word " * 100_000]
    docs = documents(spark, texts)
    found = shuffled(docs, ["doc_id"], shards=7)
    assert found.columns == [*docs.columns, "shard", "slot"]
    slots = {}
    for row in found.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert _placed(found) == _placed(shuffled(docs.repartition(5, "text"), ["doc_id"], shards=7))


def test_place_follows_from_row_number_and_seed(spark):
    docs = documents(spark, [f"text {i}" for i in range(40)])
    places = Shuffle(40, seed=9).places(np.arange(40))
    assert [(r.shard, r.slot) for r in shuffled(docs, ["doc_id"], 4, 9).orderBy("doc_id").collect()] == [(p % 4, p // 4) for p in places]


def test_odd_rows(spark):
    rows = [(None, None), (None, "a"), (1, "b"), *[(2, "same")] * 30]
    odd = spark.createDataFrame(rows, "slot long, text string")  # the key has the name of a result
    found = shuffled(odd.withColumnRenamed("slot", "number"), ["number", "text"], 4).collect()
    assert sorted((r.shard, r.slot) for r in found) == sorted((p % 4, p // 4) for p in range(33))
    assert shuffled(odd, ["slot"], 4).columns == ["text", "shard", "slot"]
    assert shuffled(odd.limit(0), ["slot"]).count() == 0
    with pytest.raises(ValueError):
        shuffled(odd, ["slot"], 0)


def test_written_shards_are_in_order(spark, scratch_dir):
    placed = shuffled(documents(spark, [f"text {i}" for i in range(50)]), ["doc_id"], 3)
    write_shards(placed, f"{scratch_dir}/shards")
    for shard in range(3):
        read = spark.read.parquet(f"{scratch_dir}/shards/shard={shard}").collect()
        assert [r.slot for r in read] == list(range(len(read)))
    assert _placed(spark.read.parquet(f"{scratch_dir}/shards")) == _placed(placed)
