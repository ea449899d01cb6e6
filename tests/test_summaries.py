"""Stored summaries: exact for small sets, close for large ones, the same in any order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators.summaries import distinct_in_sets, value_summaries
from recordflow.plans import words
from tests.tables import duck


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_words_of_folders(spark, data_root, name):
    folder = f"{data_root}/{name}"
    exact = {f: (files, n) for f, files, n in duck(folder).execute(words.DISTINCT_WORDS_IN_FOLDERS_SQL).fetchall()}
    found = words.distinct_words_any_files(spark, folder).collect()
    assert {r.folder: r.files for r in found} == {f: files for f, (files, _) in exact.items()} and len(found) == len(exact)
    off = [abs(r.distinct_words - exact[r.folder][1]) / exact[r.folder][1] for r in found]
    assert max(off) <= 0.1 and sorted(off)[int(0.95 * len(off))] <= 0.05


def test_summaries_combine_in_any_order(spark):
    """Made-up sets that overlap, one of them without values."""
    rows = spark.range(30_000).select((F.col("id") % 7).alias("part"), F.array(F.col("id") % 20_000).alias("values"))
    rows = rows.unionByName(spark.range(99, 100).select(F.col("id").alias("part"), F.array().cast("array<long>").alias("values")))
    parts = value_summaries(rows, "part", F.col("values"), 1000)
    stored = {r.part: r.hashes for r in parts.collect()}
    assert stored[99] == [] and all(len(h) == 1000 for k, h in stored.items() if k != 99)
    whole = value_summaries(rows.withColumn("part", F.lit(0)), "part", F.col("values"), 1000).first().hashes
    assert sorted({h for hashes in stored.values() for h in hashes})[:1000] == whole
    sets = spark.createDataFrame([("all", k) for k in stored] + [("none", 99)], "name string, part long")
    found = {r.name: r.n for r in distinct_in_sets(parts, sets, "part", "name", "n", 1000).collect()}
    assert found["none"] == 0 and abs(found["all"] - 20_000) < 2_000
