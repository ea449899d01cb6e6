"""Outputs and lineage cuts go under the session's shared work folder."""

from __future__ import annotations

import os

from recordflow.workspace import cut_lineage, run_folder, shared_root


def test_run_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and not os.path.exists(a)


def test_cut_lineage_saves_in_the_shared_folder(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    saved = cut_lineage(df)
    assert sorted(r.v for r in saved.collect()) == [i * 2 for i in range(10)]
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir is not None and checkpoint_dir.replace("file:", "").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
