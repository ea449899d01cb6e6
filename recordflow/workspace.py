"""Run folders under the cluster's shared work directory.

Outputs and streaming checkpoints go under ``spark.checkpoint.dir``, the
folder every executor can reach. On a local master with no such setting a
private temporary folder is created and registered instead; on a cluster
the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs, checkpoints and lineage cuts."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="recordflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and forget how it was computed.

    Later stages that reuse it read the saved copy; losing an executor then
    costs a re-read, not a re-run of everything before.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
