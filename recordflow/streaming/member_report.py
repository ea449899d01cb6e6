"""A report of memberships that is kept up to date from changes.

Users, memberships and report rows are logs of their latest state under one
folder. A batch of changes looks at the memberships that changed and at those
of users that changed, and at nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.streaming.state import finished_batches, latest_per_key, upsert_log

USER = ["username", "status"]
MEMBERSHIP = ["groupid", "granted_at"]
REPORT = [*MEMBERSHIP, *USER, "title"]
KEYS = ["userid", "id"]


def _latest_changes(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The state that each key has after all of its changes."""
    state = ["present", *values]
    last = changes.where("userid is not null").groupBy(*keys).agg(F.max_by(F.struct(*state), F.struct("changed_at", "present")).alias("last"))
    return last.select(*keys, *(f"last.{c}" for c in state))


def update_member_report(path: str, batch_id: int, users: DataFrame, members: DataFrame, groups: DataFrame) -> None:
    """Apply a batch of changes to the report under ``path``.

    Changes of ``users`` (``userid, username, status``) and ``members`` (``id,
    userid, groupid, granted_at``) have a time ``changed_at`` and tell whether
    the row is ``present`` after it. ``groups`` (``groupid, title``) don't change.
    Batches are numbered from 0 without a gap. Applying one again, under its old
    or a new number, changes nothing.
    """
    spark = users.sparkSession
    upsert_log(f"{path}/users", ["userid"], ["present", *USER])(_latest_changes(users, ["userid"], USER), batch_id)
    upsert_log(f"{path}/members", KEYS, ["present", *MEMBERSHIP])(_latest_changes(members, KEYS, MEMBERSHIP), batch_id)
    changed = spark.read.parquet(f"{path}/users/batch_id={batch_id}").select("userid")
    of_users = latest_per_key(spark, f"{path}/members", KEYS, ["present", *MEMBERSHIP], batch_id, only=changed)
    own = spark.read.parquet(f"{path}/members/batch_id={batch_id}").join(changed, "userid", "left_anti")
    affected = own.unionByName(of_users)
    known = latest_per_key(spark, f"{path}/users", ["userid"], ["present", *USER], batch_id, only=affected.select("userid").distinct())
    known = known.where("present").drop("present").withColumn("has_user", F.lit(True))
    titles = groups.select("groupid", "title").withColumn("has_group", F.lit(True))
    rows = affected.join(known, "userid", "left").join(titles, "groupid", "left")
    present = F.col("present") & F.col("has_user").isNotNull() & F.col("has_group").isNotNull()
    upsert_log(f"{path}/report", KEYS, ["present", *REPORT])(rows.select(*KEYS, present.alias("present"), *REPORT), batch_id)


def member_report(spark: SparkSession, path: str) -> DataFrame:
    """``(id, granted_at, userid, username, status, groupid, title)`` after all changes applied so far."""
    if not finished_batches(spark, f"{path}/report"):
        raise ValueError(f"no changes were applied to {path} yet")
    rows = latest_per_key(spark, f"{path}/report", KEYS, ["present", *REPORT])
    return rows.where("present").select("id", "granted_at", "userid", *USER, "groupid", "title")
