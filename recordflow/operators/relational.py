"""Filters, SQL over named tables, joins and digest reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.digest import md5_hex
from recordflow.operators.parsing import keep_field_count
from recordflow.workspace import cut_lineage


def filter_rows(df: DataFrame, predicate: Column | str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows satisfying the predicate, optionally projected to ``columns``."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    out = df.where(cond)
    return out.select(*columns) if columns else out


def sql_query(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view and run SQL over them."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(text)


def relabel_when(df: DataFrame, col: str, condition: Column | str, value) -> DataFrame:
    """Replace ``col`` with ``value`` where the condition holds."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(F.col(col)))


def validate_rows(df: DataFrame, predicate: Column | str, out: str = "accepted") -> DataFrame:
    """Add a boolean ``out`` that is the predicate, with null read as false."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.withColumn(out, F.coalesce(cond, F.lit(False)))


def in_range(col: str, low, high) -> Column:
    """``low < col <= high``; false for null."""
    c = F.col(col)
    return F.coalesce((c > F.lit(low)) & (c <= F.lit(high)), F.lit(False))


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Equi-join keeping matching pairs; null keys never match."""
    return left.join(right, on=on, how="inner")


def membership_join(
    members: DataFrame,
    bridge: DataFrame,
    groups: DataFrame,
    member_key: str = "userid",
    group_key: str = "groupid",
    group_id=None,
) -> DataFrame:
    """Bridge rows joined to their member and group, each key column once.

    With ``group_id`` only that group's rows are kept; the filter is applied
    to the bridge and the group table before the joins, so it reaches both
    scans.
    """
    if group_id is not None:
        bridge = bridge.where(F.col(group_key) == F.lit(group_id))
        groups = groups.where(F.col(group_key) == F.lit(group_id))
    return inner_join(inner_join(bridge, members, member_key), groups, group_key)


def ancestors(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """``(node, above, depth)``: each node with itself and all nodes above it.

    ``depth`` is the smallest number of steps up. Every node has one row and so
    one parent at most, which may be the node itself or close a circle; a parent
    that is null or no node ends the climb. Each round knows the nodes up to a
    distance and, per node, the one at that distance, whose own known nodes
    double the reach. It ends when a round finds no new pair.
    """
    nodes = parents.select(F.col(node).alias("node")).distinct()
    steps = parents.select(F.col(node).alias("node"), F.col(parent).alias("next"))
    jumps = cut_lineage(steps.join(nodes.withColumnRenamed("node", "next"), "next", "left_semi").select("node", "next"))
    known = cut_lineage(nodes.select("node", F.col("node").alias("above"), F.lit(0).alias("depth")))
    count, distance = known.count(), 1
    while True:
        of_next = known.withColumnRenamed("node", "next")
        further = jumps.join(of_next, "next").select("node", "above", (F.col("depth") + distance).alias("depth"))
        known = cut_lineage(known.unionByName(further).groupBy("node", "above").agg(F.min("depth").alias("depth")))
        before, count = count, known.count()
        if count == before:
            return known
        jumps = cut_lineage(jumps.join(jumps.select(F.col("node").alias("next"), F.col("next").alias("far")), "next").select("node", F.col("far").alias("next")))
        distance *= 2


def credential_pairs(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """``user,digest`` lines with exactly two fields (empty ones counted)."""
    return keep_field_count(lines, col, 2, sep, names=("user", "digest"))


def _known_pairs(known: DataFrame) -> DataFrame:
    # One row per (user, digest): repeated lines must not multiply records.
    return known.select(F.col("user").alias("_kuser"), F.col("digest").alias("_kdigest")).distinct()


def _with_digest(records: DataFrame, secret: str) -> DataFrame:
    return records.withColumn("_digest", md5_hex(secret))


def _match_condition(records: DataFrame, known: DataFrame, key: str) -> Column:
    return (records[key] == known["_kuser"]) & (records["_digest"] == known["_kdigest"])


def digest_matches(records: DataFrame, known: DataFrame, key: str = "username", secret: str = "password") -> DataFrame:
    """Records whose key and MD5(secret) appear together in ``known``."""
    rec = _with_digest(records, secret)
    k = _known_pairs(known)
    return rec.join(k, _match_condition(rec, k, key), "left_semi").drop("_digest")


def digest_mismatches(records: DataFrame, known: DataFrame, key: str = "username", secret: str = "password") -> DataFrame:
    """Records that no known pair confirms; unknown keys and nulls included."""
    rec = _with_digest(records, secret)
    k = _known_pairs(known)
    return rec.join(k, _match_condition(rec, k, key), "left_anti").drop("_digest")


def digest_outcomes(
    records: DataFrame, known: DataFrame, key: str = "username", secret: str = "password", out: str = "ok"
) -> DataFrame:
    """Every record once, with ``out`` true when a known pair confirms it."""
    rec = _with_digest(records, secret)
    k = _known_pairs(known).withColumn("_hit", F.lit(True))
    joined = rec.join(k, _match_condition(rec, k, key), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_digest", "_hit", "_kuser", "_kdigest"
    )


def attempt_counts(records: DataFrame, key: str = "username", secret: str = "password") -> DataFrame:
    """``attempts`` for each ``key`` and MD5 ``digest`` of the secret."""
    return records.groupBy(key, md5_hex(secret).alias("digest")).agg(F.count(F.lit(1)).alias("attempts"))


def failure_counts(counts: DataFrame, known: DataFrame, key: str = "username") -> DataFrame:
    """``attempts`` and ``failures`` per key, from :func:`attempt_counts`.

    Attempts are counted before they meet the known pairs, so a key with very
    many attempts, or none, is a few rows in the join.
    """
    pairs = _known_pairs(known).select(F.col("_kuser").alias(key), F.col("_kdigest").alias("digest"), F.lit(True).alias("_hit"))
    failed = F.when(F.col("_hit"), 0).otherwise(F.col("attempts"))
    return counts.join(pairs, [key, "digest"], "left").groupBy(key).agg(F.sum("attempts").alias("attempts"), F.sum(failed).alias("failures"))


def digest_column(df: DataFrame, col: str, out: str = "digest") -> DataFrame:
    """Add the lower-case hex MD5 of ``col``'s UTF-8 bytes (null stays null)."""
    return df.withColumn(out, md5_hex(col))
