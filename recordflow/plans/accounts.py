"""Jobs over users, groups and memberships.

Each table is read from the folder by default, or from a database when a
JDBC URL is given, with the same schema either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.relational import ancestors, digest_matches, inner_join, membership_join
from recordflow.plans.logins import LOGIN_DIGEST_CHECK_SQL, credentials
from recordflow.plans.tables import table
from recordflow.sinks.console import console_sink
from recordflow.sources.jdbc import apply_type_overrides, jdbc_scan, jdbc_scan_sliced, jdbc_scan_typed
from recordflow.workspace import cut_lineage

USER_COLUMNS = ("userid", "username", "display_name", "dept", "status", "created_at")
GROUP_COLUMNS = ("groupid", "title", "parent_groupid")
MEMBERSHIP_COLUMNS = ("id", "userid", "groupid", "granted_at")


def _source(spark: SparkSession, folder: str, name: str, jdbc_url: str | None, **options: str) -> DataFrame:
    if jdbc_url:
        return jdbc_scan(spark, jdbc_url, name, **options)
    return table(spark, folder, name)


GROUP_MEMBER_REPORT_SQL = """
SELECT m.id, m.userid, m.groupid, m.granted_at, u.username, u.display_name, u.dept, u.status,
       u.created_at, g.title, g.parent_groupid
FROM sys_user_group m JOIN sys_user u ON m.userid = u.userid JOIN sys_group g ON m.groupid = g.groupid
WHERE m.groupid = 358
"""


def group_member_report(
    spark: SparkSession, folder: str, group_id: int = 358, jdbc_url: str | None = None, show: int = 20
) -> DataFrame:
    """Every membership of one group with its user's and group's details.

    The group filter reaches both the membership and the group scans. The
    first ``show`` rows are printed.
    """
    users = _source(spark, folder, "sys_user", jdbc_url)
    members = _source(spark, folder, "sys_user_group", jdbc_url)
    groups = _source(spark, folder, "sys_group", jdbc_url)
    joined = membership_join(users, members, groups, "userid", "groupid", group_id)
    result = joined.select(
        "id", "userid", "groupid", "granted_at", "username", "display_name", "dept", "status",
        "created_at", "title", "parent_groupid",
    )
    if show:
        console_sink(result, show)
    return result


# Column types forced to text by the typed user scan.
USER_TEXT_OVERRIDES = "userid STRING, username STRING"

TYPED_USER_SCAN_SQL = """
SELECT CAST(userid AS VARCHAR) AS userid, username, display_name, dept, status, created_at FROM sys_user
"""


def typed_user_scan(spark: SparkSession, folder: str, jdbc_url: str | None = None, overrides: str = USER_TEXT_OVERRIDES) -> DataFrame:
    """The user table with ``userid`` and ``username`` read as text."""
    if jdbc_url:
        return jdbc_scan_typed(spark, jdbc_url, "sys_user", overrides)
    return apply_type_overrides(table(spark, folder, "sys_user"), overrides)


def membership_table_scan(
    spark: SparkSession, folder: str, jdbc_url: str | None = None, slices: int = 8, show: int = 20
) -> DataFrame:
    """The whole membership table, read in parallel slices of ``id``.

    Over JDBC the bounds come from the table's own min and max of ``id``; rows
    outside them or without an ``id`` fall into the first and last slices, so
    every row is read once. Files are read in parallel by split.
    """
    if jdbc_url:
        bounds = jdbc_scan(
            spark, jdbc_url, "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM sys_user_group) b"
        ).first()
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        df = jdbc_scan_sliced(spark, jdbc_url, "sys_user_group", "id", lo, hi + 1, slices)
    else:
        df = table(spark, folder, "sys_user_group")
    df = df.select(*MEMBERSHIP_COLUMNS)
    if show:
        console_sink(df, show)
    return df


USER_MEMBERSHIP_JOIN_SQL = """
SELECT m.id, m.userid, m.groupid, u.username, u.status
FROM sys_user_group m JOIN sys_user u ON m.userid = u.userid
"""


def user_membership_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each membership paired with its user on equal ``userid``."""
    members = table(spark, folder, "sys_user_group").select("id", "userid", "groupid")
    users = table(spark, folder, "sys_user").select("userid", "username", "status")
    return inner_join(members, users, "userid").select("id", "userid", "groupid", "username", "status")


ALL_GROUP_MEMBERS_SQL = """
SELECT m.id, m.granted_at, u.userid, u.username, u.status, g.groupid, g.title
FROM sys_user_group m JOIN sys_user u ON m.userid = u.userid JOIN sys_group g ON m.groupid = g.groupid
"""


def all_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership with its user and group details, for all groups."""
    users = table(spark, folder, "sys_user").select("userid", "username", "status")
    members = table(spark, folder, "sys_user_group").select("id", "userid", "groupid", "granted_at")
    groups = table(spark, folder, "sys_group").select("groupid", "title")
    joined = membership_join(users, members, groups)
    return joined.select("id", "granted_at", "userid", "username", "status", "groupid", "title")


GROUP_MEMBER_COUNTS_SQL = """
SELECT g.groupid, g.title, count(m.id) AS memberships, count(DISTINCT m.userid) AS users
FROM sys_group g LEFT JOIN (
  SELECT id, userid, groupid FROM sys_user_group WHERE userid IN (SELECT userid FROM sys_user)
) m ON m.groupid = g.groupid
GROUP BY g.groupid, g.title
"""


def group_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships and distinct member users of every group (0 when none).

    Memberships are first restricted to existing users (a semi join), then
    counted per group; the per-group counts are joined to all groups.
    """
    users = table(spark, folder, "sys_user").select("userid")
    members = table(spark, folder, "sys_user_group").select("userid", "groupid")
    live = members.join(users, "userid", "left_semi").where(F.col("groupid").isNotNull())
    counts = live.groupBy("groupid").agg(
        F.count(F.lit(1)).alias("memberships"), F.count_distinct("userid").alias("users")
    )
    groups = table(spark, folder, "sys_group").select("groupid", "title")
    return groups.join(counts, "groupid", "left").select(
        "groupid",
        "title",
        F.coalesce("memberships", F.lit(0)).cast("bigint").alias("memberships"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


ORPHAN_MEMBERSHIPS_SQL = """
SELECT id, userid, groupid,
       (userid IS NULL OR userid NOT IN (SELECT userid FROM sys_user WHERE userid IS NOT NULL)) AS missing_user,
       (groupid IS NULL OR groupid NOT IN (SELECT groupid FROM sys_group WHERE groupid IS NOT NULL)) AS missing_group
FROM sys_user_group
WHERE userid IS NULL OR groupid IS NULL
   OR userid NOT IN (SELECT userid FROM sys_user WHERE userid IS NOT NULL)
   OR groupid NOT IN (SELECT groupid FROM sys_group WHERE groupid IS NOT NULL)
"""


def orphan_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships pointing to no user or no group, with which side fails."""
    members = table(spark, folder, "sys_user_group").select("id", "userid", "groupid")
    users = table(spark, folder, "sys_user").select("userid").distinct().withColumn("_u", F.lit(True))
    groups = table(spark, folder, "sys_group").select("groupid").distinct().withColumn("_g", F.lit(True))
    flagged = members.join(users, "userid", "left").join(groups, "groupid", "left")
    flagged = flagged.select(
        "id", "userid", "groupid",
        F.col("_u").isNull().alias("missing_user"),
        F.col("_g").isNull().alias("missing_group"),
    )
    return flagged.where(F.col("missing_user") | F.col("missing_group"))


GROUP_PARENT_CHECK_SQL = """
SELECT groupid, parent_groupid,
       parent_groupid = groupid AS self_parent,
       parent_groupid NOT IN (SELECT groupid FROM sys_group WHERE groupid IS NOT NULL) AS missing_parent
FROM sys_group
WHERE parent_groupid IS NOT NULL
  AND (parent_groupid = groupid OR parent_groupid NOT IN (SELECT groupid FROM sys_group WHERE groupid IS NOT NULL))
"""


def group_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose parent is the group itself or names no existing group."""
    groups = table(spark, folder, "sys_group").select("groupid", "parent_groupid")
    known = groups.select(F.col("groupid").alias("parent_groupid")).distinct().withColumn("_known", F.lit(True))
    checked = groups.where(F.col("parent_groupid").isNotNull()).join(known, "parent_groupid", "left")
    flagged = checked.select(
        "groupid",
        "parent_groupid",
        (F.col("parent_groupid") == F.col("groupid")).alias("self_parent"),
        F.col("_known").isNull().alias("missing_parent"),
    )
    return flagged.where(F.col("self_parent") | F.col("missing_parent"))


USER_MEMBERSHIP_COUNTS_SQL = """
SELECT u.userid, u.username, count(m.id) AS memberships, count(DISTINCT m.groupid) AS groups
FROM sys_user u LEFT JOIN (
  SELECT id, userid, groupid FROM sys_user_group WHERE groupid IN (SELECT groupid FROM sys_group)
) m ON m.userid = u.userid
GROUP BY u.userid, u.username
"""


def user_membership_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: memberships in existing groups and distinct groups (0 when none).

    Memberships are counted per user first (combined map-side, so the very
    active users stay cheap) and then joined to all users.
    """
    groups = table(spark, folder, "sys_group").select("groupid")
    members = table(spark, folder, "sys_user_group").select("userid", "groupid")
    live = members.join(groups, "groupid", "left_semi").where(F.col("userid").isNotNull())
    counts = live.groupBy("userid").agg(
        F.count(F.lit(1)).alias("memberships"), F.count_distinct("groupid").alias("groups")
    )
    users = table(spark, folder, "sys_user").select("userid", "username")
    return users.join(counts, "userid", "left").select(
        "userid",
        "username",
        F.coalesce("memberships", F.lit(0)).cast("bigint").alias("memberships"),
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
    )


GROUPS_ABOVE_SQL = """
up AS (
  SELECT groupid, groupid AS above, 0 AS depth FROM sys_group
  UNION
  SELECT up.groupid, p.groupid, depth + 1
  FROM up JOIN sys_group g ON g.groupid = up.above JOIN sys_group p ON p.groupid = g.parent_groupid
  WHERE depth < (SELECT count(*) FROM sys_group)
)
"""

NESTED_GROUP_MEMBERS_SQL = f"""
WITH RECURSIVE {GROUPS_ABOVE_SQL}
SELECT up.above AS groupid, m.userid, min(depth) AS depth
FROM sys_user_group m JOIN up USING (groupid)
WHERE m.userid IN (SELECT userid FROM sys_user)
GROUP BY 1, 2
"""


def nested_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Who belongs to each group once the members of all groups below it are included.

    ``depth`` is the smallest number of steps up from a group that the user is
    a member of. Memberships of unknown users or groups don't count.
    """
    above = ancestors(table(spark, folder, "sys_group"), "groupid", "parent_groupid").withColumnRenamed("node", "groupid")
    members = table(spark, folder, "sys_user_group").select("userid", "groupid").distinct()
    known = members.join(table(spark, folder, "sys_user").select("userid"), "userid", "left_semi")
    return known.join(above, "groupid").groupBy(F.col("above").alias("groupid"), "userid").agg(F.min("depth").alias("depth"))


MEMBERSHIP_CLEANUP_SQL = f"""
WITH RECURSIVE {GROUPS_ABOVE_SQL}, m AS (
  SELECT m.*, u.username, u.status FROM sys_user_group m JOIN sys_user u USING (userid) WHERE groupid IN (SELECT groupid FROM sys_group)
), l AS (
  SELECT username, max(attempted_at) AS last_login FROM login_attempts JOIN ({LOGIN_DIGEST_CHECK_SQL}) c USING (attempt_id, username)
  WHERE ok GROUP BY username
), f AS (
  SELECT id, userid, groupid, coalesce(status <> 'active', true) AS inactive, coalesce(last_login < granted_at, true) AS unused,
         row_number() OVER (PARTITION BY userid, groupid ORDER BY granted_at, id) > 1 AS repeated,
         (userid, groupid) IN (SELECT (b.userid, above) FROM m b JOIN up USING (groupid) WHERE above <> groupid) AS inherited
  FROM m LEFT JOIN l USING (username)
)
SELECT * FROM f WHERE inactive OR unused OR repeated OR inherited
"""


def membership_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships that could be withdrawn, and why.

    ``inactive``: the account isn't active. ``unused``: nobody logged in under
    its name since the grant. ``repeated``: an earlier membership gives the same
    group. ``inherited``: so does one in a group below it.
    """
    users = table(spark, folder, "sys_user").select("userid", "username", "status")
    groups = table(spark, folder, "sys_group")
    members = table(spark, folder, "sys_user_group").select(*MEMBERSHIP_COLUMNS)
    members = cut_lineage(members.join(users, "userid").join(groups.select("groupid"), "groupid", "left_semi"))
    attempts = table(spark, folder, "login_attempts").select("attempted_at", "username", "password")
    logins = digest_matches(attempts, credentials(spark, folder)).groupBy("username").agg(F.max("attempted_at").alias("last_login"))
    firsts = members.groupBy("userid", "groupid").agg(F.min(F.struct("granted_at", "id")).alias("first"))
    held = firsts.select("userid", F.col("groupid").alias("node"))
    above = ancestors(groups, "groupid", "parent_groupid").where("above <> node")
    inherited = held.join(above, "node").select("userid", F.col("above").alias("groupid")).distinct().withColumn("below", F.lit(True))
    known = members.join(logins, "username", "left").join(firsts, ["userid", "groupid"]).join(inherited, ["userid", "groupid"], "left")
    flags = {
        "inactive": ~F.col("status").eqNullSafe("active"),
        "unused": F.coalesce(F.col("last_login") < F.col("granted_at"), F.lit(True)),
        "repeated": F.struct("granted_at", "id") > F.col("first"),
        "inherited": F.col("below").isNotNull(),
    }
    return known.select("id", "userid", "groupid", *(c.alias(n) for n, c in flags.items())).where(" or ".join(flags))
