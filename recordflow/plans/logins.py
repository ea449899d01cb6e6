"""Jobs reconciling login attempts with a credential file of MD5 digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.digest import md5_hex
from recordflow.operators.names import near_names
from recordflow.operators.ordering import latest_before, prefix_before
from recordflow.operators.relational import attempt_counts, credential_pairs, digest_matches, digest_mismatches, digest_outcomes, failure_counts
from recordflow.plans.tables import table
from recordflow.sinks.paths import read_parquet_or_empty
from recordflow.workspace import run_folder

CREDENTIALS_SQL = """
SELECT line_no, string_split(value, ',')[1] AS "user", string_split(value, ',')[2] AS digest
FROM auth_lines WHERE len(string_split(value, ',')) = 2
"""

LOGIN_DIGEST_CHECK_SQL = f"""
SELECT a.attempt_id, a.username,
       EXISTS (SELECT 1 FROM ({CREDENTIALS_SQL}) c
               WHERE c."user" = a.username AND c.digest = md5(a.password)) AS ok
FROM login_attempts a
"""

LOGIN_DIGEST_MATCHES_SQL = f"SELECT attempt_id, username FROM ({LOGIN_DIGEST_CHECK_SQL}) WHERE ok"

LOGIN_DIGEST_MISMATCHES_SQL = f"SELECT attempt_id, username FROM ({LOGIN_DIGEST_CHECK_SQL}) WHERE NOT ok"

LOGIN_FAILURES_BY_USER_SQL = f"""
SELECT username, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures
FROM ({LOGIN_DIGEST_CHECK_SQL}) GROUP BY username
"""

AUTH_ENTRIES_PER_USER_SQL = f"""
SELECT "user", count(*) AS lines, count(DISTINCT digest) AS digests FROM ({CREDENTIALS_SQL}) GROUP BY "user"
"""

PASSWORD_DIGESTS_SQL = "SELECT attempt_id, md5(password) AS digest FROM login_attempts"


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credential lines with exactly two comma fields, as ``line_no, user, digest``."""
    return credential_pairs(table(spark, folder, "auth_lines").select("line_no", "value"), "value").select(
        "line_no", "user", "digest"
    )


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "login_attempts").select("attempt_id", "username", "password")


def auth_line_field_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Credential lines with exactly two fields, split into user and digest."""
    return credentials(spark, folder)


def password_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The unsalted MD5 hex of each attempted password (null stays null)."""
    return _attempts(spark, folder).select("attempt_id", md5_hex("password").alias("digest"))


def login_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt with ``ok``: confirmed by some credential line."""
    return digest_outcomes(_attempts(spark, folder), credentials(spark, folder), "username", "password", "ok")


def login_digest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check every attempt; write matches and failures to two outputs.

    One pass writes both, partitioned by the outcome (``ok=true`` and
    ``ok=false`` folders); the result is read back from them.
    """
    out = f"{run_folder(spark, 'login-digest-check')}/attempts"
    login_outcomes(spark, folder).select("attempt_id", "username", "ok").write.mode("errorifexists").partitionBy(
        "ok"
    ).parquet(out)
    written = read_parquet_or_empty(spark, out, "attempt_id bigint, username string, ok boolean")
    return written.select("attempt_id", "username", F.col("ok").cast("boolean").alias("ok"))


def login_digest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts some credential line confirms (each at most once)."""
    return digest_matches(_attempts(spark, folder), credentials(spark, folder)).select("attempt_id", "username")


def login_digest_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts no credential line confirms, nulls and unknown users included."""
    return digest_mismatches(_attempts(spark, folder), credentials(spark, folder)).select("attempt_id", "username")


def login_failures_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and failed attempts per attempted user name (null is a group)."""
    return failure_counts(attempt_counts(_attempts(spark, folder)), credentials(spark, folder))


def auth_entries_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per credential user: lines, and distinct digests (case-sensitive)."""
    creds = credentials(spark, folder)
    return creds.groupBy("user").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("digest").alias("digests"))


LOGIN_ACTIVITY_BY_USER_SQL = f"""
SELECT u.userid, u.username, coalesce(a.attempts, 0) AS attempts, coalesce(a.successes, 0) AS successes
FROM sys_user u LEFT JOIN (
  SELECT username, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes
  FROM ({LOGIN_DIGEST_CHECK_SQL}) GROUP BY username
) a ON a.username = u.username
"""


def login_activity_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: login attempts made with exactly its user name, and successes.

    Attempts are counted per name first (map-side combined, so very active
    users do not skew the join), then joined to the accounts.
    """
    per_name = login_outcomes(spark, folder).groupBy("username").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("ok")).alias("successes")
    )
    users = table(spark, folder, "sys_user").select("userid", "username")
    joined = users.join(per_name, "username", "left")
    return joined.select(
        "userid",
        "username",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
    )


LOGIN_FAILURE_RUNS_SQL = f"""
WITH o AS (
  SELECT a.attempt_id, a.username, a.attempted_at, c.ok
  FROM login_attempts a JOIN ({LOGIN_DIGEST_CHECK_SQL}) c USING (attempt_id) WHERE a.username IS NOT NULL
), n AS (
  SELECT *, coalesce(sum(ok::INT) OVER (PARTITION BY username ORDER BY attempted_at, attempt_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM o
)
SELECT username, arg_min(attempt_id, (attempted_at, attempt_id)) AS first_attempt_id,
       min(attempted_at) FILTER (WHERE NOT ok) AS started_at, max(attempted_at) FILTER (WHERE NOT ok) AS ended_at,
       count(*) FILTER (WHERE NOT ok) AS failures, bool_or(ok) AS then_succeeded
FROM n GROUP BY username, run HAVING count(*) FILTER (WHERE NOT ok) > 0
"""


def login_failure_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of failed attempts of a user name, and whether a success ended it.

    Long runs that end in a success point to guessed passwords. With all
    attempts in order of name and time, the number of successes before an
    attempt is the same throughout a run and the success after it, and differs
    between runs of a name. So one aggregation finds all runs, also those of a
    name that holds much of the table.
    """
    attempts = table(spark, folder, "login_attempts").select("attempt_id", "attempted_at", "username", "password")
    known = digest_outcomes(attempts.where("username is not null"), credentials(spark, folder), "username", "password", "ok")
    ordered = prefix_before(known.withColumn("success", F.col("ok").cast("int")), ["username", "attempted_at", "attempt_id"], "success", "run")
    failed_at = F.when(~F.col("ok"), F.col("attempted_at"))
    runs = ordered.groupBy("username", "run").agg(
        F.min_by("attempt_id", F.struct("attempted_at", "attempt_id")).alias("first_attempt_id"),
        F.min(failed_at).alias("started_at"),
        F.max(failed_at).alias("ended_at"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.bool_or("ok").alias("then_succeeded"),
    )
    return runs.where("failures > 0").drop("run")


CREDENTIAL_ACCOUNT_CHECK_SQL = f"""
SELECT username, count(*) FILTER (WHERE account) AS accounts, count(*) FILTER (WHERE NOT account) AS credential_lines,
       count(*) FILTER (WHERE NOT account AND regexp_full_match(digest, '[0-9a-f]{{32}}')) AS usable_lines
FROM (SELECT username, true AS account, NULL AS digest FROM sys_user
      UNION ALL SELECT "user", false, digest FROM ({CREDENTIALS_SQL}))
GROUP BY username
"""


def credential_account_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per user name: its accounts, its credential lines, and those a password can match.

    Shows accounts nobody can log in to and credentials without an account. A
    digest that isn't 32 lower-case hex digits never matches a password.
    """
    usable = F.col("digest").rlike(r"\A[0-9a-f]{32}\z").cast("long")
    accounts = table(spark, folder, "sys_user").select("username", F.lit(1).alias("account"), F.lit(0).alias("line"), F.lit(0).cast("long").alias("usable"))
    lines = credentials(spark, folder).select(F.col("user").alias("username"), F.lit(0).alias("account"), F.lit(1).alias("line"), usable.alias("usable"))
    return accounts.unionByName(lines).groupBy("username").agg(
        F.sum("account").alias("accounts"), F.sum("line").alias("credential_lines"), F.sum("usable").alias("usable_lines")
    )


GROUPS_AT_LOGIN_SQL = """
WITH grants AS (
  SELECT u.username, m.granted_at, m.id, m.userid, m.groupid
  FROM sys_user u JOIN sys_user_group m USING (userid) WHERE m.groupid IS NOT NULL
)
SELECT a.attempt_id, g.userid, g.groupid, g.granted_at
FROM login_attempts a LEFT JOIN LATERAL (
  SELECT * FROM grants WHERE grants.username = a.username AND grants.granted_at < a.attempted_at
  ORDER BY granted_at DESC, id DESC LIMIT 1
) g ON true
"""


def groups_at_login(spark: SparkSession, folder: str) -> DataFrame:
    """The group that the user of each login attempt had been granted last, if any.

    Shows what new access is used for. Attempts under unknown names have none.
    """
    accounts = table(spark, folder, "sys_user").select("userid", "username")
    members = table(spark, folder, "sys_user_group").where("groupid is not null")
    grants = members.join(accounts, "userid").select("username", "granted_at", "id", "userid", "groupid")
    attempts = table(spark, folder, "login_attempts").select("attempt_id", "username", "attempted_at")
    found = latest_before(attempts, "username", "attempted_at", grants, "granted_at", "id")
    return found.select("attempt_id", "latest.userid", "latest.groupid", "latest.granted_at")


MISSPELLED_LOGIN_NAMES_SQL = """
WITH unknown AS (
  SELECT username, count(*) AS attempts FROM login_attempts
  WHERE username IS NOT NULL AND username NOT IN (SELECT username FROM sys_user) GROUP BY username
)
SELECT DISTINCT n.username, u.username AS account_name, CAST(levenshtein(n.username, u.username) AS INTEGER) AS edits, attempts
FROM unknown n JOIN sys_user u ON abs(length(n.username) - length(u.username)) <= 2 AND levenshtein(n.username, u.username) <= 2
"""


def misspelled_login_names(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that people probably meant when they logged in under an unknown name.

    Both name lists grow with the input, so no join collects one on the driver.
    """
    accounts = table(spark, folder, "sys_user").select(F.col("username").alias("account_name"))
    counts = table(spark, folder, "login_attempts").groupBy("username").agg(F.count("*").alias("attempts"))
    unknown = counts.join(accounts.hint("merge"), F.col("username") == F.col("account_name"), "left_anti")
    near = near_names(unknown, accounts, "username", "account_name")
    return near.join(unknown.hint("merge"), "username").select("username", "account_name", "edits", "attempts")
