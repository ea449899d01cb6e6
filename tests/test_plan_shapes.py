"""Physical plans stay in the JVM, push filters down and avoid pair joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from recordflow.plans import accounts, events, lines, logins, ticks, words

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_filter_reaches_both_scans(spark, sf001):
    with contextlib.redirect_stdout(io.StringIO()):
        df = accounts.group_member_report(spark, sf001, show=0)
    plan = _plan(df)
    assert plan.count("EqualTo(groupid,358)") == 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(words.batch_word_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(logins.password_digests(spark, sf001))
    assert "ReadSchema: struct<attempt_id:bigint,password:string>" in plan


@pytest.mark.parametrize("job", [
    lines.sorted_distinct_integers, ticks.tick_running_total_batch, words.running_word_occurrence,
])
def test_no_window_over_all_rows(spark, sf001, job):
    """The only unpartitioned window runs over the totals, one row for each range."""
    for line in _plan(job(spark, sf001)).splitlines():
        if "Window [" in line and "[], [" in line:
            assert "_total" in line


def test_long_name_lists_stay_off_the_driver(spark, scratch_dir):
    """Names made up for the test."""
    spark.createDataFrame([("anna",)], "username string").write.parquet(f"{scratch_dir}/sys_user.parquet")
    spark.createDataFrame([("ann",), ("bob",)], "username string").write.parquet(f"{scratch_dir}/login_attempts.parquet")
    found = logins.misspelled_login_names(spark, scratch_dir)
    assert [tuple(r) for r in found.collect()] == [("ann", "anna", 1, 1)]
    assert "BroadcastExchange" not in _plan(found)
