"""A membership report kept up to date equals one made anew after every batch."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from recordflow.streaming import member_report as reports
from recordflow.streaming.state import upsert_log

USERS = "userid long, username string, status string, changed_at timestamp, present boolean"
MEMBERS = "id long, userid long, groupid long, granted_at timestamp, changed_at timestamp, present boolean"


def test_report_follows_made_up_changes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(reports, "upsert_log", lambda *args: upsert_log(*args, compact_every=2))
    draw = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    groups = spark.createDataFrame([(1, "ops"), (2, None)], "groupid long, title string")
    users, members = {}, {}
    path = f"{scratch_dir}/report"
    with pytest.raises(ValueError):
        reports.member_report(spark, path)
    for batch in range(5):
        changes = ([], [])
        for step in range(8 if batch < 4 else 0):  # the last batch is empty
            at = start + dt.timedelta(hours=100 * batch + step)
            user, present = draw.randint(1, 4), draw.random() < 0.6
            users[user] = (f"name{step}", None) if present else None
            changes[0].append((user, f"name{step}", None, at, present))
            key, present = (draw.randint(1, 9), draw.choice([1, 2, 3, 4, 5, None])), draw.random() < 0.8
            group = draw.choice([1, 2, 3, None])
            members[key] = (group, at) if present else None
            changes[1].append((*key, group, at, at, present))
        frames = spark.createDataFrame(changes[0], USERS), spark.createDataFrame(changes[1], MEMBERS)
        for _ in range(2 if batch == 2 else 1):  # applied twice
            reports.update_member_report(path, batch, *frames, groups)
        expected = {
            (i, granted, user, *users[user], group, {1: "ops", 2: None}[group])
            for (i, user), row in members.items() if row and users.get(user)
            for group, granted in [row] if group in (1, 2)
        }
        found = [tuple(r) for r in reports.member_report(spark, path).collect()]
        assert len(found) == len(expected) and set(found) == expected
