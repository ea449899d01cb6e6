"""Streaming jobs read tables stored as folders of files like those in one file."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordflow.plans import streams
from tests.tables import rows

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
N = 12


def _tables() -> dict[str, pa.Table]:
    """Rows made up for the test, names and passwords too."""
    at = pa.array([NOON + dt.timedelta(minutes=i) for i in range(N)], pa.timestamp("us", "UTC"))
    ids = pa.array(range(N), pa.int64())
    headers = pa.array([[("host", f"h{i % 2}"), ("id", str(i))] for i in range(N)], pa.map_(pa.string(), pa.string()))
    flows = ['{"flowId": %d, "requestTime": %d}' % (i % 4, i) if i % 5 else "no object" for i in range(N)]
    return {
        "text_lines": pa.table({"file_name": ["a.txt"] * N, "line_id": ids, "line_no": ids, "value": [f"a word {i % 3}" for i in range(N)]}),
        "temp_lines": pa.table({"line_id": ids, "value": [f"{1950 + i % 2}0101{i}" for i in range(N)]}),
        "num_ticks": pa.table({"msg_id": ids, "num": ids, "emitted_at": at}),
        "agent_events": pa.table({"received_at": at, "headers": headers, "body": [b"x%d" % i for i in range(N)]}),
        "login_attempts": pa.table({"attempt_id": ids, "username": ["ann", "bo"] * (N // 2), "password": ["guess"] * N, "attempted_at": at}),
        "auth_lines": pa.table({"line_no": ids, "value": [f"ann,{i}" for i in range(N)]}),
        "index_replies": pa.table({"reply_id": ids, "line_id": ids, "status": pa.array([200, 503] * (N // 2), pa.int32())}),
        "flow_messages": pa.table({"topic_partition": pa.array([0] * N, pa.int32()), "msg_offset": ids, "ts": at, "msg_key": ["k"] * N, "value": flows}),
    }


@pytest.fixture(scope="module")
def stored(tmp_path_factory) -> tuple[str, str]:
    """The tables in one file each, and as folders of two files with a third that came later beside them."""
    whole, parts = tmp_path_factory.mktemp("whole"), tmp_path_factory.mktemp("parts")
    for name, table in _tables().items():
        pq.write_table(table, whole / f"{name}.parquet")
        late = 0 if name in ("auth_lines", "index_replies") else 3
        os.mkdir(parts / f"{name}.parquet")
        pq.write_table(table.slice(0, 5), parts / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(5, N - 5 - late), parts / f"{name}.parquet" / "part-1.parquet")
        if late:
            pq.write_table(table.slice(N - late), parts / f"{name}.late.parquet")
    return str(whole), str(parts)


JOBS = [
    streams.stream_flow_distinct,
    streams.stream_flow_landing,
    streams.stream_flow_latest,
    streams.stream_flow_quarantine,
    streams.topic_broker_delivery,
    streams.agent_sessions,
    streams.login_burst_alerts,
    streams.exclaim_word_stream,
    streams.search_index_delivery,
    streams.stream_event_archive,
    streams.stream_event_dedup,
    streams.stream_line_counts,
    streams.stream_login_failures,
    streams.stream_raw_index,
    streams.stream_tick_grand_total,
    streams.stream_tick_reject_log,
    streams.stream_word_count,
    streams.stream_word_running_counts,
    streams.stream_yearly_max,
    streams.validated_running_sum_stream,
    streams.word_count_index_fan_out,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_folder_reads_like_file(spark, stored, job):
    whole, parts = (rows(job(spark, folder).collect()) for folder in stored)
    assert whole and parts == whole
