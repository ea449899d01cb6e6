"""Streaming jobs over tables arriving as files in a folder.

Each job reads its table as a stream (``<table>.parquet``, a file or a folder
of files, and later files ``<table>.<part>.parquet``), runs until the
available input is processed (or with the given trigger), and returns its
final result read back from its outputs. The flow jobs read a live topic instead when given ``topic``,
the Kafka source options (``{"kafka.bootstrap.servers": ..., "subscribe":
...}``). Passing the same ``work`` folder again resumes from the
checkpoints there, so only new files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.events import body_text, header_value
from recordflow.functions.json import decode_text_fields
from recordflow.operators.aggregates import explode_words, max_per_key
from recordflow.operators.delivery import delivery_outcomes
from recordflow.operators.events import day_summary, event_digest
from recordflow.operators.flows import FLOW_FIELDS, RECORD_KEY, bad_messages, field_messages, index_documents, latest_flows
from recordflow.operators.parsing import drop_empty_lines, parse_readings
from recordflow.operators.relational import attempt_counts, digest_mismatches, failure_counts, in_range
from recordflow.operators.sessions import SECOND, followups, session_cells, sessions
from recordflow.plans.logins import LOGIN_DIGEST_CHECK_SQL, credentials
from recordflow.plans.tables import table
from recordflow.sinks.console import console_sink
from recordflow.sinks.index import read_bulk_files, write_bulk_files
from recordflow.sinks.paths import path_exists, read_parquet_or_empty
from recordflow.sinks.topic import json_topic_sink
from recordflow.sources.files import DEFAULT_FILES_PER_TRIGGER, arriving_files, stream_table
from recordflow.sources.ticks import event_source, sequence_source, tick_stream
from recordflow.sources.topics import json_topic_table, topic_source
from recordflow.streaming import jobs
from recordflow.streaming.runner import AVAILABLE_NOW, await_all, use_rocksdb_state
from recordflow.streaming.state import batch_path, finished_batches, latest_per_key, read_batches, write_batch
from recordflow.workspace import cut_lineage, run_folder

# Suffix stages of the exclamation stream.
EXCLAIM_STAGES = ("!!!", " Hello World!")

# Index that raw messages are delivered to.
MESSAGE_INDEX = "messages"


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return (work or run_folder(spark, name)).rstrip("/")


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, schema)


def _latest(spark: SparkSession, path: str, keys, values, schema: str) -> DataFrame:
    if finished_batches(spark, path):
        return latest_per_key(spark, path, keys, values)
    return spark.createDataFrame([], schema)


def _source(spark, folder, name, max_files):
    return stream_table(spark, folder, name, max_files)


def _records(spark: SparkSession, folder: str, max_files: int | None, topic: dict | None) -> DataFrame:
    """Flow records from a broker when ``topic`` options are given, else from files."""
    if topic:
        return topic_source(spark, "kafka", **topic)
    return topic_source(spark, "parquet", arriving_files(folder, "flow_messages"), maxFilesPerTrigger=max_files or DEFAULT_FILES_PER_TRIGGER)


def stream_word_count(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Cumulative word counts of the text line stream, kept across restarts.

    Runs until the available input is processed; for a long-running job pass
    ``trigger=every("1 second")`` to commit offsets and state every second.
    """
    w = _work(spark, "stream-word-count", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("value")
    await_all([jobs.stream_word_count(src, "value", f"{w}/updates", f"{w}/checkpoint", trigger)], timeout_s)
    return _latest(spark, f"{w}/updates", ["word"], ["count"], "word string, count bigint")


def stream_line_counts(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Cumulative counts of repeated non-empty lines as files arrive."""
    w = _work(spark, "stream-line-counts", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("value")
    await_all([jobs.stream_line_counts(src, "value", f"{w}/updates", f"{w}/checkpoint", trigger)], timeout_s)
    return _latest(spark, f"{w}/updates", ["line"], ["count"], "line string, count bigint")


def stream_yearly_max(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Highest valid temperature per year as reading files arrive.

    Lines that do not parse are quarantined with their ``line_id``.
    """
    w = _work(spark, "stream-yearly-max", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "temp_lines", max_files_per_trigger).select("line_id", "value")
    parsed = parse_readings(drop_empty_lines(src, "value"), "value")
    maxima = max_per_key(parsed.where(F.col("valid")), "year", "temperature", "max_temperature")
    rejected = parsed.where(~F.col("valid")).select("line_id", "value")
    await_all(
        [
            jobs.stream_counts(maxima, f"{w}/updates", f"{w}/checkpoint-max", trigger, keys=["year"]),
            jobs.stream_append(rejected, f"{w}/quarantine", f"{w}/checkpoint-quarantine", trigger),
        ],
        timeout_s,
    )
    return _latest(spark, f"{w}/updates", ["year"], ["max_temperature"], "year string, max_temperature int")


def stream_event_dedup(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Each distinct agent event once; headers compare as key/value sets.

    The seen-event state holds the receipt time and a SHA-256 digest of
    headers and body per event, not the bodies themselves.
    """
    w = _work(spark, "stream-event-dedup", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "agent_events", max_files_per_trigger).select("received_at", "headers", "body")
    keyed = src.withColumn("_digest", event_digest("headers", "body"))
    unique = keyed.dropDuplicates(["received_at", "_digest"]).drop("_digest")
    await_all([jobs.stream_append(unique, f"{w}/events", f"{w}/checkpoint", trigger)], timeout_s)
    return _read_parquet(
        spark, f"{w}/events", "received_at timestamp, headers map<string,string>, body binary"
    ).select("received_at", "headers", "body")


def stream_event_archive(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Archive events under ``dt=yyyy-MM-dd`` folders; summary per day."""
    w = _work(spark, "stream-event-archive", work)
    src = _source(spark, folder, "agent_events", max_files_per_trigger).select("received_at", "headers", "body")
    await_all([jobs.stream_dated(src, "received_at", f"{w}/archive", f"{w}/checkpoint", trigger)], timeout_s)
    archive = _read_parquet(spark, f"{w}/archive", "received_at timestamp, headers map<string,string>, body binary, dt date")
    return day_summary(archive).select("dt", "events", "body_bytes")


def _raw_documents(src: DataFrame) -> DataFrame:
    return index_documents(src, "line_id", "value")


def _index_contents(spark: SparkSession, path: str) -> DataFrame:
    """Documents as the index holds them: the latest write per id wins."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "doc_id bigint, document string")
    docs = read_bulk_files(spark, path)
    latest = docs.groupBy("doc_id").agg(F.max_by("document", "batch_id").alias("document"))
    return latest.select(F.col("doc_id").cast("bigint").alias("doc_id"), "document")


def stream_raw_index(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, index: str = MESSAGE_INDEX,
) -> DataFrame:
    """Index every raw text message as ``{"data": message}`` with id ``line_id``."""
    w = _work(spark, "stream-raw-index", work)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("line_id", "value")
    await_all([jobs.stream_index(_raw_documents(src), f"{w}/index", index, f"{w}/checkpoint", trigger)], timeout_s)
    return _index_contents(spark, f"{w}/index")


SEARCH_INDEX_DELIVERY_SQL = """
WITH tried AS (
  SELECT line_id, status, status IS NULL OR status IN (408, 429) OR status >= 500 AS retried,
         row_number() OVER (PARTITION BY line_id ORDER BY reply_id, status NULLS LAST) AS attempt
  FROM (SELECT DISTINCT line_id, reply_id, status FROM index_replies)
  QUALIFY attempt <= 5
),
ends AS (
  SELECT line_id, coalesce(min(attempt) FILTER (NOT retried), max(attempt)) AS attempt FROM tried GROUP BY line_id
)
SELECT line_id, CAST(coalesce(attempt, 0) AS INT) AS attempts, status,
       CASE WHEN attempt IS NULL THEN 'unanswered' WHEN NOT retried AND status < 300 THEN 'delivered'
            WHEN NOT retried THEN 'refused' WHEN attempt = 5 THEN 'given up' ELSE 'waiting' END AS outcome
FROM (SELECT DISTINCT line_id FROM text_lines) LEFT JOIN (ends JOIN tried USING (line_id, attempt)) USING (line_id)
"""


def search_index_delivery(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, index: str = MESSAGE_INDEX,
    max_attempts: int = 5,
) -> DataFrame:
    """Send streamed lines to a search cluster and tell from its replies which arrived.

    Each micro-batch is flushed as bulk requests. The replies in
    ``index_replies`` then settle the documents sent so far, and those waiting
    or unanswered are written as bulk requests under ``<work>/resend``. Running
    the job again sends new lines and takes the replies received since.
    """
    w = _work(spark, "search-index-delivery", work)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("line_id", "value")
    await_all([jobs.stream_index(_raw_documents(src), f"{w}/requests", index, f"{w}/checkpoint", trigger)], timeout_s)
    outcomes = delivery_outcomes(table(spark, folder, "index_replies"), max_attempts).withColumnRenamed("line_id", "doc_id")
    sent = _index_contents(spark, f"{w}/requests").join(outcomes, "doc_id", "left")
    sent = cut_lineage(sent.fillna({"attempts": 0, "outcome": "unanswered"}))
    write_bulk_files(sent.where("outcome in ('waiting', 'unanswered')"), f"{w}/resend", index)
    return sent.select(F.col("doc_id").alias("line_id"), "attempts", "status", "outcome")


def word_count_index_fan_out(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, index: str = MESSAGE_INDEX,
) -> DataFrame:
    """One message stream, two restartable branches: word counts and raw index.

    Returns the word branch's final counts; the index branch's documents are
    under ``<work>/index``.
    """
    w = _work(spark, "word-count-index-fan-out", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("line_id", "value")
    started = jobs.stream_fan_out(
        [
            lambda: jobs.stream_word_count(src, "value", f"{w}/updates", f"{w}/checkpoint-words", trigger),
            lambda: jobs.stream_index(_raw_documents(src), f"{w}/index", index, f"{w}/checkpoint-index", trigger),
        ]
    )
    await_all(started, timeout_s)
    return _latest(spark, f"{w}/updates", ["word"], ["count"], "word string, count bigint")


def stream_flow_distinct(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, view: str = "flows",
    topic: dict | None = None,
) -> DataFrame:
    """Register the topic as table ``view`` and emit each distinct pair once.

    The distinct pairs come from SQL over the registered table; messages
    that are not JSON objects are quarantined with partition and offset.
    For a long-running job pass ``trigger=every("5 seconds")``.
    """
    w = _work(spark, "stream-flow-distinct", work)
    use_rocksdb_state(spark)
    src = _records(spark, folder, max_files_per_trigger, topic)
    json_topic_table(src, view, FLOW_FIELDS)
    pairs = spark.sql(f"SELECT flowId, requestTime FROM {view}")
    bad = bad_messages(src.select(*RECORD_KEY, "value")).dropDuplicates(list(RECORD_KEY))
    await_all(
        [
            jobs.stream_distinct(pairs, f"{w}/pairs", f"{w}/checkpoint-pairs", trigger=trigger),
            jobs.stream_append(bad, f"{w}/quarantine", f"{w}/checkpoint-quarantine", trigger),
        ],
        timeout_s,
    )
    return _read_parquet(spark, f"{w}/pairs", "flowId string, requestTime string").select(*FLOW_FIELDS)


def stream_flow_landing(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
    topic: dict | None = None,
) -> DataFrame:
    """Land the topic into a table with one row per (partition, offset)."""
    w = _work(spark, "stream-flow-landing", work)
    src = _records(spark, folder, max_files_per_trigger, topic).select(*RECORD_KEY, "ts", "msg_key", "value")
    q = jobs.stream_merge(src, f"{w}/landed", list(RECORD_KEY), f"{w}/checkpoint", "topic_partition", "msg_offset", trigger)
    await_all([q], timeout_s)
    landed = _read_parquet(
        spark, f"{w}/landed", "msg_offset bigint, ts timestamp, msg_key string, value string, topic_partition int"
    )
    return landed.select(*RECORD_KEY, "ts", "msg_key", "value")


def stream_flow_quarantine(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
    topic: dict | None = None,
) -> DataFrame:
    """Pass JSON-object messages on and quarantine the rest, once per record."""
    w = _work(spark, "stream-flow-quarantine", work)
    use_rocksdb_state(spark)
    src = _records(spark, folder, max_files_per_trigger, topic).select(*RECORD_KEY, "ts", "msg_key", "value")
    decoded = decode_text_fields("value", FLOW_FIELDS)
    good = src.where(~decoded["corrupt"])
    bad = src.where(decoded["corrupt"]).select(*RECORD_KEY, "value").dropDuplicates(list(RECORD_KEY))
    await_all(
        [
            jobs.stream_append(good, f"{w}/passed", f"{w}/checkpoint-passed", trigger),
            jobs.stream_append(bad, f"{w}/quarantine", f"{w}/checkpoint-quarantine", trigger),
        ],
        timeout_s,
    )
    return _read_parquet(spark, f"{w}/quarantine", "topic_partition int, msg_offset bigint, value string").select(
        *RECORD_KEY, "value"
    )


def stream_flow_latest(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
    topic: dict | None = None,
) -> DataFrame:
    """A table with the latest state of every flow, updated with each batch.

    The latest record is told by its own time, so late and repeated messages
    don't change the table, in whatever batches they arrive.
    """
    w = _work(spark, "stream-flow-latest", work)
    use_rocksdb_state(spark)
    latest = latest_flows(_records(spark, folder, max_files_per_trigger, topic))
    await_all([jobs.stream_counts(latest, f"{w}/updates", f"{w}/checkpoint", trigger, keys=["flowId"])], timeout_s)
    return _latest(spark, f"{w}/updates", ["flowId"], ["requestTime", "ts", *RECORD_KEY],
                   "flowId double, requestTime double, ts timestamp, topic_partition int, msg_offset bigint")


TOPIC_BROKER_DELIVERY_SQL = """
SELECT topic_partition, count(DISTINCT msg_offset) AS records, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, max(msg_offset) + 1 - min(msg_offset) - count(DISTINCT msg_offset) AS missing
FROM flow_messages GROUP BY topic_partition
"""


def topic_broker_delivery(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
    topic: dict | None = None, target: dict | None = None,
) -> DataFrame:
    """Relay the numbers of each flow record to another topic; report the positions read.

    Redelivered records are published once. With ``target``, the Kafka sink
    options, messages go to a broker that picks their partitions, otherwise to
    files under ``<work>/published``. Per partition, the result has the offset
    to read next and how many offsets before it never came.
    """
    w = _work(spark, "topic-broker-delivery", work)
    use_rocksdb_state(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if target:
            json_topic_sink(field_messages(batch), "kafka", **target)
        else:
            json_topic_sink(field_messages(batch), "json", batch_path(f"{w}/published", batch_id), "overwrite", ignoreNullFields="false")

    records = _records(spark, folder, max_files_per_trigger, topic).select(*RECORD_KEY, "value")
    await_all([jobs.stream_relay(records, publish, *RECORD_KEY, f"{w}/positions", f"{w}/checkpoint", trigger)], timeout_s)
    read = read_batches(spark, f"{w}/positions", "topic_partition int, records bigint, first_offset bigint, next_offset bigint")
    totals = read.groupBy("topic_partition").agg(
        F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset")
    )
    return totals.withColumn("missing", F.col("next_offset") - F.col("first_offset") - F.col("records"))


def exclaim_word_stream(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, show: bool = True,
) -> DataFrame:
    """Each streamed word through the ``'!!!'`` and ``' Hello World!'`` stages.

    Results go to a file sink and, with ``show``, to the console.
    """
    w = _work(spark, "exclaim-word-stream", work)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("line_id", F.col("value").alias("word"))
    out = jobs.stream_suffix_chain(src, "word", EXCLAIM_STAGES)
    started = [jobs.stream_append(out, f"{w}/words", f"{w}/checkpoint", trigger)]
    if show:
        started.append(console_sink(out, 20, checkpoint=f"{w}/checkpoint-console", trigger=trigger or AVAILABLE_NOW))
    await_all(started, timeout_s)
    return _read_parquet(spark, f"{w}/words", "line_id bigint, word string").select("line_id", "word")


def validated_running_sum_stream(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Running total of streamed numbers, then the ``(0, 10]`` check.

    Values are added before they are checked, so rejected numbers count.
    Rejected ids go to a reject table keyed by batch.
    """
    w = _work(spark, "validated-running-sum", work)
    src = _source(spark, folder, "num_ticks", max_files_per_trigger).select("msg_id", "num")

    def rejects(totals: DataFrame, batch_id: int) -> None:
        write_batch(totals.where(~in_range("num", 0, 10)).select("msg_id", "num"), f"{w}/rejects", batch_id)

    q = jobs.stream_running_sum(src, "num", "msg_id", f"{w}/totals", f"{w}/carry", f"{w}/checkpoint", rejects, trigger)
    await_all([q], timeout_s)
    totals = _read_parquet(spark, f"{w}/totals", "msg_id bigint, num bigint, total bigint")
    return totals.select("msg_id", "num", "total", in_range("num", 0, 10).alias("accepted"))


def stream_tick_grand_total(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """The global total of all streamed numbers (rejected ones too) and the count."""
    w = _work(spark, "stream-tick-total", work)
    src = _source(spark, folder, "num_ticks", max_files_per_trigger).select("num")
    await_all([jobs.stream_total(src, "num", f"{w}/total", f"{w}/checkpoint", trigger)], timeout_s)
    return _read_parquet(spark, f"{w}/total", "total bigint, messages bigint").select("total", "messages")


def stream_tick_reject_log(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Ids and values failing the ``(0, 10]`` check, once per message id."""
    w = _work(spark, "stream-tick-rejects", work)
    use_rocksdb_state(spark)
    src = _source(spark, folder, "num_ticks", max_files_per_trigger).select("msg_id", "num")
    q = jobs.stream_validate(
        src, in_range("num", 0, 10), f"{w}/accepted", f"{w}/rejected", f"{w}/checkpoint", key=["msg_id"], trigger=trigger
    )
    await_all([q], timeout_s)
    if not finished_batches(spark, f"{w}/rejected"):
        return spark.createDataFrame([], "msg_id bigint, num bigint")
    return read_batches(spark, f"{w}/rejected").select("msg_id", "num")


def stream_word_running_counts(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """For every streamed word occurrence, its word's count so far.

    Lines must arrive in ``line_id`` order (files in order of arrival).
    """
    w = _work(spark, "stream-word-running-counts", work)
    src = _source(spark, folder, "text_lines", max_files_per_trigger).select("line_id", "value")
    tokens = explode_words(src, "value", keep=["line_id"])
    q = jobs.stream_running_count(
        tokens, "word", ["line_id", "token_pos"], f"{w}/counts", f"{w}/state", f"{w}/checkpoint", trigger
    )
    await_all([q], timeout_s)
    if not finished_batches(spark, f"{w}/counts"):
        return spark.createDataFrame([], "line_id bigint, token_pos int, word string, count bigint")
    return read_batches(spark, f"{w}/counts").select("line_id", "token_pos", "word", "count")


def stream_login_failures(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None,
) -> DataFrame:
    """Attempts and failed attempts per user name, counted as attempts stream in.

    Attempts are counted in state by name and password digest, and each batch
    logs the counts it changed. The counts are then checked against the
    credential file, so a corrected file also corrects earlier attempts.
    """
    w = _work(spark, "stream-login-failures", work)
    use_rocksdb_state(spark)
    counts = attempt_counts(_source(spark, folder, "login_attempts", max_files_per_trigger).select("username", "password"))
    keys = ["username", "digest"]
    await_all([jobs.stream_counts(counts, f"{w}/updates", f"{w}/checkpoint", trigger, keys=keys)], timeout_s)
    latest = _latest(spark, f"{w}/updates", keys, ["attempts"], "username string, digest string, attempts bigint")
    return failure_counts(latest, credentials(spark, folder))


def replayable_tick_stream(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    timeout_s: float | None = None, seed: int = 42, first_tick: int = 1,
) -> DataFrame:
    """The counting and the greeting source as live streams, with one row per source and tick.

    There are as many ticks as ``num_ticks`` has rows. A run with the same
    ``work`` goes on at the first tick not yet processed; a new one with
    ``first_tick`` reads again from that tick and gives the same rows.
    """
    w = _work(spark, "replayable-ticks", work)
    options = {"ticks": table(spark, folder, "num_ticks").count(), "firsttick": first_tick}
    counted = sequence_source(tick_stream(spark, **options))
    greeted = event_source(tick_stream(spark, **options), seed)
    number = F.col("num").cast("string")
    rows = counted.select(F.lit("count").alias("source"), F.col("msg_id").alias("tick"), number.alias("id"), number.alias("body"))
    greetings = greeted.select(F.lit("greeting").alias("source"), "tick", header_value("headers", "id").alias("id"), body_text("body").alias("body"))
    await_all([jobs.stream_append(rows.unionByName(greetings), f"{w}/ticks", f"{w}/checkpoint", trigger)], timeout_s)
    return _read_parquet(spark, f"{w}/ticks", "source string, tick bigint, id string, body string")


AGENT_SESSIONS_SQL = """
WITH e AS (
  SELECT headers['host'] AS host, epoch_us(received_at) AS received,
         CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]{1,13}') THEN CAST(headers['timestamp'] AS BIGINT) * 1000
              ELSE epoch_us(received_at) END AS moment
  FROM agent_events
), s AS (
  SELECT host, moment, moment - lag(moment) OVER (PARTITION BY host ORDER BY moment) > 1800 * 1000000 AS begins
  FROM e WHERE host IS NOT NULL AND received - moment <= 4 * 1000000
), n AS (
  SELECT host, moment, coalesce(sum(begins::INT) OVER (PARTITION BY host ORDER BY moment RANGE UNBOUNDED PRECEDING), 0) AS session FROM s
)
SELECT host, make_timestamptz(min(moment)) AS started_at, make_timestamptz(max(moment)) AS ended_at, count(*) AS events
FROM n GROUP BY host, session
"""


def agent_sessions(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, gap_s: int = 1800, delay_s: float = 4,
) -> DataFrame:
    """Sessions of events per host, in which no two events are over ``gap_s`` apart.

    Events count by the time in their header, or else of receipt. Those
    received more than ``delay_s`` after their time are written to
    ``<work>/late`` instead. State holds two times and a count per host and
    stretch of ``gap_s``, whatever the number of events.
    """
    w = _work(spark, "agent-sessions", work)
    use_rocksdb_state(spark)
    stamp = header_value("headers", "timestamp")
    at = F.when(stamp.rlike(r"\A[0-9]{1,13}\z"), F.timestamp_millis(stamp.try_cast("bigint"))).otherwise(F.col("received_at"))
    src = _source(spark, folder, "agent_events", max_files_per_trigger)
    placed = src.select(header_value("headers", "host").alias("host"), at.alias("at"), "received_at", "headers", "body").where("host is not null")
    late = F.unix_micros("received_at") - F.unix_micros("at") > delay_s * SECOND
    cells = session_cells(placed.where(~late), "host", "at", gap_s)
    await_all(
        [
            jobs.stream_counts(cells, f"{w}/cells", f"{w}/checkpoint", trigger, keys=["host", "cell"]),
            jobs.stream_append(placed.where(late), f"{w}/late", f"{w}/checkpoint-late", trigger),
        ],
        timeout_s,
    )
    values = ["started_at", "ended_at", "events"]
    latest = _latest(spark, f"{w}/cells", ["host", "cell"], values, "host string, cell bigint, started_at timestamp, ended_at timestamp, events bigint")
    return sessions(latest, "host", gap_s).select("host", *values)


LOGIN_BURST_ALERTS_SQL = f"""
WITH f AS (
  SELECT a.attempt_id, a.username, a.attempted_at
  FROM login_attempts a JOIN ({LOGIN_DIGEST_CHECK_SQL}) c USING (attempt_id) WHERE NOT c.ok AND a.username IS NOT NULL
), w AS (
  SELECT *, lag(attempted_at, 2) OVER (PARTITION BY username ORDER BY attempted_at, attempt_id) AS first_at FROM f
), r AS (
  SELECT *, coalesce(first_at >= attempted_at - INTERVAL 60 MINUTE, false) AS alarming FROM w
)
SELECT attempt_id, username, first_at, attempted_at AS raised_at FROM r
QUALIFY alarming AND NOT coalesce(lag(alarming) OVER (PARTITION BY username ORDER BY attempted_at, attempt_id), false)
"""


def login_burst_alerts(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, failures: int = 3, span_s: int = 3600,
) -> DataFrame:
    """One alert when a user name fails to log in ``failures`` times within ``span_s``.

    Each batch writes the alerts that it raises or corrects under
    ``<work>/alerts``. Attempts count by their own time, however late they come.
    """
    w = _work(spark, "login-bursts", work)
    known = credentials(spark, folder)

    def failed(batch: DataFrame) -> DataFrame:
        return digest_mismatches(batch.where("username is not null"), known)

    src = _source(spark, folder, "login_attempts", max_files_per_trigger).select("attempt_id", "username", "password", "attempted_at")
    query = jobs.stream_bursts(failed, src, "username", "attempted_at", "attempt_id", failures, span_s, f"{w}/failures", f"{w}/alerts", f"{w}/checkpoint", trigger)
    await_all([query], timeout_s)
    schema = "username string, unit bigint, alerts array<struct<attempt_id: bigint, first_at: timestamp, raised_at: timestamp>>"
    alerts = _latest(spark, f"{w}/alerts", ["username", "unit"], ["alerts"], schema)
    return alerts.select("username", F.inline("alerts")).select("attempt_id", "username", "first_at", "raised_at")


EVENT_FOLLOWUPS_SQL = """
WITH v AS (SELECT user_id, event_id, ts FROM events WHERE event_type = 'view'),
     p AS (SELECT user_id, event_id, ts FROM events WHERE event_type = 'purchase')
SELECT coalesce(v.user_id, p.user_id) AS user_id, v.event_id AS view_id, v.ts AS view_at, p.event_id AS purchase_id, p.ts AS purchase_at
FROM v FULL JOIN p ON v.user_id = p.user_id AND p.ts >= v.ts AND p.ts <= v.ts + INTERVAL 1 HOUR
"""


def event_followups_stream(
    spark: SparkSession, folder: str, work: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, timeout_s: float | None = None, hours: int = 1,
) -> DataFrame:
    """Every view with the user's purchases in the hour after it, and both without a partner.

    Views and purchases are joined as two streams, each pair written once. A
    partner may come at any later time, so who is alone is only told when the
    result is read, from all events seen and the pairs found.
    """
    w = _work(spark, "event-followups", work)
    use_rocksdb_state(spark)

    def side(kind: str) -> DataFrame:
        src = _source(spark, folder, "events", max_files_per_trigger).where(F.col("event_type") == kind)
        return src.select("user_id", F.col("event_id").alias(f"{kind}_id"), F.col("ts").alias(f"{kind}_at"))

    pairs = followups(side("view"), side("purchase"), "user_id", "view_at", "purchase_at", hours)
    started = [jobs.stream_append(pairs, f"{w}/pairs", f"{w}/checkpoint-pairs", trigger)]
    started += [jobs.stream_append(side(kind), f"{w}/{kind}s", f"{w}/checkpoint-{kind}s", trigger) for kind in ("view", "purchase")]
    await_all(started, timeout_s)
    found = _read_parquet(spark, f"{w}/pairs", pairs.schema)
    for kind in ("view", "purchase"):
        seen = _read_parquet(spark, f"{w}/{kind}s", side(kind).schema)
        # Whether an event has a partner depends on its user and time alone.
        alone = seen.join(_read_parquet(spark, f"{w}/pairs", pairs.schema), ["user_id", f"{kind}_at"], "left_anti")
        found = found.unionByName(alone, allowMissingColumns=True)
    return found.select("user_id", "view_id", "view_at", "purchase_id", "purchase_at")
