"""Jobs that tokenise and split text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import word_tokens as words_of
from recordflow.operators.aggregates import approx_distinct, explode_words, word_count
from recordflow.operators.ordering import running_count
from recordflow.operators.templates import line_templates
from recordflow.operators.text import append_suffix, split_on_space, split_on_tab
from recordflow.operators.summaries import distinct_in_sets, value_summaries
from recordflow.plans.tables import table
from recordflow.workspace import run_folder

# DuckDB's lower() uses the simple one-character case mapping; Unicode's
# default (full) mapping turns U+0130 into "i" plus U+0307, so the SQL
# spells that one special case out. LOWERED is the full lower-casing.
LOWERED = "lower(replace(value, chr(304), 'i' || chr(775)))"
WORD_TOKENS_SQL = f"""
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array({LOWERED}, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM text_lines
)
SELECT line_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS token_pos, unnest(toks) AS word FROM t
"""

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(regexp_split_to_array({LOWERED}, '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count FROM (
  SELECT file_name, unnest(list_filter(regexp_split_to_array({LOWERED}, '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
  FROM text_lines)
GROUP BY file_name, word
"""


def _lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return table(spark, folder, "text_lines").select(*cols)


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-case ASCII word token, with its position in the line."""
    return explode_words(_lines(spark, folder, "line_id", "value"), "value", keep=["line_id"]).select(
        "line_id", "token_pos", "word"
    )


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return word_count(_lines(spark, folder, "value"), "value")


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per source file."""
    return word_count(_lines(spark, folder, "file_name", "value"), "value", by=["file_name"])


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words (about 1% error)."""
    words = _lines(spark, folder, "value").select(F.explode(F.split(F.lower("value"), "[^A-Za-z0-9_]+", -1)).alias("word"))
    words = words.where(F.col("word") != "")
    return approx_distinct(words, ["word"], 0.01, "distinct_words")


def running_word_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """For each token in line order, how often its word has occurred so far."""
    tokens = explode_words(_lines(spark, folder, "line_id", "value"), "value", keep=["line_id"])
    counted = running_count(tokens, "word", ["line_id", "token_pos"], "count")
    return counted.select("line_id", "token_pos", "word", "count")


RUNNING_WORD_OCCURRENCE_SQL = f"""
SELECT line_id, token_pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, token_pos ROWS UNBOUNDED PRECEDING) AS count
FROM ({WORD_TOKENS_SQL})
"""


def space_split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens split at every single space; case and inner empty tokens kept."""
    return split_on_space(_lines(spark, folder, "line_id", "value"), "value", "token", "token_pos", keep=["line_id"])


def tab_split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields split at every tab; one row per field."""
    return split_on_tab(_lines(spark, folder, "line_id", "value"), "value", "word", "field_pos", keep=["line_id"])


# The two suffix stages of the exclamation pipeline.
EXCLAIM_SUFFIX = "!!!"
GREETING_SUFFIX = " Hello World!"


def exclaim(df: DataFrame, col: str = "word") -> DataFrame:
    """Pass ``col`` through the ``'!!!'`` stage, then the ``' Hello World!'`` stage."""
    return append_suffix(append_suffix(df, col, EXCLAIM_SUFFIX), col, GREETING_SUFFIX)


def exclaim_tab_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated fields of each line, each passed through both suffix stages."""
    return exclaim(tab_split_fields(spark, folder), "word")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({BATCH_WORD_COUNT_SQL})
ORDER BY count DESC, word
LIMIT 20
"""


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word; a top-k report.

    Spark keeps the best ``k`` per partition and merges them, so only
    ``k`` rows per partition leave the tasks.
    """
    counts = batch_word_count(spark, folder)
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


DISTINCT_WORDS_IN_FOLDERS_SQL = f"""
WITH f AS (SELECT DISTINCT file_name, string_split(file_name, '/') AS parts FROM text_lines),
d AS (SELECT file_name, unnest([array_to_string(parts[1:i], '/') FOR i IN range(1, len(parts))]) AS folder FROM f)
SELECT folder, count(DISTINCT file_name) AS files, count(DISTINCT word) AS distinct_words
FROM d LEFT JOIN ({WORD_COUNT_PER_FILE_SQL}) USING (file_name) GROUP BY folder
"""


def word_summaries(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store one summary of the words of every file, for counting those of any set of files later."""
    path = store or f"{run_folder(spark, 'word-summaries')}/files"
    lines = table(spark, folder, "text_lines").select("file_name", "value")
    value_summaries(lines, "file_name", words_of("value")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def distinct_words_any_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files and about how many different words each folder of log files holds, at any depth.

    The folders are answered from the stored summaries of their files alone.
    """
    summaries = word_summaries(spark, folder)
    parts = F.split("file_name", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda depth: F.array_join(F.slice(parts, F.lit(1), depth), "/"))
    members = summaries.where(F.size(parts) > 1).select("file_name", F.explode(above).alias("folder"))
    words = distinct_in_sets(summaries, members, "file_name", "folder", "distinct_words")
    return members.groupBy("folder").agg(F.count("*").alias("files")).join(words, "folder")


def log_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every text line with the fixed wording that it shares with similar lines."""
    return line_templates(table(spark, folder, "text_lines").select("line_id", "value"), "line_id", "value")
