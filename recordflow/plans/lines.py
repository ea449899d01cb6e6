"""Jobs over raw text lines: repeated lines, integers and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import strict_int
from recordflow.operators.aggregates import line_counts, max_per_key
from recordflow.operators.ordering import dense_positions, numbered_in_order, range_bucket
from recordflow.operators.parsing import drop_empty_lines, parse_int_lines, parse_readings
from recordflow.plans.tables import table
from recordflow.sinks.text import kv_text_sink, read_kv_text
from recordflow.sources.files import text_scan
from recordflow.workspace import cut_lineage, run_folder

DUPLICATE_LINE_COUNTS_SQL = """
SELECT value AS line, count(*) AS count
FROM text_lines
WHERE length(value) > 0
GROUP BY value
"""


def duplicate_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each distinct non-empty line; write ``line<TAB>count`` sorted by line.

    Lines compare exactly (case, white space, Unicode form). The text output
    goes to a new folder.
    """
    return _written_counts(table(spark, folder, "text_lines"))


def _written_counts(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Line counts, also written as text.

    They aren't read back from it, as readers of text drop a byte-order mark at
    the start of a file.
    """
    counts = cut_lineage(line_counts(lines, "value"))
    kv_text_sink(counts, out or f"{run_folder(lines.sparkSession, 'duplicate-line-counts')}/counts", "line", "count")
    return counts


def valid_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty integer lines parsed strictly, with a ``valid`` flag."""
    lines = drop_empty_lines(table(spark, folder, "int_lines").select("line_id", "value"))
    return parse_int_lines(lines, "value", "parsed")


VALID_INTEGERS_SQL = """
SELECT line_id, TRY_CAST(value AS INTEGER) AS v
FROM int_lines
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

NUMBERED_INTEGER_SORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS position, v AS value
FROM ({VALID_INTEGERS_SQL})
"""


def numbered_integer_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sort valid integer lines, number them 1..N, write ``position<TAB>value``.

    Invalid non-empty lines go to a reject output with their ``line_id``.
    """
    parsed = valid_integers(spark, folder)
    base = run_folder(spark, "numbered-integer-sort")
    parsed.where(~F.col("valid")).select("line_id", "value").write.mode("errorifexists").parquet(f"{base}/rejects")
    # Numbered rows come out partitioned and sorted by position already.
    numbered = numbered_in_order(parsed.where(F.col("valid")).select(F.col("parsed").alias("value")), "value")
    kv_text_sink(numbered, f"{base}/sorted", "position", "value", sort=False)
    return read_kv_text(spark, f"{base}/sorted", "position", "value", "bigint", "int")


SORTED_DISTINCT_INTEGERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS position, v AS value
FROM (SELECT DISTINCT v FROM ({VALID_INTEGERS_SQL}))
"""


def sorted_distinct_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Number the distinct valid integers 1, 2, 3, ... in ascending order."""
    parsed = valid_integers(spark, folder).where(F.col("valid")).select(F.col("parsed").alias("value"))
    return dense_positions(parsed, "value")


INTEGER_VALUE_COUNTS_SQL = f"""
SELECT v AS value, count(*) AS count FROM ({VALID_INTEGERS_SQL}) GROUP BY v
"""


def integer_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each valid integer value occurs (``+07`` equals ``7``)."""
    parsed = valid_integers(spark, folder).where(F.col("valid"))
    return parsed.groupBy(F.col("parsed").alias("value")).agg(F.count(F.lit(1)).alias("count"))


INT_LINE_PARSE_CHECK_SQL = """
SELECT line_id,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS parsed,
       coalesce(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL, false) AS valid
FROM int_lines
"""


def int_line_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every integer line with its strict parse and a ``valid`` flag."""
    lines = table(spark, folder, "int_lines").select("line_id", "value")
    return parse_int_lines(lines, "value", "parsed").select("line_id", "parsed", "valid")


INT_RANGE_BUCKETS_SQL = f"""
SELECT line_id, v AS value,
       CAST(least(greatest(floor(v / (65223 // 4 + 1)), 0), 3) AS INTEGER) AS bucket
FROM ({VALID_INTEGERS_SQL})
"""


def int_range_buckets(spark: SparkSession, folder: str, max_value: int = 65223, n: int = 4) -> DataFrame:
    """Assign each valid integer line to one of ``n`` ordered equal-width ranges."""
    parsed = valid_integers(spark, folder).where(F.col("valid")).select("line_id", F.col("parsed").alias("value"))
    return range_bucket(parsed, "value", max_value, n)


def approx_int_quantiles(spark: SparkSession, folder: str, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the valid integers (rank error below 1/accuracy)."""
    parsed = valid_integers(spark, folder).where(F.col("valid"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = parsed.agg(F.percentile_approx("parsed", qs, accuracy).alias("_v"))
    return agg.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.value").cast("int").alias("value"))


def parsed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty readings split into ``year`` and ``temperature`` with ``valid``."""
    lines = drop_empty_lines(table(spark, folder, "temp_lines").select("line_id", "value"))
    return parse_readings(lines, "value")


READING_LINE_PARSE_SQL = """
SELECT line_id,
       CASE WHEN length(value) >= 4 THEN substr(value, 1, 4) END AS year,
       CASE WHEN length(value) >= 9 AND regexp_full_match(substr(value, 9), '[+-]?[0-9]+')
            THEN TRY_CAST(substr(value, 9) AS INTEGER) END AS temperature,
       coalesce(length(value) >= 9 AND regexp_full_match(substr(value, 9), '[+-]?[0-9]+')
                AND TRY_CAST(substr(value, 9) AS INTEGER) IS NOT NULL, false) AS valid
FROM temp_lines
WHERE length(value) > 0
"""


def reading_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty reading with its year, temperature and ``valid`` flag."""
    return parsed_readings(spark, folder).select("line_id", "year", "temperature", "valid")


YEARLY_MAX_TEMPERATURE_SQL = f"""
SELECT year, max(temperature) AS max_temperature
FROM ({READING_LINE_PARSE_SQL})
WHERE valid
GROUP BY year
"""


def yearly_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Highest valid temperature per year, written as ``year<TAB>max``.

    Lines that do not parse go to a reject output with their ``line_id``.
    """
    readings = parsed_readings(spark, folder)
    base = run_folder(spark, "yearly-max-temperature")
    readings.where(~F.col("valid")).select("line_id", "value").write.mode("errorifexists").parquet(f"{base}/rejects")
    # Not read back from the text: a year may begin with a byte-order mark, which readers drop.
    maxima = cut_lineage(max_per_key(readings.where(F.col("valid")), "year", "temperature", "max_temperature"))
    kv_text_sink(maxima, f"{base}/maxima", "year", "max_temperature")
    return maxima


READING_REJECT_REASONS_SQL = """
WITH r AS (
  SELECT value, substr(value, 9) AS t FROM temp_lines WHERE length(value) > 0
), c AS (
  SELECT CASE
    WHEN length(value) < 9 THEN 'short'
    WHEN regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NULL THEN 'out_of_range'
    WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN NULL
    WHEN contains(t, chr(13)) THEN 'carriage_return'
    WHEN contains(t, ' ') THEN 'space'
    WHEN contains(t, '.') THEN 'decimal'
    ELSE 'other' END AS reason
  FROM r
)
SELECT reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY reason
"""


def reading_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why non-empty readings fail to parse, with the number of lines per reason.

    Reasons, first match wins: ``short`` (under nine characters),
    ``out_of_range`` (digits beyond 32 bits), ``carriage_return``, ``space``,
    ``decimal``, ``other``.
    """
    readings = parsed_readings(spark, folder).where(~F.col("valid"))
    t = F.substr(F.col("value"), F.lit(9))
    digits = t.rlike(r"\A[+-]?[0-9]+\z")
    reason = (
        F.when(F.length("value") < 9, "short")
        .when(digits, "out_of_range")
        .when(t.contains("\r"), "carriage_return")
        .when(t.contains(" "), "space")
        .when(t.contains("."), "decimal")
        .otherwise("other")
    )
    return readings.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def duplicate_line_counts_in_files(spark: SparkSession, text_path: str, out: str | None = None) -> DataFrame:
    """Count repeated lines of text files, writing ``line<TAB>count`` sorted by line.

    Reads the files line by line (line feeds end lines; carriage returns stay
    part of a line). The output folder must not exist; by default a new one
    under the shared work folder is used.
    """
    return _written_counts(text_scan(spark, text_path, line_sep="\n"), out)


IMPLAUSIBLE_READINGS_SQL = """
WITH r AS (
  SELECT line_id, file_name, TRY_CAST(substr(value, 9) AS INTEGER) AS temperature FROM temp_lines
  WHERE regexp_full_match(substr(value, 9), '[+-]?[0-9]+') AND TRY_CAST(substr(value, 9) AS INTEGER) IS NOT NULL
), m AS (SELECT *, median(temperature) OVER (PARTITION BY file_name) AS middle FROM r),
s AS (SELECT *, median(abs(temperature - middle)) OVER (PARTITION BY file_name) AS spread FROM m)
SELECT line_id, file_name, temperature, middle, spread FROM s WHERE abs(temperature - middle) > 6 * spread
"""


def implausible_readings(spark: SparkSession, folder: str, factor: float = 6) -> DataFrame:
    """Readings far from what their station, a file, usually reports.

    A station's middle is the median of its temperatures, and its spread the
    median distance from it; a reading stands out if it is more than ``factor``
    spreads away. Both are found from the counts of different temperatures, of
    which a station has few however many readings it sends.
    """
    lines = table(spark, folder, "temp_lines").select("line_id", "file_name", "value")
    readings = lines.select("line_id", "file_name", strict_int(F.substr(F.col("value"), F.lit(9))).alias("temperature")).where("temperature is not null")
    counts = cut_lineage(readings.groupBy("file_name", "temperature").agg(F.count("*").alias("n")))
    middles = counts.groupBy("file_name").agg(F.percentile("temperature", F.lit(0.5), F.col("n")).alias("middle"))
    off = F.abs(F.col("temperature") - F.col("middle"))
    spreads = counts.join(middles, "file_name").groupBy("file_name", "middle").agg(F.percentile(off, F.lit(0.5), F.col("n")).alias("spread"))
    return readings.join(spreads, "file_name").where(off > factor * F.col("spread")).select("line_id", "file_name", "temperature", "middle", "spread")
