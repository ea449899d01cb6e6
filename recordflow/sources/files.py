"""File readers for batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, line_sep: str | None = None, with_file: bool = False) -> DataFrame:
    """Lines of a text file or directory as ``value``.

    By default LF, CRLF and CR all end a line. Pass ``line_sep="\\n"`` to
    keep carriage returns inside lines. ``with_file`` adds ``file_name``.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    if with_file:
        df = df.withColumn("file_name", F.input_file_name())
    return df


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


# Files per micro-batch unless told otherwise: a backlog is worked off in
# bounded batches (bounded state updates and per-batch work), also when a
# job is started with an available-now trigger.
DEFAULT_FILES_PER_TRIGGER = 256


def arriving_files(folder: str, name: str) -> str:
    """Matches ``<name>.parquet`` and later arrivals ``<name>.<anything>.parquet`` in a folder.

    Each of them may be a file or a folder of files.
    """
    return f"{folder.rstrip('/')}/{name}{{,.*}}.parquet"


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Read table ``name`` from a folder as a stream of arriving files.

    Files are matched by name so several tables may share the folder:
    ``<name>.parquet``, also as a folder that more files arrive in, and files
    arriving later as ``<name>.<part>.parquet``. The schema is taken from the
    table unless given.
    """
    files = arriving_files(folder, name)
    if schema is None:
        schema = spark.read.parquet(files).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    return reader.parquet(files)
