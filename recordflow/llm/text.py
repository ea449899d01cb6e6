"""Words of whole texts, and tables saved between the steps of an operator."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.workspace import run_folder

#: The characters that separate words. ``bytes.split()`` splits at the same ones.
SPACES = " \t\n\v\f\r"


def per_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it may return any number of rows."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(function, rows)

    return df.mapInArrow(batches, schema)


def with_text_bytes(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the text as UTF-8 bytes, which Python splits without decoding."""
    return df.select(*columns, F.col("text").cast("binary").alias("text"))


def updated(documents: DataFrame, found: DataFrame, **columns: Column) -> DataFrame:
    """``documents`` whose id is in ``found``, with some columns replaced.

    The expressions name columns of a document as ``d.text`` and those of its
    row in ``found`` as ``f.text``, so extra columns of either can't clash.
    """
    joined = documents.alias("d").join(found.alias("f"), F.expr("d.doc_id = f.doc_id"))
    return joined.select(*(columns.get(name, F.col(f"d.`{name}`")).alias(name) for name in documents.columns))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs a re-read,
    and steps that use the table twice don't compute it twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
