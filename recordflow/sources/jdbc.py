"""Relational database tables over JDBC.

Reads are lazy: Spark asks the database for the schema, then each task runs
its own ``SELECT`` with the pushed-down filters and projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows fetched per round trip; some drivers otherwise buffer a whole slice.
DEFAULT_FETCH_SIZE = 10_000


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a table, optionally in parallel slices of an integral column.

    With ``partition_column`` the bounds only decide the slice boundaries:
    rows below ``lower_bound`` go to the first slice, rows above
    ``upper_bound`` to the last, and NULLs to the first, so every row is
    read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    options.setdefault("fetchsize", str(DEFAULT_FETCH_SIZE))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_scan_typed(spark: SparkSession, url: str, table: str, custom_schema: str, **options: str) -> DataFrame:
    """Read a table with some column types overridden (``"id STRING, ..."``).

    Only the named columns change type; unknown names are ignored and no
    column is dropped or added.
    """
    return jdbc_scan(spark, url, table, customSchema=custom_schema, **options)


def slice_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """WHERE clauses that split a table into ``n`` slices of ``column``.

    Together they cover every row exactly once, including NULLs and values
    outside ``[lower, upper)``. Usable with ``spark.read.jdbc(predicates=)``.
    """
    if n < 1 or upper <= lower:
        raise ValueError("need n >= 1 and upper > lower")
    step = max(1, (upper - lower) // n)
    cuts = [lower + i * step for i in range(1, n)]
    cuts = [c for c in cuts if c < upper]
    preds = []
    prev = None
    for c in cuts:
        if prev is None:
            preds.append(f"{column} < {c} OR {column} IS NULL")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {c}")
        prev = c
    preds.append(f"{column} >= {prev}" if prev is not None else "1 = 1")
    return preds


def parse_type_overrides(custom_schema: str) -> T.StructType:
    """Parse ``"userid STRING, username STRING"`` into a StructType."""
    if not custom_schema.strip():
        return T.StructType([])
    parsed = T.DataType.fromDDL(custom_schema)
    return parsed if isinstance(parsed, T.StructType) else T.StructType([])


def apply_type_overrides(df: DataFrame, custom_schema: str) -> DataFrame:
    """Cast named columns as a JDBC ``customSchema`` would; others untouched.

    For tables that arrive by another route (files, a catalog) so typed
    reads behave the same. Unknown names are ignored.
    """
    overrides = {f.name.lower(): f.dataType for f in parse_type_overrides(custom_schema).fields}
    cols = []
    for name in df.columns:
        target = overrides.get(name.lower())
        cols.append(F.col(name).cast(target).alias(name) if target is not None else F.col(name))
    return df.select(*cols)


def jdbc_scan_sliced(
    spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, n: int, **options: str
) -> DataFrame:
    """Read a table as ``n`` parallel slices given by explicit WHERE clauses.

    Uses :func:`slice_predicates`, so NULLs and values outside the bounds
    are read too, each row exactly once.
    """
    props = {"fetchsize": str(DEFAULT_FETCH_SIZE), **{k: str(v) for k, v in options.items()}}
    return spark.read.jdbc(url, table, predicates=slice_predicates(column, lower, upper, n), properties=props)
