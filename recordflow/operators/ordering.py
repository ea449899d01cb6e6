"""Global numbering, running totals and running counts without one partition.

A window ordered over a whole table (``Window.orderBy`` with no partition)
runs in a single task, and so does a window over all rows of a frequent key.
These operators compute the same results in two steps:

1. Rows are range-partitioned by their complete order key. Spark samples the
   keys, so the ranges hold about equally many rows however the keys are
   spread. Each row keeps the number of its range.
2. Each range is totalled, and the totals of the ranges before it, of which
   there are only as many as partitions, offset a window within the range.

Duplicate-heavy inputs are first collapsed to ``(key, count)`` and expanded
again in bounded chunks, so a value holding a third of all rows is spread
over many tasks instead of being numbered by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.parsing import drop_empty_lines, parse_int_column
from recordflow.workspace import cut_lineage

# Rows produced per expansion chunk; chunks are spread across tasks.
EXPAND_CHUNK = 1 << 20
# Most partitions, and so files, of a numbered sort.
MAX_PARTITIONS = 50_000


def in_ranges(df: DataFrame, order_cols: Sequence[str], ranges: int | None = None, out: str = "_range") -> DataFrame:
    """Range-partition rows by ``order_cols`` and add the number of their range.

    The result is saved: computed again, sampling might draw other edges.
    ``ranges`` defaults to the session's shuffle partitions.
    """
    count = [] if ranges is None else [ranges]
    return cut_lineage(df.repartitionByRange(*count, *order_cols).withColumn(out, F.spark_partition_id()))


def _spread_parallelism(df: DataFrame) -> int:
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def prefix_before(
    df: DataFrame, order_cols: Sequence[str], weight: str, out: str = "before", ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows earlier in order.

    Rows are ordered by ``order_cols``, which should identify a row.
    """
    ranged = in_ranges(df, order_cols, ranges)
    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_total"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier_ranges), F.lit(0)).alias("_offset"))
    in_range = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum(weight).over(in_range), F.lit(0))
    # One row per range is broadcast.
    return ranged.join(F.broadcast(offsets), "_range").withColumn(out, before.cast("bigint")).drop("_range", "_offset")


def expand_counts(df: DataFrame, count: str, start: str, keep: Sequence[str], out: str = "k") -> DataFrame:
    """Turn each row with ``count = c`` into rows ``k = 1..c`` (plus ``start``).

    ``out`` gets ``start + k``. Rows with counts up to ``EXPAND_CHUNK``
    expand where they are. Larger counts are cut into chunks of
    ``EXPAND_CHUNK`` rows that are redistributed before expansion, so no
    task expands more than one chunk's rows from a single input row, and
    only those few rows are shuffled.
    """
    keep = list(keep)
    c, s = F.col(count), F.col(start)
    small = df.where(c <= EXPAND_CHUNK).select(
        *keep, F.explode(F.sequence(s + 1, s + c)).alias(out)
    )
    chunks = df.where(c > EXPAND_CHUNK).select(
        *keep,
        s.alias("_s"),
        c.alias("_c"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(`{count}` - 1) div {EXPAND_CHUNK}"))).alias("_k"),
    ).select(
        *keep,
        (F.col("_s") + F.col("_k") * EXPAND_CHUNK).alias("_from"),
        F.least(F.lit(EXPAND_CHUNK).cast("bigint"), F.col("_c") - F.col("_k") * EXPAND_CHUNK).alias("_len"),
    )
    spread = chunks.repartition(_spread_parallelism(df), *keep, "_from")
    large = spread.select(
        *keep,
        F.explode(F.sequence(F.col("_from") + 1, F.col("_from") + F.col("_len"))).alias(out),
    )
    return small.unionByName(large)


def value_starts(df: DataFrame, col: str) -> DataFrame:
    """``(col, _n, _start)``: each distinct non-null value, its count, and the
    number of rows with smaller values (so its positions are
    ``_start + 1 .. _start + _n``)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return prefix_before(counts, [col], "_n", "_start")


def global_row_number(df: DataFrame, col: str, out: str = "position") -> DataFrame:
    """``(out, col)`` with positions 1..N in ascending ``col`` order.

    Equal values take consecutive positions (a row number, not a rank).
    Nulls are left out.
    """
    numbered = expand_counts(value_starts(df, col), "_n", "_start", [col], out)
    return numbered.select(F.col(out).cast("bigint").alias(out), col)


def numbered_in_order(df: DataFrame, col: str, out: str = "position", block_rows: int = EXPAND_CHUNK) -> DataFrame:
    """Like :func:`global_row_number`, but partitioned and sorted by position.

    Positions are cut into fixed blocks of ``block_rows``. Each value's run
    of positions is split at block edges into pieces; only this small piece
    table is shuffled, to the partition of its block, and every task then
    generates its blocks' rows in order. So partitions are equally large
    however often a value occurs, and writing the result gives files in
    position order without shuffling or sorting the N numbered rows.
    """
    # One row per distinct value, used twice below: saved once, read twice.
    starts = cut_lineage(value_starts(df, col))
    total = starts.agg(F.coalesce(F.max(F.col("_start") + F.col("_n")), F.lit(0))).first()[0]
    blocks = max(1, -(-int(total) // block_rows))
    first = F.expr(f"_start div {block_rows}")
    last = F.expr(f"(_start + _n - 1) div {block_rows}")
    pieces = starts.select(col, "_start", "_n", F.explode(F.sequence(first, last)).alias("_block"))
    lo = F.greatest(F.col("_start"), F.col("_block") * block_rows)
    hi = F.least(F.col("_start") + F.col("_n"), (F.col("_block") + 1) * block_rows)
    pieces = pieces.select(col, "_block", lo.alias("_from"), (hi - lo).alias("_len"))
    each = -(-blocks // MAX_PARTITIONS)
    ordered = pieces.repartitionById(-(-blocks // each), F.expr(f"cast(_block div {each} as int)")).sortWithinPartitions("_from")
    rows = ordered.select(
        F.explode(F.sequence(F.col("_from") + 1, F.col("_from") + F.col("_len"))).alias(out), col
    )
    return rows.select(F.col(out).cast("bigint").alias(out), col)


def dense_positions(df: DataFrame, col: str, out: str = "position") -> DataFrame:
    """``(out, col)`` numbering each distinct non-null value 1, 2, 3, ..."""
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct().withColumn("_one", F.lit(1))
    ranked = prefix_before(distinct, [col], "_one", "_before")
    return ranked.select((F.col("_before") + 1).cast("bigint").alias(out), col)


def running_sum(df: DataFrame, value: str, order_by: str, out: str = "total", ranges: int | None = None) -> DataFrame:
    """Add the running total of ``value`` in ``order_by`` order.

    Rows with equal ``order_by`` and ``value`` are interchangeable copies;
    they are collapsed, numbered, and expanded again, so each copy adds its
    value once. Null values add nothing. Output: ``order_by, value, out``.
    """
    per = df.groupBy(order_by, value).agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("_w", F.coalesce(F.col(value), F.lit(0)).cast("bigint") * F.col("_n"))
    starts = prefix_before(per, [order_by, value], "_w", "_before", ranges)
    copies = expand_counts(
        starts.withColumn("_zero", F.lit(0).cast("bigint")), "_n", "_zero", [order_by, value, "_before"], "_copy"
    )
    total = F.col("_before") + F.col("_copy") * F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    return copies.select(order_by, value, total.cast("bigint").alias(out))


def split_frequent(df: DataFrame, key: str, parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of frequent keys, and all others.

    A key is frequent if it has more than one of ``parts`` equal shares of the
    rows. ``parts`` defaults to the session's shuffle partitions.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = cut_lineage(df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    # Fewer keys than parts are broadcast.
    frequent = F.broadcast(counts.where(F.col("_n") * parts > total).select("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    return df.join(frequent, same, "left_semi"), df.join(frequent, same, "left_anti")


def running_count(
    df: DataFrame, key: str, order_cols: Sequence[str], out: str = "count", ranges: int | None = None
) -> DataFrame:
    """Add ``out``: occurrences of the row's ``key`` at or before it in order.

    Rows are numbered within their key. Only frequent keys are cut into ranges
    by order first; their rows are numbered within each (key, range), and the
    counts of the key's earlier ranges offset the numbers.
    """
    frequent, others = split_frequent(cut_lineage(df), key, ranges)
    ranged = in_ranges(frequent, [key, *order_cols], ranges)
    per = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(F.col(key).alias("_key"), F.col("_range").alias("_at"), F.sum("_n").over(earlier).alias("_offset"))
    spec = Window.partitionBy(key, "_range").orderBy(*order_cols)
    numbered = ranged.unionByName(others.withColumn("_range", F.lit(-1))).withColumn("_number", F.row_number().over(spec))
    # Only a key's later ranges have an offset: at most one row per range is broadcast.
    later = F.broadcast(offsets.where("_offset is not null"))
    joined = numbered.join(later, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")), "left")
    return joined.withColumn(out, (F.coalesce("_offset", F.lit(0)) + F.col("_number")).cast("bigint")).select(*df.columns, out)


def range_bucket(df: DataFrame, col: str, max_value: int, n: int, out: str = "bucket") -> DataFrame:
    """Equal-width ordered buckets ``0..n-1`` of width ``max_value // n + 1``.

    Values below zero go to bucket 0 and values above ``max_value`` to the
    last bucket, so the bucket never decreases as the value grows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    width = max_value // n + 1
    raw = F.floor(F.col(col).cast("double") / F.lit(width))
    return df.withColumn(out, F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("int"))


def numeric_sort(df: DataFrame, col: str = "value", on_error: str = "fail") -> DataFrame:
    """Integer lines in ascending numeric order, duplicates kept.

    Empty lines are dropped and the rest parsed strictly; the result is a
    distributed range sort (part files in order, each sorted).
    """
    parsed = parse_int_column(drop_empty_lines(df, col), col, on_error)
    return parsed.where(F.col(col).isNotNull()).orderBy(F.col(col).asc())


def running_max_before(
    df: DataFrame, key: str, order_cols: Sequence[str], value: str, out: str = "max_before", ranges: int | None = None
) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same ``key``.

    Earlier means before in ``order_cols`` order (null when there is none).
    As in :func:`running_count`, a key holding many rows spans several ranges:
    a window per (key, range) gives the running maximum inside the range, and
    a per-key prefix over the ranges' maxima that of the ranges before.
    """
    ranged = in_ranges(df, [key, *order_cols], ranges)
    per = ranged.groupBy(key, "_range").agg(F.max(value).alias("_highest"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per.select(F.col(key).alias("_key"), F.col("_range").alias("_at"), F.max("_highest").over(earlier).alias("_previous"))
    rows_before = Window.partitionBy(key, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within", F.max(value).over(rows_before))
    joined = scanned.join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
    # greatest() skips nulls: no earlier range, or first row of its range.
    return joined.withColumn(out, F.greatest(F.col("_previous"), F.col("_within"))).select(*df.columns, out)


def latest_before(
    rows: DataFrame, key: str, at: str, changes: DataFrame, changed_at: str, tie: str, ranges: int | None = None
) -> DataFrame:
    """Each of ``rows`` with ``latest``: the last of ``changes`` of its ``key`` before its time.

    ``changes`` has the column ``key`` too; the last change has the greatest
    ``changed_at``, then ``tie``, and comes before ``at``, not at the same
    instant. ``latest`` is a struct of the change's columns, null if there is
    none. Both tables are put in one order and each change is carried forward
    to the rows after it, so rows and changes are never joined in pairs.
    """
    change = F.struct(changed_at, tie, *[c for c in changes.columns if c not in (key, changed_at, tie)])
    moves = changes.select(F.col(key).alias("_moves_key"), F.col(changed_at).alias("_moved_at"), F.col(tie).alias("_tie"), change.alias("_change"), F.lit(1).alias("_order"))
    # At one instant, rows come before changes.
    waiting = rows.select(F.col(key).alias("_moves_key"), F.col(at).alias("_moved_at"), F.struct(*rows.columns).alias("_row"), F.lit(0).alias("_order"))
    ordered = moves.unionByName(waiting, allowMissingColumns=True)
    carried = running_max_before(ordered, "_moves_key", ["_moved_at", "_order", "_tie"], "_change", "latest", ranges)
    return carried.where("_order = 0").select("_row.*", "latest")
