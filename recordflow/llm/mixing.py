"""Mixing of sources to target weights, with a limit on repetition.

The mix is as large as the corpus. Each source gets a share of it by weight,
but at most ``max_epochs`` times its own size; what is cut off is shared out
among the others by weight until no source is above its limit. The result is
one water level: a source gets its weight times the level, or its limit.

A source's documents are then taken as often as they fit into its target as a
whole, and the rest is filled up with documents in a seeded random order, the
last of which is taken in part. So the words taken equal the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.rules import words_of
from recordflow.llm.text import saved, updated
from recordflow.operators.ordering import prefix_before
from recordflow.workspace import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 42
#: A source's documents are put in order in so many parts.
PARTS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from the ``source`` and ``size`` of each document.

    Sources get the weights in turn, in code point order with null last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = prefix_before(totals.withColumns({"unnamed": F.col("source").isNull(), "one": F.lit(1)}), ["unnamed", "source"], "one", "place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    shares = cut_lineage(ordered.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_epochs).alias("most")))
    level, capped = 0.0, None
    while True:
        over = F.col("weight") * level >= F.col("most")
        row = shares.agg(
            F.sum("source_size").alias("total"), F.count_if(over).alias("capped"),
            F.sum(F.when(over, F.col("most")).otherwise(0)).alias("full"), F.sum(F.when(~over, F.col("weight"))).alias("open"),
        ).first()
        if row["capped"] == capped or not row["open"]:
            break
        level, capped = (row["total"] - row["full"]) / row["open"], row["capped"]
    return shares.select("source", "source_size", F.least(F.col("weight") * level, F.col("most").cast("double")).alias("target"))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``documents``.

    Sizes are words. ``taken`` is how many words the mix takes from the
    document, repeats counted: at most ``max_epochs`` times its size. A null or
    empty text has size 0 and gives nothing; null sources are one source; rows
    that repeat a ``doc_id`` each count. An empty table gives no rows. The same
    input and seed give the same mix. Other columns are ignored.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sizes = documents.select("doc_id", "source", F.size(words_of("text")).cast("long").alias("size"), order.alias("order"))
    sizes = saved(sizes, "mix-sizes")
    targets = cut_lineage(source_targets(sizes, weights, max_epochs))
    part = F.shiftrightunsigned("order", 54)  # the upper ten bits: parts follow the order
    parted = sizes.withColumn("part", part)
    earlier_parts = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = before.select("source", "part", F.coalesce(F.sum("words").over(earlier_parts), F.lit(0)).alias("before"))
    plan = before.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select("b.*", "source_size", "target")
    earlier = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = parted.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    joined = placed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.part = p.part"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size"))
    fraction = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before") - F.col("earlier")))
    return joined.select("doc_id", "size", "source_size", "target", (whole * F.col("size") + fraction).cast("long").alias("taken"))


def repeated(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as rows of ``documents``: each as often as taken, the last time perhaps in part.

    A partial repetition has the first words of the text, joined by one space.
    Rows that repeat a ``doc_id`` are taken as the first of them is; rows without
    one are left out. Other columns stay as they are.
    """
    taken = mixed.where("taken > 0").groupBy("doc_id").agg(F.first("taken").alias("taken"), F.first("size").alias("size"))
    copies = taken.withColumn("copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
    left = F.col("f.taken") - F.col("f.copy") * F.col("f.size")
    part = F.array_join(F.slice(words_of("d.text"), F.lit(1), left.cast("int")), " ")
    return updated(documents, copies, text=F.when(left < F.col("f.size"), part).otherwise(F.col("d.text")))
