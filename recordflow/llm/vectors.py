"""Near-duplicate embeddings by cosine, compared in tiles of PCA-ordered vectors.

Vectors are scaled to length one and turned to their principal axes, so the
first coordinates carry most of a product. For a block of pairs, the product
over the leading axes plus the product of the remaining lengths bounds the
cosine from above; only pairs whose bound reaches the threshold are computed
in full.

Vectors are dealt into tiles by their first coordinate, and tiles that lie too
far apart on it for any pair to reach the threshold are never brought
together. Equal vectors are compared once. A pair of tiles returns each
vector's number of links and one link towards its group, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.text import per_batch, saved

#: Vectors whose principal axes are used. The axes affect speed, never results.
SAMPLE_ROWS = 4096
#: Vectors in a tile.
TILE_ROWS = 8192
#: Rows of a tile compared at once with another tile.
BLOCK_ROWS = 512
#: Share of the axes that bound a product.
LEADING_SHARE = 0.4
#: Vectors that agree in the first coordinate are spread over this width.
SPREAD = 1e-7

COMPARABLE = """embedding is not null and exists(embedding, x -> x <> 0)
    and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"""


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one as rows; shorter ones are filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest place reachable from each place by links ``left``-``right``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(one: np.ndarray, two: np.ndarray, threshold: float, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of rows whose product reaches ``threshold``."""
    bounded = [np.column_stack([x[:, :lead], np.linalg.norm(x[:, lead:], axis=1)]) for x in (one, two)]
    i, j = np.nonzero(bounded[0] @ bounded[1].T >= threshold - 1e-9)
    if len(i) > one.shape[0] * two.shape[0] // 20:  # so many that the whole product is cheaper
        return np.nonzero(one @ two.T >= threshold)
    reached = np.concatenate([np.einsum("ij,ij->i", one[i[k : k + 65536]], two[j[k : k + 65536]]) >= threshold for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[reached], j[reached]


def _link_tiles(threshold: float, axes: np.ndarray):
    """A function that links the vectors of one pair of tiles."""
    width = len(axes)
    lead = max(1, int(width * LEADING_SHARE))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        turned = _units(table["embedding"].combine_chunks(), width) @ axes
        second = table["second"].to_numpy(zero_copy_only=False).astype(bool)
        alone = table["tile"][0] == table["with"][0]
        left = np.arange(len(ids)) if alone else np.flatnonzero(~second)
        right = left if alone else np.flatnonzero(second)
        links = np.zeros(len(ids), np.int64)
        froms, tos = [], []
        for start in range(0, len(left) if len(right) else 0, BLOCK_ROWS):
            rows = left[start : start + BLOCK_ROWS]
            others = right[start:] if alone else right
            i, j = _compare(turned[rows], turned[others], threshold, lead)
            i, j = rows[i], others[j]
            if alone:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            root = _roots(i, j, len(ids))
            moved = np.flatnonzero(root != np.arange(len(ids)))
            froms.append(moved)
            tos.append(root[moved])
        root = _roots(np.concatenate([[], *froms]).astype(int), np.concatenate([[], *tos]).astype(int), len(ids))
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})

    return link


def near_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``, ``component_id`` is the smallest ``vec_id`` reached through
    such links, and ``kept`` marks the vector that has that id. Vectors that
    are null, empty or zero, or have a null or non-finite component, link with
    nothing. Vectors of different length are compared as if the shorter one
    ended in zeros. An empty table gives no rows; other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vectors = embeddings.select("vec_id", "embedding", F.expr(COMPARABLE).alias("comparable"))
    usable = vectors.where("comparable")
    classes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    found = _tile_links(classes, threshold)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "first_id")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    of_class = classes.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    linked = usable.join(of_class, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where("comparable is not true").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _tile_links(classes: DataFrame, threshold: float) -> DataFrame | None:
    """``(a, b, links)``: per vector and pair of tiles, its group's smallest place and links."""
    sizes = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not sizes[0]:
        return None
    count, width = sizes
    sample = classes.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    units = _units(sample["embedding"].combine_chunks(), width)
    axes = np.linalg.eigh(units.T @ units)[1][:, ::-1]
    # The mean direction comes first and varies least; tiles follow the axis that varies most.
    turned = units @ axes
    along = axes[:, int(turned.var(axis=0).argmax())]

    def place(batch: pa.RecordBatch) -> np.ndarray:
        spread = batch["first_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return _units(batch["embedding"], width) @ along + spread / 2**64 * SPREAD

    places = per_batch(classes, lambda batch: pa.RecordBatch.from_arrays([pa.array(place(batch))], ["place"]), "place double")
    tiles = math.ceil(count / TILE_ROWS)
    edges = np.unique(places.approxQuantile("place", [k / tiles for k in range(1, tiles)], 0.1 / tiles)) if tiles > 1 else np.zeros(0)
    reach = math.sqrt(2 - 2 * threshold) + 2 * SPREAD  # distance of unit vectors at the threshold

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each vector once for every tile that it is compared with."""
        at = place(batch)
        own, first, last = (np.searchsorted(edges, at + x) for x in (0, -reach, reach))
        row = np.repeat(np.arange(len(at)), last - first + 1)
        other = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[row]
        mine = own[row]
        columns = [np.minimum(mine, other), np.maximum(mine, other), mine > other]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *(batch[c].take(pa.array(row)) for c in ("first_id", "copies", "embedding"))], ["tile", "with", "second", "first_id", "copies", "embedding"])

    kind = classes.schema["embedding"].dataType.simpleString()
    dealt = per_batch(classes, deal, f"tile long, with long, second boolean, first_id long, copies long, embedding {kind}")
    return saved(dealt.groupBy("tile", "with").applyInArrow(_link_tiles(threshold, axes), "a long, b long, links long"), "vector-links")
