"""Text quality scores learned from preferences between documents.

In the Bradley-Terry model, document ``a`` is preferred to ``b`` with
probability ``sigmoid(s(a) - s(b))``. Here ``s`` is linear in measurements of
the text, so the weights follow from a logistic regression on differences of
measurements. The preferences are pairs of a good and a bad labelled document;
every labelled document is in several.

A quantile of the labelled documents' scores, at the share of bad ones,
separates good from bad.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text import per_batch, with_text_bytes
from recordflow.workspace import cut_lineage

#: Texts of the rarer label that each text of the other is compared with, more if that gives too few pairs.
PARTNERS = 16
PAIRS = 50_000
#: Error of the first guess at a place in the order of all scores, as a share of them.
RANK_ERROR = 1e-4
#: Weight of the squared weights in the loss.
PENALTY = 1e-3
#: The score of a text at the quantile.
THRESHOLD = 0.3

_SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]=_~^\\", np.uint8)


def measure(text: bytes | None) -> list[float]:
    """Measurements of a whole text; all but the length are shares or means."""
    text = text or b""
    words = text.split()
    octets = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    follow = len(set(zip(words, words[1:])))
    upper, lower, digits = octets[65:91].sum(), octets[97:123].sum() + octets[128:].sum(), octets[48:58].sum()
    return [
        math.log1p(len(words)),
        len(text) / n / 10,
        len(counts) / n,
        follow / n,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        octets[_SYMBOLS].sum() / n,
        min(1.0, 4 * octets[_SYMBOLS].sum() / n),
        octets[ord("!")] / n,
        upper / max(1, upper + lower),
        digits / size,
        (octets[ord(".")] + octets[ord(",")]) / n,
        octets[ord("\n")] / n,
    ]


@dataclass(frozen=True)
class Model:
    """Weights of the scaled measurements, and the score at the quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    quantile: float

    def preference(self, measured: np.ndarray) -> np.ndarray:
        return np.clip((measured - self.mean) / self.scale, -8, 8) @ self.weights

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and ``THRESHOLD`` at the quantile."""
        above = self.preference(measured) - self.quantile + math.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _rank(rows: DataFrame, totals: dict[int, int]) -> np.ndarray:
    """Bradley-Terry weights from pairs of a good and a bad text.

    The texts are dealt into blocks, in which all good ones meet all bad ones.
    """
    partners = max(PARTNERS, math.ceil(PAIRS / max(totals.values())))
    dealt = rows.withColumn("block", F.pmod("deal", F.lit(max(1, min(totals.values()) // partners))))
    good, bad = (dealt.where(F.col("quality") == label).select("block", "deal", "scaled") for label in (1, 0))
    pairs = good.alias("g").join(bad.alias("b"), "block")
    # Half of the pairs are told the other way round.
    label = F.pmod(F.xxhash64("g.deal", "b.deal"), F.lit(2)).cast("double")
    difference = F.zip_with("g.scaled", "b.scaled", lambda x, y: (x - y) * (2 * label - 1))
    learner = LogisticRegression(fitIntercept=False, standardization=False, regParam=PENALTY, maxIter=50)
    return learner.fit(pairs.select(label.alias("label"), array_to_vector(difference).alias("features"))).coefficients.toArray()


def _value_at(values: DataFrame, name: str, rank: int, rows: int) -> float:
    """Halfway between the values at ``rank``, from 1, and after it, in rising order."""
    near = [max(0.0, rank / rows - 3 * RANK_ERROR), min(1.0, (rank + 1) / rows + 3 * RANK_ERROR)]
    low, high = values.approxQuantile(name, near, RANK_ERROR)
    place = values.where(F.col(name) < low).count()
    found = []
    for value, count in values.where(F.col(name).between(low, high)).groupBy(name).count().sort(name).toLocalIterator():
        found += [value for wanted in (rank, rank + 1) if place < wanted <= place + count]
        place += count
    return sum(found) / 2


def _measured(texts: DataFrame, *keep: str) -> DataFrame:
    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [measure(text) for text in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(found, pa.list_(pa.float64()))], [*keep, "measured"])

    kinds = dict(texts.dtypes)
    return per_batch(texts.select(*keep, "text"), of, ", ".join([*(f"{c} {kinds[c]}" for c in keep), "measured array<double>"]))


def _constants(values: np.ndarray) -> Column:
    return F.array(*(F.lit(float(value)) for value in values))


def train(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from all texts whose ``quality`` in ``labels`` is 0 or 1.

    None if either label has no text.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    # Measured first, so that no texts are shuffled.
    measured = _measured(with_text_bytes(documents, "doc_id"), "doc_id").join(known, "doc_id")
    rows = cut_lineage(measured.select("quality", F.xxhash64("doc_id").alias("deal"), "measured"))
    totals = dict(rows.groupBy("quality").count().collect())
    if len(totals) < 2:
        return None
    each = [F.get("measured", F.lit(i)) for i in range(len(measure(None)))]
    mean, scale = (np.array(rows.select(*map(of, each)).first(), float) for of in (F.avg, F.stddev_pop))
    scale += 1e-6
    scaled = F.zip_with(F.zip_with("measured", _constants(mean), lambda x, m: x - m), _constants(scale), lambda x, s: x / s)
    rows = rows.withColumn("scaled", F.transform(scaled, lambda x: F.greatest(F.lit(-8.0), F.least(F.lit(8.0), x))))
    weights = _rank(rows, totals)
    weighted = F.zip_with("scaled", _constants(weights), lambda x, w: x * w)
    preferences = rows.select(F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x).alias("preference"))
    return Model(mean, scale, weights, _value_at(preferences, "preference", totals[0], sum(totals.values())))


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row, from the whole text alone.

    ``predicted`` is 1 from a score of ``THRESHOLD`` on. Null texts count as
    empty ones and are scored like any other. Without a model every score is
    0.5. Other columns are ignored; an empty table gives no rows.
    """

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        measured = np.array([measure(text) for text in batch["text"].to_pylist()]).reshape(batch.num_rows, -1)
        found = model.scores(measured) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return per_batch(with_text_bytes(documents, "doc_id"), of, "doc_id long, score double, predicted int")
