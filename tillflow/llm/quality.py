"""Text quality learned from trusted good texts and unlabelled ones.

No bad example is needed: the risk of a scorer over bad texts is that over all unlabelled texts less
the share, the class prior, that good ones have in it. That difference can't be negative, so
training holds it at zero or above (non-negative unbiased risk), which keeps a flexible scorer from
explaining away the unlabelled texts. The scorer is linear in the square roots of hashed character
n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.char_grams import code_points, gram_buckets
from tillflow.llm.common import slices

GRAMS = (1, 2, 3)
BITS = 10
TRUSTED_TEXTS = 3000
UNLABELLED_TEXTS = 6000


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        return sigmoid(profiles @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def profile(text: str) -> np.ndarray:
    """Square roots of the shares of a text's n-grams by bucket; all zero for an empty text."""
    codes, counts = code_points(text), np.zeros(1 << BITS)
    for n in GRAMS:
        counts += np.bincount(gram_buckets(codes, n, BITS), minlength=1 << BITS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype("f4")


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.1,
        decay: float = 1e-5) -> QualityModel:
    """Minimise prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted)) by gradient steps.

    R+ and R- are the mean sigmoid losses of scoring rows good and bad. Where the part that must
    not be negative is, the step climbs back out of it instead.
    """
    weights, bias = np.zeros(trusted.shape[1], "f4"), 0.0
    mean, spread = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        good, other = sigmoid(trusted @ weights + bias), sigmoid(unlabelled @ weights + bias)
        slope_good, slope_other = (good * (1 - good) / len(good)).astype("f4"), (other * (1 - other) / len(other)).astype("f4")
        if other.mean() - prior * good.mean() >= 0:
            on_good, on_other = np.float32(-2 * prior) * slope_good, slope_other
        else:
            on_good, on_other = np.float32(prior) * slope_good, -slope_other
        gradient = np.append(on_good @ trusted + on_other @ unlabelled + decay * weights, on_good.sum() + on_other.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1].astype("f4"), bias - move[-1]
    return QualityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "quality",
          trusted: int = TRUSTED_TEXTS, unlabelled: int = UNLABELLED_TEXTS) -> QualityModel:
    """Fit on at most `trusted` texts labelled 1 and `unlabelled` others, from keys where `usable` holds.

    `usable` is a condition on the column `key`, which both tables have. Rows are taken in the order
    of their keys' hashes; their labels play no part among the unlabelled. The class prior is the
    share of 1 among the usable labels. Without any text labelled 1, all texts score 0.5.
    """
    first = lambda rows, n: rows.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(n)
    known = labels.where(usable & F.col(label).isNotNull())
    prior = known.agg(F.avg((F.col(label) == 1).cast("int"))).first()[0]
    good = first(known.where(F.col(label) == 1), trusted).withColumn("good", F.lit(True))
    chosen = good.unionByName(first(docs.where(usable), unlabelled).withColumn("good", F.lit(False)))
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), key)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [profile(t).astype("f2").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("good"), pa.array(found, pa.binary())], ["order", "good", "profile"])

    rows = sorted(texts.select(F.xxhash64(key).alias("order"), "good", "text").mapInArrow(profiles, "order long, good boolean, profile binary").collect())
    table = np.frombuffer(b"".join(r.profile for r in rows), "f2").reshape(-1, 1 << BITS).astype("f4")
    is_good = np.array([r.good for r in rows], bool)
    if not is_good.any() or is_good.all():
        return QualityModel(np.zeros(1 << BITS, "f4"), 0.0)
    return fit(table[is_good], table[~is_good], prior)


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): 0 to 1 for every row's whole text, higher where it is likelier good.

    Null and empty texts get the score of a text without n-grams. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            profiles = np.array([profile(t) for t in batch.column("text").to_pylist()], "f4").reshape(-1, 1 << BITS)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(shared.value.scores(profiles).astype("f8"))], ["key", "score"])

    return rows.mapInArrow(scored, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
