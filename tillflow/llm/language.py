"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams, one to three long, that both contain: a
blended-spectrum kernel of presence bits. A few labelled texts serve as Nyström landmarks; kernel
ridge regression on them, one language against the rest, is a small linear system. A batch of
texts is scored by two matrix products. Long texts hold most n-grams of any language, so they are
scored in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.char_grams import code_points, gram_buckets
from tillflow.llm.common import slices

GRAMS = (1, 2, 3)
BITS = 14
LANDMARKS_PER_LANGUAGE = 40
TEXTS_PER_LANGUAGE = 600
PART_CHARS = 16_384
RIDGE = 1e-3
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # one row of presence bits each
    weights: np.ndarray  # landmarks x languages

    def margins(self, present: np.ndarray) -> np.ndarray:
        """One row per text, one column per language: near 1 for its own, 0 for a text like none."""
        return kernel(present, self.landmarks.astype("f4")) @ self.weights

    def text_margins(self, texts: list[str]) -> np.ndarray:
        """The margins of whole texts, each the mean over all of its parts, whatever its length."""
        parts = [(row, part) for row, text in enumerate(texts) for part in equal_parts(text)]
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        for some in batched(parts, 64):
            rows = [row for row, _ in some]
            np.add.at(sums, rows, self.margins(presence([part for _, part in some])))
            np.add.at(counts, rows, 1)
        return sums / counts


def equal_parts(text: str, most: int = PART_CHARS) -> list[str]:
    """The text in as few parts of equal length as keep each within `most` characters."""
    count = max(1, -(-len(text) // most))
    return [text[len(text) * i // count : len(text) * (i + 1) // count] for i in range(count)]


def presence(texts: list[str]) -> np.ndarray:
    """A row per text with 1 in the bucket of every lower-cased n-gram that it contains."""
    rows = np.zeros((len(texts), 1 << BITS), "f4")
    for row, text in zip(rows, texts, strict=True):
        codes = code_points(text.lower())
        for n in GRAMS:
            row[gram_buckets(codes, n, BITS)] = 1
    return rows


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common n-grams of each pair of rows over the geometric mean of their own numbers."""
    own_a, own_b = np.maximum(a.sum(1), 1), np.maximum(b.sum(1), 1)
    return a @ b.T / np.sqrt(own_a[:, None] * own_b)


def fit(present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE) -> LanguageModel:
    """Learn from rows of presence bits; the first `landmarks` rows of each language are landmarks."""
    names, labels = sorted(set(languages)), np.array(languages)
    if not names:
        return LanguageModel([], present[:0], np.zeros((0, 0), "f4"))
    marks = present[[i for name in names for i in np.flatnonzero(labels == name)[:landmarks]]].astype("f4")
    across = np.vstack([kernel(present[i : i + 256].astype("f4"), marks) for i in range(0, len(present), 256)]).astype("f8")
    wanted = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    system = across.T @ across + ridge * len(present) * kernel(marks, marks)
    weights = np.linalg.lstsq(system, across.T @ wanted, rcond=1e-10)[0]
    return LanguageModel(names, marks.astype("u1"), weights.astype("f4"))


def train(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most `per_language` texts of each language, from rows where `usable` holds.

    The texts are those whose keys have the smallest hashes, so the same table gives the same
    model. Rows without a key, a language or a text are not learned from. Only the texts' presence
    bits, two KB each, come to the driver.
    """
    known = docs.where(usable & F.col(label).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    labelled = known.select(F.col(key).alias("key"), F.col(label).alias("label")).distinct()
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    texts = known.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text"))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            packed = [np.packbits(x.astype(bool)).tobytes() for x in presence(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), pa.array(packed, pa.binary())], ["order", "label", "bits"])

    picked = texts.join(F.broadcast(chosen), ["key", "label"]).select(F.xxhash64("key").alias("order"), "label", "text")
    rows = sorted(picked.mapInArrow(bits, "order long, label string, bits binary").collect())
    present = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), "u1").reshape(-1, (1 << BITS) // 8), axis=1)
    return fit(present, [r.label for r in rows])


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without its text column, and with `lang_pred` and `score`, from 0 to 1.

    Texts that are null or have no letter are `und` with score 0, as is every text when nothing
    was learned. Columns already named `lang_pred` or `score` are replaced; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("lang_pred", "score")
    kept = [c for c in rows.columns if c != text]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch.column(text).to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if shared.value.languages:
                margins = shared.value.text_margins(texts)
                best = margins.argmax(1)
                for i, t in enumerate(texts):
                    if t:
                        names[i] = shared.value.languages[best[i]]
                        scores[i] = float(np.clip(margins[i, best[i]], 0, 1))
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = rows.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(scored, schema)
