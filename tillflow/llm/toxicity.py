"""Toxicity of texts, learned from labelled ones, that sees through insults spelled with gaps.

Two words are alike by the letter sequences they share, where letters may lie between those of a
sequence and each such gap lowers its weight: the subsequence string kernel. A support vector machine
learns on sentences. It judges a sentence by its worst word, described by the kernel values with some
words, the landmarks (Nyström's approximation). A label belongs to a whole text, so of a toxic text
the sentence that counts is the one that the machine itself finds worst, while no sentence of a clean
text is toxic.

The trained machine is linear in the sequences. It thus folds into one table of weights by sequence,
and a text costs some lookups per letter, however many landmarks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.char_grams import code_points
from tillflow.llm.common import slices

#: Letters of a sequence, the most letters it may span, and what a gap of one letter leaves of its weight.
LETTERS, SPAN, DECAY = 5, 7, 0.7
BITS = 18
#: The most telling words that training also sees spoilt by a gap or a letter too many.
SPOILT = 12
#: Landmarks that mark toxic texts, clean words most like those, and frequent words.
TELLING, CONFUSABLE, FREQUENT = 128, 96, 32
#: Labelled texts to learn from, and sentences of each.
TOXIC_TEXTS, CLEAN_TEXTS, SENTENCES = 1000, 2000, 4
#: Standard deviations by which a landmark is more frequent in toxic texts than chance allows.
LEAST_EXCESS = 5.0

_SPACE = 32
_PATHS = [(0, *rest) for rest in combinations(range(1, SPAN), LETTERS - 1)]
_FACTORS = np.random.default_rng(3).integers(1 << 31, 1 << 32, LETTERS, dtype="u4") | np.uint32(1)
_BLOCK = 1 << 15
#: Length in the kernel's space of a word by its letters and the space before it; broken words count as whole.
_SIZES = np.sqrt([sum(DECAY ** (2 * (path[-1] - LETTERS + 1)) * max(max(n, SPAN - 1) + 1 - path[-1], 0) for path in _PATHS) for n in range(64)]).astype("f4")


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # by sequence
    slope: float
    offset: float

    def score(self, text: str) -> float:
        worst = float(by_word(*words_of(text)[:2], self.weights).max())
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -60, 60))))


@cache
def letters() -> np.ndarray:
    """Whether each code point of the basic plane is a letter."""
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters with one space around each word, where words start, and their sentences.

    Letters that stand alone in a row, as in "b a d" or "b.a.d", make one word.
    """
    codes = code_points(" " + text.lower() + " ")
    letter = letters()[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    ends = np.cumsum(np.isin(codes, [ord(c) for c in ".!?\n"]))
    kept = np.flatnonzero(letter | np.append(True, letter[:-1]))
    codes, ends = np.where(letter, codes, _SPACE)[kept].astype("u4"), ends[kept]
    space = codes == _SPACE
    between = np.zeros(len(codes), bool)
    between[2:-2] = space[2:-2] & space[:-4] & space[4:]
    codes, ends, space = codes[~between], ends[~between], space[~between]
    starts = np.flatnonzero(space[:-1]) if len(codes) > 1 else np.zeros(1, int)
    return codes, starts, ends[np.minimum(starts + 1, len(codes) - 1)]


def spelled(codes: np.ndarray) -> list[str]:
    return codes.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "replace").decode("utf-8").split(" ")[1:-1]


def sequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to leave gaps, the bucket of the sequence from every place, and its weight."""
    padded = np.append(codes, np.full(SPAN, _SPACE, "u4"))
    parts = [padded * factor for factor in _FACTORS]
    for path in _PATHS:
        mixed = parts[0][: len(codes)].copy()
        for k in range(1, LETTERS):
            mixed += parts[k][path[k] : path[k] + len(codes)]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        yield mixed >> np.uint32(32 - BITS), DECAY ** (path[-1] - LETTERS + 1)


def by_word(codes: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per word the summed weights of the sequences that start in it, over its length in the kernel's space."""
    total = np.zeros(len(codes), "f4")
    for start in range(0, len(codes), _BLOCK):
        block, size = codes[start : start + _BLOCK + SPAN], min(_BLOCK, len(codes) - start)
        for buckets, weight in sequences(block):
            total[start : start + size] += np.float32(weight) * weights[buckets[:size]]
    return np.add.reduceat(total, starts) / _SIZES[np.minimum(np.diff(np.append(starts, len(codes))), len(_SIZES) - 1)]


class Landmarks:
    """Words as points of the kernel's space, each of length one."""

    def __init__(self, words: list[str]):
        columns = []
        for word in words:
            column, codes = np.zeros(1 << BITS, "f4"), code_points(f" {word} ").astype("u4")
            for path, (buckets, weight) in zip(_PATHS, sequences(codes)):
                np.add.at(column, buckets[: max(len(codes) - path[-1], 0)], weight)
            columns.append((np.flatnonzero(column), column[column != 0] / max(np.linalg.norm(column), 1e-9)))
        self.used = np.unique(np.concatenate([c[0] for c in columns]))
        self.table = np.zeros((len(self.used) + 1, len(words)), "f4")
        for j, (buckets, values) in enumerate(columns):
            self.table[np.searchsorted(self.used, buckets), j] = values

    def kernel(self, codes: np.ndarray, size: int) -> np.ndarray:
        """Kernel values with every landmark of the word in the first `size` codes; others follow it."""
        out = np.zeros(self.table.shape[1])
        for buckets, weight in sequences(codes):
            buckets = buckets[:size]
            place = np.minimum(np.searchsorted(self.used, buckets), len(self.used) - 1)
            out += weight * self.table[place[self.used[place] == buckets]].sum(0)
        return out / _SIZES[min(size, len(_SIZES) - 1)]

    def broken(self, words: list[str]) -> np.ndarray:
        """Kernel values of the words with a gap, or a letter too many, at each place within."""
        spoilt = [f" {word[:i]}{gap}{word[i:]} " for word in words for i in range(2, len(word) - 1) for gap in (" ", "x")]
        return np.array([self.kernel(code_points(text).astype("u4"), len(text) - 1) for text in spoilt]).reshape(-1, self.table.shape[1])

    def folded(self, factors: np.ndarray) -> np.ndarray:
        """The table of weights by sequence for a sum of kernel values times `factors`."""
        weights = np.zeros(1 << BITS, "f4")
        weights[self.used] = self.table[:-1] @ factors
        return weights


def separate(points: np.ndarray, sign: np.ndarray, strength: float, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton's steps.

    The last column of `points` is the constant one, whose weight is not held small.
    """
    weights, held = np.zeros(points.shape[1]), np.eye(points.shape[1])
    held[-1, -1] = 1e-6
    last = None
    for _ in range(rounds):
        inside = sign * (points @ weights) < 1
        if last is not None and (inside == last).all():
            break
        near, last = points[inside] * strength, inside
        weights = np.linalg.solve(near.T @ points[inside] + held, near.T @ sign[inside])
    return weights


def steepness(values: np.ndarray, toxic: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and offset that turn a text's worst sentence into a probability (Platt's method)."""
    bad, good = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (bad + 1) / (bad + 2), 1 / (good + 2))
    points, found = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(points @ found, -60, 60)))
        step = np.linalg.solve((points.T * (p * (1 - p) + 1e-9)) @ points + 1e-6 * np.eye(2), points.T @ (p - target))
        found = found - step * min(1, 4 / max(np.abs(step).max(), 1e-12))
    return float(found[0]), float(found[1])


def fit(landmarks: Landmarks, broken: np.ndarray, kernels: np.ndarray, text: np.ndarray, toxic: np.ndarray, strength: float = 10, rounds: int = 8) -> ToxicityModel:
    """Train on sentences given by their kernel values, sorted by `text`, worst first within each.

    `broken` holds the kernel values of telling words that were spoilt, which are toxic too.
    """
    values, turn = np.linalg.eigh((landmarks.table.T @ landmarks.table).astype("f8"))
    kept = values > 1e-4 * values.max()
    scale = turn[:, kept] / np.sqrt(values[kept])
    points = np.column_stack([kernels @ scale, np.ones(len(kernels))])
    spoilt = np.column_stack([broken @ scale, np.ones(len(broken))])
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    worst = starts
    for _ in range(rounds):
        used = ~toxic
        used[worst[toxic[worst]]] = True
        sign = np.append(np.where(toxic[used], 1.0, -1.0), np.ones(len(spoilt)))
        weights = separate(np.vstack([points[used], spoilt]), sign, strength)
        found = points @ weights
        order = np.lexsort((-found, text))
        if (order[starts] == worst).all():
            break
        worst = order[starts]
    slope, offset = steepness(np.append(found[worst], spoilt @ weights), np.append(toxic[worst], np.ones(len(spoilt), bool)))
    return ToxicityModel(landmarks.folded(scale @ weights[:-1]), slope, offset + slope * float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "toxic",
          toxic: int = TOXIC_TEXTS, clean: int = CLEAN_TEXTS) -> ToxicityModel:
    """Learn from at most `toxic` texts labelled 1 and `clean` ones labelled 0 whose key is `usable`.

    `usable` is a condition on the column `key`, which both tables have. Texts are taken in the order
    of their keys' hashes, each key once; one labelled both ways counts as toxic. Without texts of
    both kinds, or without words that mark the toxic ones, every text scores 0.
    """
    nothing = ToxicityModel(np.zeros(1 << BITS, "f4"), 0.0, -60.0)
    known = labels.where(usable & F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg((F.max(label) == 1).alias("toxic"))
    first = lambda rows, n: rows.orderBy(F.xxhash64(key), key).limit(n)
    chosen = first(known.where("toxic"), toxic).unionByName(first(known.where("not toxic"), clean))
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).groupBy(key, "toxic").agg(F.max("text").alias("text"))
    texts = texts.select(F.xxhash64(key).alias("text_id"), "toxic", F.coalesce("text", F.lit("")).alias("text")).persist()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for bad, whole in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found = sorted(set(spelled(words_of(whole)[0])))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([bad] * len(found), pa.bool_())], ["word", "toxic"])

    share = texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not share or share == 1:
        texts.unpersist()
        return nothing
    seen = texts.select("toxic", "text").mapInArrow(words, "word string, toxic boolean").groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if("toxic").alias("bad"))
    seen = seen.withColumn("excess", (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))).persist()
    chosen = lambda rows, n, *order: [r.word for r in rows.orderBy(*order, "word").limit(n).collect()]
    telling = chosen(seen.where(F.col("excess") >= LEAST_EXCESS), TELLING, F.desc("excess"))
    if not telling:
        seen.unpersist(), texts.unpersist()
        return nothing
    shared = texts.sparkSession.sparkContext.broadcast
    guess = shared(Landmarks(telling).folded(np.ones(len(telling))))

    def likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            codes = code_points(" ".join(["", *found, ""])).astype("u4")
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(by_word(codes, np.flatnonzero(codes[:-1] == _SPACE), guess.value))], ["word", "likeness"])

    plain = seen.where("excess < 1 and bad < n")
    frequent = chosen(plain, FREQUENT, F.desc("n"))
    confusable = chosen(plain.select("word").mapInArrow(likeness, "word string, likeness float"), CONFUSABLE, F.desc("likeness"))
    seen.unpersist()
    landmarks = shared(Landmarks(list(dict.fromkeys(telling + confusable + frequent))))

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for text_id, bad, whole in zip(*(batch.column(c).to_pylist() for c in ("text_id", "toxic", "text"))):
                codes, starts, sentence = words_of(whole)
                found, ends = by_word(codes, starts, guess.value), np.append(starts[1:], len(codes))
                order = np.lexsort((-found, sentence))
                each = order[np.append(True, np.diff(sentence[order]) != 0)]  # every sentence's worst word
                each = each[np.argsort(-found[each], kind="stable")[:SENTENCES]]
                rows = [landmarks.value.kernel(codes[starts[i] : ends[i] + SPAN], ends[i] - starts[i]).astype("f4").tobytes() for i in each]
                yield pa.RecordBatch.from_arrays([pa.array([text_id] * len(rows)), pa.array([bad] * len(rows)), pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["text_id", "toxic", "place", "kernel"])

    rows = sorted(texts.mapInArrow(worst, "text_id long, toxic boolean, place int, kernel binary").collect())
    texts.unpersist()
    kernels = np.frombuffer(b"".join(r.kernel for r in rows), "f4").reshape(len(rows), -1)
    return fit(landmarks.value, landmarks.value.broken(telling[:SPOILT]), kernels, np.array([r.text_id for r in rows]), np.array([r.toxic for r in rows]))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score): 0 to 1 for every row's whole text, higher where a sentence of it is likelier toxic.

    Null and empty texts get the score of a text without words. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([shared.value.score(t) for t in batch.column("text").to_pylist()], pa.float64())], ["key", "score"])

    return rows.mapInArrow(scored, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
