"""Spelling variants: rare words one edit away from a much more frequent one.

Every edit of every word is first looked up in Bloom filters of the vocabulary, one per word length,
which all executors hold. Only edits that seem to be words leave their task; a join with the
vocabulary then removes the filters' false alarms. An edit's hash follows from its word's hash, so
no edited word is spelled out before it is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import stored

#: Runs of ASCII letters and of Latin-1's upper part.
WORD = "[A-Za-zÀ-ÿ]"
#: Filter bits per word, and the most filter bytes that executors hold at once.
BITS_PER_WORD, FILTER_BYTES = 24, 64 << 20
#: Blocks of 64 bits that one task fills.
SLICE = 1 << 13
#: Words whose edits one task looks up.
WORDS_PER_TASK = 20_000
_STEP, _MIX, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)
#: Five of a block's 64 bits for each pattern number.
_PATTERNS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(7).integers(0, 64, (1 << 16, 5), dtype="u8"), axis=1)


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 7) -> DataFrame:
    """(key, word) per run of at least `least` letters in whole texts; only A-Z are lower-cased.

    Null and empty texts have none. Repeated rows count again.
    """
    runs = F.regexp_extract_all(text, F.lit(f"{WORD}{{{least},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(key), F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def codes_of(words: list[str]) -> np.ndarray:
    """Equally long words as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype("u8")


def hashes(codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes), "u8")
    for i in range(codes.shape[1]):
        total = total * _STEP + codes[:, i]
    return total


class Filters:
    """Where a word's bits lie: each length has its own blocks, each word five bits in one of them.

    If all blocks together would exceed `FILTER_BYTES`, words are dealt by hash into `parts`, each
    with filters of its own that stay below it.
    """

    def __init__(self, words_by_length: dict[int, int]):
        words = sum(words_by_length.values())
        self.parts = max(1, math.ceil(words * BITS_PER_WORD / 8 / FILTER_BYTES))
        self.first, self.size, self.blocks = {}, {}, 0
        for length, count in sorted(words_by_length.items()):
            self.first[length], self.size[length] = self.blocks, math.ceil(count * BITS_PER_WORD / 64 / self.parts)
            self.blocks += self.size[length]

    def places(self, found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(part, block, bits) of hashes of words of one length."""
        mixed = (found ^ (found >> _LOW)) * _MIX
        block = ((mixed >> _LOW) * np.uint64(self.size[length]) >> _LOW).astype("i8") + self.first[length]
        part = (mixed >> np.uint64(16)) % np.uint64(self.parts) if self.parts > 1 else np.uint64(0)
        return part, block, _PATTERNS[(mixed & np.uint64(0xFFFF)).astype("i8")]

    def fill(self, words: DataFrame, part: int) -> np.ndarray:
        """One part's blocks. Each task returns a slice of them, so the driver only joins slices."""
        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, same in by_length(batch.column("word").to_pylist()):
                    parts, blocks, bits = self.places(hashes(codes_of(same)), len(same[0]))
                    mine = np.broadcast_to(parts == part, blocks.shape)
                    yield pa.RecordBatch.from_arrays([pa.array(blocks[mine] // SLICE), pa.array(blocks[mine] % SLICE), pa.array(bits[mine].view("i8"))], ["slice", "block", "bits"])

        def filled(rows: pa.Table) -> pa.Table:
            blocks = np.zeros(SLICE, "u8")
            np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy().view("u8"))
            return pa.table({"slice": rows["slice"][:1], "blocks": pa.array([blocks.tobytes()], pa.binary())})

        bits = words.select("word").mapInArrow(placed, "slice long, block long, bits long")
        out = np.zeros(-(-self.blocks // SLICE) * SLICE, "u8")
        for row in bits.groupBy("slice").applyInArrow(filled, "slice long, blocks binary").toLocalIterator():
            out[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(row.blocks, "u8")
        return out


def by_length(words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Positions and words of each length."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    for places in groups.values():
        yield places, [words[i] for i in places]


def edits(words: list[str], letters: np.ndarray, filters: Filters, blocks: np.ndarray, part: int) -> Iterator[tuple[int, str]]:
    """(position of word, edited word) for edits of equally long words that a filter knows.

    Only deletions, and replacements by a later letter, are tried: an insertion is the other word's
    deletion, and an earlier letter the other word's later one. So each pair comes up once.
    """
    codes, length = codes_of(words), len(words[0])
    whole = hashes(codes)
    power = np.cumprod(np.append(np.uint64(1), np.full(length - 1, _STEP)), dtype="u8")
    prefix = np.zeros(len(words), "u8")

    def known(found: np.ndarray, size: int) -> np.ndarray:
        parts, block, bits = filters.places(found, size)
        return (blocks[block] & bits == bits) & (parts == part)

    for i in range(length):
        here, after = codes[:, i], power[length - 1 - i]
        longer = prefix * _STEP + here
        if length - 1 in filters.size:
            shorter = known(whole + (prefix - longer) * after, length - 1)
            if i:
                shorter &= here != codes[:, i - 1]
            for row in np.flatnonzero(shorter):
                yield row, words[row][:i] + words[row][i + 1 :]
        rows, chosen = np.nonzero(letters[None, :] > here[:, None])
        hit = known(whole[rows] + (letters[chosen] - here[rows]) * after, length)
        for row, letter in zip(rows[hit], letters[chosen[hit]]):
            yield row, words[row][:i] + chr(letter) + words[row][i + 1 :]
        prefix = longer


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every pair of words one edit apart, once, in either order."""
    sizes = {r.length: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().where("letter <> ''").collect()
    letters = np.array(sorted(ord(r.letter) for r in letters), "u8")
    filters, found = Filters(sizes), None
    dealt = vocabulary.select("word", "n").repartition(1 + sum(sizes.values()) // WORDS_PER_TASK)
    for part in range(filters.parts):
        blocks = vocabulary.sparkSession.sparkContext.broadcast(filters.fill(vocabulary, part))

        def probed(batches: Iterator[pa.RecordBatch], blocks=blocks, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = batch.column("n").to_pylist()
                for places, words in by_length(batch.column("word").to_pylist()):
                    hits = list(edits(words, letters, filters, blocks.value, part))
                    yield pa.RecordBatch.from_arrays([pa.array([words[i] for i, _ in hits], pa.string()), pa.array([counts[places[i]] for i, _ in hits], pa.int64()), pa.array([w for _, w in hits], pa.string())], ["word", "n", "other"])

        hits = dealt.mapInArrow(probed, "word string, n long, other string")
        found = hits if found is None else found.unionByName(hits)
    return found.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def roots(forms: DataFrame, most: int, ratio: float) -> DataFrame:
    """(word, root): where following forms from a word ends.

    Each form is at least `ratio` times as frequent as its word, so the most frequent word's count
    `most` bounds a chain's length; every round doubles how far a word has come.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(max(most, 1), ratio) + 1))):
        ends = stored(ends, "roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return ends


def spelling_variants(runs: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, ratio: float = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per word of `runs`, a table with one row per occurrence.

    Words shorter than `least_length` code points or occurring less than `least_count` times are
    left out, as are nulls. Two words are near if one inserted, deleted or replaced code point turns
    one into the other. A word's form is its most frequent near word (of equals the first in
    code-point order), if that occurs at least `ratio` (above 1) times as often; else null. Its
    root is where following forms ends, the word itself if it has none. Only words of `WORD` letters
    or other single code points are compared; an empty table gives an empty result.
    """
    counted = runs.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    pairs = near_pairs(vocabulary)
    seen = lambda a, b, n: F.struct(F.col(a).alias("word"), F.struct((-F.col(n)).alias("less"), F.col(b).alias("form")).alias("near"))
    both = pairs.select(F.explode(F.array(seen("word", "other", "other_n"), seen("other", "word", "n"))).alias("pair")).select("pair.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"))
    found = stored(found, "near-words")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    ends = roots(found.where("form is not null"), most, ratio)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
