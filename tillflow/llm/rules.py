"""Quality rules for texts, computed by SQL functions alone.

A text is weighed by the n-grams it is made of: for each, the log of how much likelier it is in
trusted texts than in a raw corpus of the same languages, both taken as multinomials over hashed
n-grams, averaged over the text. The n-grams are those of word endings, the last letters of one word or of two neighbours,
which a few thousand texts suffice to learn and which junk of any vocabulary gets wrong.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 14
BUCKETS = 1 << BITS
#: Least mean log-likelihood ratio of a text that is kept.
LEAST_RATIO = -0.25
PRIOR = 3
TRUSTED_TEXTS = 20_000
LEAST_WORDS = 50
MOST_REPEATED = 50
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _SPACES, " " * len(_SPACES))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def neighbours(values: Column, body: Callable[[Column, Column], Column]) -> Column:
    """`body` of every element and the one after it."""
    most = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, most), F.slice(values, 2, most), body)


def bucket(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def grams(text_words: Column) -> Column:
    """The buckets of a text's n-grams: one for each word's ending, one for each two neighbours'."""
    single = F.transform(text_words, lambda w: bucket(F.substring(w, -3, 3)))
    return F.concat(single, let(F.transform(text_words, lambda w: F.substring(w, -2, 2)), lambda ends: neighbours(ends, lambda a, b: bucket(a, b))))


def each_gram(rows: DataFrame, text: str) -> DataFrame:
    """A row per n-gram of `grams`, in a column `bucket`. Words become rows before they are hashed,
    which compiled code does faster than functions over arrays."""
    pairs = F.explode(F.arrays_zip(F.col("_words").alias("word"), F.slice("_words", 2, 1 << 30).alias("next"))).alias("_pair")
    others = [c for c in rows.columns if c != text]
    ending = lambda name, n: F.substring(F.col("_pair").getField(name), -n, n)
    two = F.array(bucket(ending("word", 3)), F.when(F.col("_pair.next").isNotNull(), bucket(ending("word", 2), ending("next", 2))))
    return rows.select(*others, words(F.col(text)).alias("_words")).select(*others, pairs).select(*others, F.explode(two).alias("bucket")).where("bucket is not null")


def repeated_words(text_words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Windows are compared by hash. Where some are equal, they are sorted by hash, so that equal ones
    are neighbours, and their places by order.
    """
    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    twice = lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
    covered = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))), F.lit(0), lambda a, n: a + n)
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    places = lambda h: let(placed(h), lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
    return let(let(text_words, windows), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(places(h), covered)))


def gram_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = TRUSTED_TEXTS) -> list[int]:
    """Per bucket, 1000 times the log of its share in trusted texts over its share in all `docs`.

    `trusted` holds the keys of trusted texts; the `most` keys of least hash are learned from. Every
    occurrence of an n-gram counts. Languages weigh in `docs` what they weigh in trusted texts, so that a language
    with few of these is not taken for junk; one without any changes no ratio, and its own n-grams count
    as neither likely nor unlikely. Rows without a language are one more language. PRIOR n-grams are added
    to what trusted texts hold of a bucket and to what they would hold if they were like the corpus, so
    that rare n-grams, which say little, count little.
    """
    chosen = trusted.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most).withColumn("_trusted", F.lit(True))
    rows = docs.select(key, F.col(text).alias("_text"), F.col(lang).alias("_lang")).join(F.broadcast(chosen), key, "left")
    # Language and bucket make one number, which groups faster than two columns with a text among them.
    found = each_gram(rows.select("_trusted", F.shiftleft(F.xxhash64("_lang"), BITS).alias("_lang"), "_text"), "_text")
    counts = found.groupBy(F.col("_lang").bitwiseOR(F.col("bucket").cast("long")).alias("gram")).agg(F.count("*").alias("raw"), F.count("_trusted").alias("target"))
    total = lambda c: F.sum(c).over(Window.partitionBy(F.shiftright("gram", BITS)))
    bucket = F.col("gram").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")
    expected = counts.select(bucket, "target", (F.col("raw") * total("target") / total("raw")).alias("expected"))
    ratios = np.zeros(BUCKETS, int)
    for r in expected.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("expected").alias("expected")).collect():
        ratios[r.bucket] = np.rint(1000 * np.log((r.target + PRIOR) / (r.expected + PRIOR)))
    return ratios.tolist()


def measure(docs: DataFrame, ratios: list[int], text: str = "text") -> DataFrame:
    """`docs` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ratio and kept; those already named so are replaced.

    `ratio` is the mean log-likelihood ratio of the text's n-grams. A text is kept if it has at least
    LEAST_WORDS words, no more than MOST_REPEATED percent of them in repeated windows, and a ratio
    of LEAST_RATIO or more. Null and empty texts have no words and go. Repeated rows are kept alike.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: F.length(F.translate(body, characters, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    mean = lambda g: F.aggregate(g, F.lit(0).cast("long"), lambda a, b: a + F.get(table, b)) / (1000 * F.greatest(F.size(g), F.lit(1)))
    measured = docs.withColumns({
        "_measures": let(words(F.col(text)), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"), let(grams(w), mean).alias("ratio"))),
        "word_chars": without(_SPACES).cast("long"),
        "n_symbols": (F.length(body) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    measured = measured.withColumns({c: F.col(f"_measures.{c}") for c in ("n_words", "n_repeat_words", "ratio")}).drop("_measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= LEAST_RATIO))
