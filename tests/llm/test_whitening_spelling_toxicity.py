"""Whitened components, spelling variants and toxicity on small made-up rows."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import spelling, toxicity, whitening


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """An orthogonal matrix to extended precision."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q + q @ (np.eye(size) - q.T @ q) / 2
    return q


@pytest.mark.parametrize("values", [np.linspace(40, 1, 24), np.append(np.linspace(40, 30, 12), 20 - np.arange(12) * 1e-7), np.append(np.ones(3), np.zeros(5)), np.array([2.0])])
def test_eigenvectors_to_double_precision(values):
    q = rotation(len(values))
    a = (q * values) @ q.T
    found, vectors = whitening.eigenvectors((a + a.T) / 2)
    wide = vectors.astype(np.longdouble)
    assert np.allclose(found, values, rtol=1e-15, atol=1e-17)
    assert np.abs(wide.T @ wide - np.eye(len(values))).max() < 1e-15
    assert np.abs(a @ wide - wide * values).max() < 1e-15 * max(values)
    gaps = np.abs(values[:, None] - values) + np.eye(len(values))
    if gaps.min() > 1e-9:  # equal eigenvalues leave their vectors open
        assert np.abs(vectors * np.sign((wide * q).sum(0)) - q).max() < 1e-17 / gaps.min() * max(values) + 1e-15


def test_whitened_rows_equal_plain_arithmetic(spark):
    chance = np.random.default_rng(2)
    vectors = {i: (chance.normal(size=6) * [5, 4, 3, 2, 1, 0.5]).tolist() for i in range(300)}
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [1.0, None] * 3), (904, [float("inf")] * 6), (905, [1.0] * 5), (None, vectors[4]), (7, vectors[7]), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("x", F.lit(1)).withColumn("key", F.lit("a"))
    found = whitening.whiten(table, count=4).toPandas()
    assert Counter(found.component) == {c: 303 for c in (1, 2, 3, 4)}
    x = np.floor(np.array(list(vectors.values())) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    rows = found[found.vec_id.notna()].drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    got = rows.whitened.to_numpy().reshape(n, 4)
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert rows.deviation.tolist()[::4] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, sums)) for row in x]
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert np.allclose(rows.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-9)


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0  # equal vectors vary in no direction
    assert whitening.whiten(table.where("false")).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: int = 10) -> dict:
    """The same by comparing all pairs."""
    rows = {}
    for word in counts:
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        rows[word] = [best if best and counts[best] >= ratio * counts[word] else None, len(others)]
    out = {}
    for word, (form, n_near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out[word] = (form, root, counts[word], n_near, counts.get(form))
    return out


@pytest.mark.parametrize("filter_bytes", [64 << 20, 600])
def test_variants_equal_all_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    chance, words = random.Random(3), Counter()
    for base in ("ballooon", "aabbccdd", "éclaircie", "straßenbahn"):
        for _ in range(60):
            word = base
            for _ in range(chance.randrange(4)):
                i, letter = chance.randrange(len(word)), chance.choice("abé")
                word = chance.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            words[word] += chance.choice([1, 2, 3, 25, 300])
    words.update({"x" * 5000: 2, "x" * 4999 + "y": 20, "short": 9})
    runs = spark.createDataFrame([(w, n) for w, n in words.items()] + [(None, 3)], "word string, n int")
    runs = runs.withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).withColumn("other", F.lit(1))
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(runs).collect()}
    assert found == plain_variants({w: n for w, n in words.items() if len(w) >= 7 and n >= 2})
    assert any(r[1] != r[0] and r[0] for r in found.values())  # some chain has two steps


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "The Ballooon, BALLOOON's ÉCLAIRCIE x" + "y" * 9), (1, None), (2, ""), (3, "short 1234567")], "doc_id long, text string")
    assert [r.word for r in spelling.word_runs(docs).collect()] == ["ballooon", "ballooon", "Éclaircie", "x" + "y" * 9]
    assert spelling.spelling_variants(spelling.word_runs(docs.where("false"))).count() == 0


INSULTS = ["blockhead", "dimwit", "nitwit"]


def test_toxicity_of_texts_not_seen(spark):
    """Made-up texts; a few mild insults stand for toxic ones."""
    chance = random.Random(4)
    syllables = ["ba", "ne", "tor", "li", "mun", "da", "er", "so", "wit", "head"]

    def text(insult: str | None) -> str:
        words = ["".join(chance.choices(syllables, k=chance.randrange(1, 4))) for _ in range(chance.randrange(20, 120))]
        return " ".join([*words[:9], *([insult] if insult else []), *words[9:]]).replace("ba ", "ba. ")

    rows = [(i, text(chance.choice(INSULTS) if i % 5 == 0 else None), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    extra = spark.createDataFrame([(7, None, 1), (None, "x", 1), (8, rows[8][1], None), (9, rows[9][1], 0)], table.schema)
    labels = table.unionByName(extra).select("doc_id", "toxic", F.lit("a").alias("text"))
    docs = table.unionByName(extra).select("doc_id", "text", F.lit("b").alias("toxic"))
    model = toxicity.train(docs, labels, F.col("doc_id") % 3 != 1)
    held = {r.doc_id: r.score for r in toxicity.score(docs.where("doc_id % 3 = 1"), model).collect()}
    right = [(score >= 0.7) == (i % 5 == 0) for i, score in held.items()]
    assert np.mean(right) > 0.97
    assert model.score("what a b l o c k h e a d") >= 0.7 and model.score("you bl-ockhead") >= 0.7 and model.score("some blocxkhead") >= 0.7
    assert model.score(text(None) * 3000 + " Dimwit! " + text(None)) >= 0.7
    for harmless in ("", " ", ".", "a", "!!! 123", "ba ne tor"):
        assert model.score(harmless) < 0.5
    odd = toxicity.score(spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string"), model).collect()
    assert len(odd) == 3 and len({r.score for r in odd}) == 1
    assert toxicity.score(docs.where("false"), model).count() == 0


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "another")], "doc_id long, text string")
    for labels in ([(1, 0), (2, 0)], [(1, 1), (2, 0)], [(1, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(True))
        assert {round(r.score, 6) for r in toxicity.score(docs, model).collect()} == {0.0}
