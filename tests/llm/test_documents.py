"""Similarity, quality rules, languages and quality scores on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillflow.llm import language, quality, rules, similar
from tillflow.llm.components import connect


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """id -> (set size, smallest id reachable), from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize("per_block", [3, 256])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, per_block):
    monkeypatch.setattr(similar, "SETS_PER_BLOCK", per_block)
    chance = random.Random(7)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    passage, texts = [word() for _ in range(30)], [None, "", " \n", "One two", "one TWO", "ONE two three", "É é", "é é"]
    for size in (6, 12, 40, 120):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[chance.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(size)] + passage))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert found == brute_groups(dict(enumerate(texts)))


def test_a_row_without_an_id_links_its_neighbours(spark):
    words = [f"w{i}" for i in range(60)]
    near = lambda *places: " ".join("new" + w if i in places else w for i, w in enumerate(words))
    rows = [(3, near(0)), (None, near()), (None, near()), (7, near(59)), (7, near(59)), (None, "quite another text of seven short words"), (None, None), (9, "")]
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, 56, 3), (None, 56, 3), (None, 56, 3), (7, 56, 3), (7, 56, 3), (None, 3, None), (None, 0, None), (9, 0, 9)], key=str)


def test_similar_groups_of_an_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(500, 500)]
    found = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {500: 500}


def test_measures_equal_a_plain_count(spark):
    texts = [None, "", "\n\n", "a b c a b c", "x x x x x", "one\ntwo\none\n \n \ntwo|#", "é ñ $&", " lead and trail ", "word " * 60, "p q r s p q r"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ratio int")
    for r in rules.measure(docs, [0] * rules.BUCKETS).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in rules.SYMBOLS), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed and not r.kept


@pytest.fixture(scope="module")
def prose(spark):
    """Made-up clean texts in two languages, and shouted junk made of the same words."""
    chance = random.Random(3)
    vocabulary = {"en": "the of and that with ring thing ation under over water stone light house".split(), "de": "der und das nicht keit heit schaft über unter wasser stein licht haus ung".split()}
    rows = []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        words = ["".join(chance.choices(vocabulary[lang], k=chance.choice((1, 1, 2)))) for _ in range(120)]
        good = i % 6 != 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").cache()


def test_rules_keep_clean_texts_only(prose):
    trusted = prose.where("doc_id % 3 = 1")
    wrong = rules.measure(prose, rules.gram_ratios(prose, trusted)).where("not base_failed and kept != (quality = 1)")
    assert wrong.count() == 0


@pytest.mark.parametrize("german", [20, 0])
def test_rules_keep_clean_texts_of_a_language_with_few_trusted_ones(prose, german):
    trusted = prose.where("quality = 1 and lang = 'en'").union(prose.where("quality = 1 and lang = 'de'").orderBy("doc_id").limit(german))
    found = rules.measure(prose, rules.gram_ratios(prose, trusted)).where("not base_failed")
    assert found.where("quality = 1 and not kept").count() == 0
    assert found.where("quality = 0 and lang = 'en' and kept").count() == 0


def test_language_score_of_a_very_long_text(spark):
    chance = random.Random(11)
    # Made-up languages: the same letters, some of them far commoner in one than in the other.
    weights = {"aa": [1 / (i + 1) for i in range(26)], "bb": [1 / (26 - i) for i in range(26)]}
    text = lambda lang, words: " ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", weights[lang], k=chance.randint(2, 8))) for _ in range(words))
    rows = [(i, text(lang, 300), lang) for i in range(60) for lang in weights]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    long = spark.createDataFrame([(lang, text(lang, 170_000)) for lang in weights], "doc_id string, text string")
    found = language.identify(long, model).collect()
    assert len(found) == 2 and all(r.lang_pred == r.doc_id and r.score >= 0.5 for r in found), found


def test_languages_of_unseen_texts(prose, spark):
    model = language.train(prose, F.col("doc_id") % 5 != 0)
    found = language.identify(prose.where("doc_id % 5 = 0"), model)
    assert found.where("lang_pred != lang or score < 0 or score > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, "½ ²"), (5, "Ⅷ")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.identify(prose, language.train(prose.where("false"), F.lit(True))).where("lang_pred != 'und'").count() == 0


def test_quality_of_unseen_texts(prose):
    model = quality.train(prose.drop("quality"), prose.select("doc_id", "quality"), F.col("doc_id") % 4 != 0)
    found = quality.score(prose.where("doc_id % 4 = 0"), model).join(prose, "doc_id")
    right = found.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 0.9 * found.count()
    untaught = quality.train(prose, prose.where("false").select("doc_id", "quality"), F.lit(True))
    assert quality.score(prose, untaught).where("score != 0.5").count() == 0
