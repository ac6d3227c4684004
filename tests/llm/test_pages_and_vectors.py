"""Archives, main texts and nearest vectors on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import main_text, neighbours, warc


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(1, "http://a", "<p>same</p>"), (2, "http://b", "<p>same</p>"), (3, "http://c\r\nX: y", None), (4, None, ""), (5, "http://d", "ends\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://é", "ü\n" * 5000)]
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert set(found) == {p[0] for p in pages}
    for page_id, _, html in pages:
        body, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert r.refers_to == {1: 2, 3: 4}.get(page_id)
        assert r.payload == (None if r.record_type == "revisit" else html or "")


def test_payloads_that_end_in_line_ends_leave_the_next_record_whole(spark, tmp_path):
    bodies = ["<p>a</p>\r\n", "<p>a</p>\r\n", "<p>b</p>\r\n\r\n\r\n", "\r\n", "\r\n", "\r\n<p>c</p>\r\n\r\nd\r", "<p>e</p>\r\n"]
    folder = os.path.join(tmp_path, "archives")
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, html string").withColumn("url", F.lit("http://a"))
    warc.write_archives(pages.coalesce(1), folder)
    found = {r.page_id: (r.refers_to, r.payload) for r in warc.read_archives(spark, folder).collect()}
    assert found == {i: (None, body) for i, body in enumerate(bodies)} | {0: (1, None), 3: (4, None)}


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a> A site</header><nav><ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site and ask you to agree to all of them.</div>
<article><h1>A  title</h1><p>First &amp; <b>bo</b>ld &eacute;<p>Yes.<script>var t = "</p>";</script><div class="ad">Buy this</div><p>Last one<br>here</article>
<section id="comments"><p>A reader says a good deal about all this, at some length and with feeling.</p></section>
<aside>More</aside><form>Name <input></form><footer>&copy; site</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text.article_text(PAGE) == "A title First & bold é Yes. Last one here"


@pytest.mark.parametrize("around", [
    '<article class="post has-sidebar">{}</article>', '<article class="widget">{}</article>', '<main class="sidebar-right">{}</main>', '<div class="content with-sidebar">{}</div>',
    '<div class="content sidebar-right">{}</div>', '<div class="sidebar-layout"><div>{}</div></div>', '<div class="page comments-open">{}</div>',
    '<form id="form1" action="/"><div class="header"><a href="/">Home</a></div><div>{}</div><div class="footer">All rights are reserved here</div></form>',
])
def test_article_within_telling_wrappers(around):
    long = " ".join(["word"] * 60)
    comment = f'<div id="comments"><article class="comment-body"><p>{"said " * 40}</p></article></div>'
    assert main_text.article_text(f"<body>{around.format(f'<p>{long}</p><p>{long}</p>')}{comment}<footer>Some more</footer></body>") == f"{long} {long}"


@pytest.mark.parametrize("around", ["<main>{}</main>", "<div>{}</div>", '<div class="page-wrapper">{}</div>'])
def test_article_spread_over_boxes_of_a_page_builder(around):
    parts = ["A heading of the text", "word " * 60, "Another heading here", "more " * 45, "last " * 30]
    box = '<div class="elementor-element elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container"><p>{}</p></div></div>'
    menu = '<nav><a href="/">Home</a> <a href="/b">News</a></nav>'
    share = '<div class="share-buttons"><a href="/c">Send</a> it on</div><div class="widget"><p>What others have read on this site lately</p></div>'
    html = f"<body>{menu}{around.format(''.join(map(box.format, parts)))}{share}<footer>Some more</footer></body>"
    assert main_text.article_text(html) == " ".join(" ".join(parts).split())


def test_parts_of_an_article_with_telling_names():
    long = " ".join(["word"] * 60)
    html = f'<article><p>{long}</p><p class="share-price">It rose.</p><section id="social-history"><p>{long}</p><h2>Search parties</h2></section><div class="notice">Log in to read</div></article>'
    assert main_text.article_text(html) == f"{long} It rose. {long} Search parties"


def test_extract_keeps_rows_and_other_columns(spark):
    rows = [(1, "http://a", PAGE, "x", 7), (1, "http://a", PAGE, "x", 7), (2, None, None, None, None), (None, "", "", "y", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    text = main_text.article_text(PAGE)
    found = sorted(map(tuple, main_text.extract(pages).collect()), key=str)
    assert found == sorted([(1, "http://a", text, len(text))] * 2 + [(2, None, "", 0), (None, "", "", 0)], key=str)
    assert main_text.extract(pages.where("false")).columns == ["page_id", "url", "text", "n_chars"]


@pytest.mark.parametrize("html", [None, "", "<", "<p", "</div></p>", "<!-- open", "<script>x", "<nav>" * 2000])
def test_pages_without_text(html):
    assert main_text.article_text(html) in ("", "<")


def test_unmarked_page_is_judged_by_its_blocks():
    long = " ".join(["word"] * 60)
    html = f"<div><a href=a>Home</a></div><div><a href=b>News</a></div><div>{long}</div><div>Short one here now ok</div><div>{long}</div><div><a href=c>Next</a></div>"
    assert main_text.article_text(html) == f"{long} Short one here now ok {long}"


def test_nearest_vectors(spark):
    chance = np.random.default_rng(5)
    vectors = {i: chance.normal(size=8).tolist() for i in range(900)} | {i: [1.0] * 8 for i in range(900, 1000)}
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0] * 3), (2004, [None] * 8), (5, vectors[5])]
    rows = [*vectors.items(), *odd]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, k=5).toPandas()
    ids, matrix, hits = np.array(list(vectors)), np.array(list(vectors.values())), 0
    assert set(found.query_id) == set(range(0, 1000, 50))
    for query, rows in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if i != query][:5]
        hits += len(set(best) & set(rows.vec_id))
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(rows.score, distance[rows.vec_id])
    assert found[found.query_id == 900].sort_values("rank").vec_id.tolist() == [901, 902, 903, 904, 905]
    assert hits >= 0.9 * len(found)
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0
