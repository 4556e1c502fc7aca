import numpy as np
import pytest

from keyedlog.llm.boosted_trees import train as train_trees
from keyedlog.llm.dom import parse
from keyedlog.llm.layouts import MARK, Composer
from keyedlog.llm.main_text import Forest, extract_main_text, main_text_report, main_texts, train

# Pages made up for the test.
NEWS = """<!doctype html><html><head><title>River</title><style>p{color:red}</style></head><body>
<header class="site-header"><a href="/">Daily Example</a><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav></header>
<div class="cookie-notice">We use cookies to improve your visit. <button>Accept</button></div>
<main><article class="post"><h1>The river rose &amp; fell</h1><p>After a week of rain, the river left its
banks<b> twice</b>; nobody was hurt.<p>Caf&eacute;s near the bridge stayed open, said the owner of one of them.
<div class="ad-banner"><p>Buy two umbrellas, get one free!</p></div>
<p>Short.</p><script>track("<p>not text</p>")</script></article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>anna</p><p>I saw the water reach my garden, it was frightening to watch.</p></div></section></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten bridges to see</a></li><li><a href="/2">Rain again</a></li></ul></aside>
<form action="/join"><label>Get our letter</label><input name="mail"></form>
<footer>&copy; 2024 Daily Example. All rights reserved.</footer></body></html>"""
NEWS_TEXT = ("The river rose & fell After a week of rain, the river left its banks twice; nobody was hurt. "
             "Cafés near the bridge stayed open, said the owner of one of them. Short.")


def test_parser_supplies_missing_end_tags():
    page = parse("<ul><li>one<li>two <b>bold<ul><li>in</ul></ul><p>a<p>b</div></p> c &lt;d&gt;<br>e")
    assert [t for t in page.text if t] == ["one", "two bold", "in", "a", "b", "c <d> e"]
    assert [page.tag[i] for i in range(len(page.tag)) if page.depth[i] == 1] == ["ul", "p", "p", "#text"]
    assert page.end[0] == len(page.tag)


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = train_trees(rows[:3000], labels[:3000], trees=30)
    assert ((model.log_odds(rows[3000:]) > 0) == labels[3000:]).mean() > 0.97


def test_decoding_finds_the_best_consistent_choice():
    page = parse("<div><p>a</p><p>b</p></div><div>c<p>d</p></div>")
    forest, n = Forest.of([page]), len(page.tag)
    rng = np.random.default_rng(2)
    for _ in range(50):
        odds = rng.normal(size=n)
        best = max((sum(odds[i] for i in range(1, n) if s >> i & 1), s) for s in range(1, 1 << n, 2)
                   if all(s >> page.parent[i] & 1 for i in range(1, n) if s >> i & 1))
        assert forest.decode(odds).tolist() == [bool(best[1] >> i & 1) for i in range(n)]


def test_composed_pages_that_were_not_trained_on():
    composer = Composer(99)
    pages = [composer.page() for _ in range(300)]
    wanted = [" ".join(t[1:] for t in parse(p).text if t.startswith(MARK)) for p in pages]
    got = main_texts([p.replace(MARK, "") for p in pages], train())
    assert np.mean([a == b for a, b in zip(wanted, got)]) > 0.9


def test_pages_keep_their_article_only(spark):
    rows = [(1, "u", NEWS), (2, None, None), (3, "u", ""), (4, "u", "<div" * 1000), (1, "u", NEWS),
            (5, "u", f"<article>{'<p>Many words stand in this long text, over and over.</p>' * 20_000}</article>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert [r.text for r in got if r.page_id == 1] == [NEWS_TEXT] * 2
    assert [r.text for r in got if r.page_id in (2, 3)] == ["", ""]
    assert len(got) == 6 and [len(r.text) for r in got if r.page_id == 5] == [20_000 * 51 - 1]
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("entity", ["&amp;", "&#38;", "&#x26;"])
def test_report_counts_code_points(spark, tmp_path, entity):
    html = f"<body><nav><a href='/'>Home</a></nav><article><h1>Title here</h1><p>Salt {entity} pepper 😀, as ever.</p></article></body>"
    spark.createDataFrame([(7, "u", html)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert [tuple(r) for r in main_text_report(spark, str(tmp_path)).collect()] == [(7, "u", "Title here Salt & pepper 😀, as ever.", 36)]
