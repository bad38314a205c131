"""Main text of made-up web pages."""

from __future__ import annotations

import random

import pytest

from brokerflow.llm import page_text
from brokerflow.llm.html_blocks import Pages
from brokerflow.sources.store import new_store

SCHEMA = "page_id bigint, url string, html string, text string, host string, nodes int"


def texts(spark, pages):
    rows = [(i, url, page, "t", "h", 1) for i, (url, page) in enumerate(pages)]
    found = page_text.extract(spark.createDataFrame(rows, SCHEMA), new_store(spark, "pages")).orderBy("page_id").collect()
    assert all(row.n_chars == len(row.text) and row.url == url for row, (url, _) in zip(found, pages))
    assert [row.page_id for row in found] == list(range(len(pages)))
    return [row.text for row in found]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><h1>A &lt;b&gt;</h1><p>one<br>two <b>th</b>ree<p>four&nbsp;\n five<!-- > no --></article>", "A <b>\none two three\nfour five"),
        ("<nav>menu</nav><main><p>in</main><p>out<footer>end</footer>", "in"),
        ('<script>var t="</p>";</script><STYLE>p{}</STYLE><p>only text', "only text"),
        ('<article><header><h1>Title</h1></header><div class="share-box">like</div><aside>side</aside><p>x</p><form>f</form></article>', "Title\nx"),
        ('<article>a<section id="comments"><article>b</article></section></article>', "a"),
        ('<div class="has-sidebar" title="a > b"><p>kept</div><div class="left-sidebar">gone</div><header>top</header>', "kept"),
        ("<ul><li><a href=/a>One<li><a href=/b>Two</ul><p>words <a href=c>and</a> more words", "words and more words"),
        ("<article><ul><li>a<ul><li>b</ul><li>c</ul></article>", "a\nb\nc"),
        ("a < b & c &amp;amp; d</p>", "a < b & c &amp; d"),
        ("<article><p>cut off &am", "cut off &am"),
        ("<article></article><script>never closed", ""),
        ("<p>x</p><a href=\"y>z</a> w", "x\nz w"),
        ("x" + "<p " * 500_000, "x"),
        ("x" + "<script></script " * 500_000, "x"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
)
def test_one_page(page, text):
    assert page_text.main_text(Pages().blocks(page), set()) == text


def test_nodes_that_repeat_on_a_site_are_cut(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))
    site, expected = [], []
    for i in range(60):
        parts = [prose() for _ in range(rng.randint(1, 6))]
        body = "".join(f"<p>{part}</p>" for part in parts)
        lines = rng.choice(["Best site in town", "Open all day"])
        site.append((f"http://made.example/{i}", f'<div class="x{i}"><div class="q">{lines}</div>{body}<div class="z">All rights</div></div>'))
        expected.append("\n".join(parts))
    # copies of one page count once, so they don't make its own text look like part of the template
    site += [("http://made.example/copy", site[0][1])] * 80
    expected += [expected[0]] * 80
    alone = [(None, "<div><div class=q>Open all day</div></div>"), ("http://other.example", None), ("no address", "")]
    assert texts(spark, site + alone) == [*expected, "Open all day", "", ""]


def test_no_pages(spark):
    assert texts(spark, []) == []
