"""Main text of pages."""

from __future__ import annotations

import html
import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsync.llm import html_text

# Made up for the test: a page with unclosed tags, entities, and every kind of part that isn't main text.
PAGE = """<html><head><title>No</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body><header>No header</header>
<nav><ul><li><a href=x>No</a><li><a href=y>menu</a></ul></nav><div class="ad">No advert</div><main><article><h1>A &amp; B</h1><p>One <b>bold
  word</b>&nbsp;here<p>Two<br>lines<!-- no --></p><aside>No aside</aside><form><label>No form</label></form><p></p></article>
<section class="comments"><p>No comment</p></section></main><footer>&copy; no</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))


def test_blocks_and_lessons():
    blocks = html_text.page_blocks(PAGE)
    assert [block.text for block in blocks if block.lesson == 1] == ["A & B", "One bold word here", "Two lines"]
    assert all("No" in block.text or "no" in block.text or block.text == "menu" for block in blocks if block.lesson != 1)


def test_whole_pages(pages):
    """The labeller finds each article as its markup shows it."""
    labeller = html_text.fit(pages)
    for row in pages.select("html", html_text.main_text(F.col("html"), labeller).alias("text")).collect():
        article = re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1]
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", part.replace("<br>", " "))).split()) for part in re.split(r"</?(?:p|h1)>", article)]
        assert row["text"] == "\n".join(filter(None, parts))
    assert labeller.main_text([PAGE]) == ["A & B\nOne bold word here\nTwo lines"]


def test_all_words_of_a_block_count():
    labeller, words = html_text.Labeller(), [f"word{i}" for i in range(3000)]
    one, whole = (labeller.describe([html_text.Block(("p",), text) for text in texts])[:, html_text.PATH_VECTOR : -3] for texts in (words, [" ".join(words)]))
    assert whole[0] == pytest.approx(one.mean(axis=0))


def test_odd_pages(spark, pages):
    labeller = html_text.fit(pages, max_pages=30)
    odd = spark.createDataFrame([(None,), ("",), ("<p",), ("</p></p><<>&#0;&bogus;",), ("<div>" * 2000 + "deep",)], "html string")
    assert all(row["text"] is not None for row in odd.select(html_text.main_text(F.col("html"), labeller).alias("text")).collect())
    plain = html_text.fit(odd)
    assert not plain.trained and plain.main_text(["<p>a<p>b"]) == ["a\nb"]
    assert pages.limit(0).select(html_text.main_text(F.col("html"), html_text.fit(pages.limit(0)))).count() == 0


def test_long_pages():
    """A long page stays within memory beside short ones, and so does one of unclosed tags. All pages are made up for the test."""
    labeller, short = html_text.Labeller(trained=True), ["<main><p>short</p></main>"] * 63
    table = "<table>" + "".join(f"<tr><td>cell {i}</td></tr>" for i in range(10_000)) + "</table>"
    unclosed = "".join(f"<div>text {i}" for i in range(5_000))
    alone = labeller.main_text([table]) + labeller.main_text([unclosed])
    tracemalloc.start()
    together = labeller.main_text([*short, table, unclosed])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert together[63:] == alone and most < 200e6
    assert not html_text.page_blocks(unclosed) and len(html_text.page_blocks(unclosed, labeller.paths)) == 5_000


def test_labels_without_padding():
    """Labelling gives the chances that training sees, and a path's sum describes a block as the path does."""
    labeller = html_text.Labeller(seed=3)
    pages = [labeller.describe(html_text.page_blocks(page)) for page in (PAGE, "<p>one", "<div class='a b'><p>one<p>two</div>three")]
    whole = labeller.chances(pages)[0]
    for i, chance in enumerate(labeller.judge(pages)):
        assert chance == pytest.approx(whole[: len(chance), i])
    assert labeller.describe(html_text.page_blocks(PAGE, labeller.paths)) == pytest.approx(pages[0])


def test_pages_to_learn_from(spark, monkeypatch):
    """Copies, and pages whose markup names no parts, take no place among the pages learnt from. All pages are made up for the test."""
    learnt = []
    monkeypatch.setattr(html_text.Labeller, "train", lambda self, pages: learnt.append({block.text for blocks in pages for block in blocks}))
    plain = [f"<p>plain {i}" for i in range(400)]
    named = [f"<article>main {i}</article>" for i in range(5)] + [f"<footer>other {i}</footer>" for i in range(5)]
    copies = [f"<main>copied {i}</main>" for i in range(3)] * 200
    html_text.fit(spark.createDataFrame([(page,) for page in plain + named + copies], "html string"), max_pages=10)
    assert learnt == [{f"main {i}" for i in range(5)} | {f"other {i}" for i in range(5)} | {f"copied {i}" for i in range(3)}]
    html_text.fit(spark.createDataFrame([(page,) for page in plain + named[5:]], "html string"))
    assert len(learnt) == 1


def test_gradients():
    """The network's gradients agree with small changes of its weights."""
    labeller = html_text.Labeller(seed=1)
    pages = [np.random.default_rng(i).normal(size=(n, html_text.INPUTS)) for i, n in enumerate((3, 5))]
    mask = np.arange(5)[:, None] < np.array([3, 5])
    loss = lambda: -np.log(labeller.chances(pages)[0][mask]).sum()
    chance, (_, trace, back, turned, column) = labeller.chances(pages)
    states = np.where(mask, chance - 1, 0)[:, :, None] * labeller.weights["out"][: 2 * html_text.HIDDEN]
    slopes = {"ahead": labeller.learn("ahead", trace, states[:, :, : html_text.HIDDEN]), "back": labeller.learn("back", back, states[turned, column][:, :, html_text.HIDDEN :])}
    for name, slope in slopes.items():
        for at in [(0, 0), (5, 20), (30, 40), (40, 60)]:
            labeller.weights[name][at] += 1e-5
            high = loss()
            labeller.weights[name][at] -= 2e-5
            assert (high - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3, abs=1e-6)
            labeller.weights[name][at] += 1e-5
