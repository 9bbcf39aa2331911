"""Blocks of broken markup, the network's gradients, and main texts of made-up pages."""

from __future__ import annotations

import time

import numpy as np
import pytest

from loomwork.llm.html import extract_main_text, fit_block_labeller, page_blocks
from loomwork.llm.lstm import BiLSTMLabeller
from loomwork.sources.tables import read_table


def test_blocks_of_broken_markup():
    page = "<title>no</title><div class='x>y'>a &amp; b&nbsp;<b>bold<br>c<p>one<!-- <p>no --><p>two<script>'<p>no</p>'</script></div> tail &lt;i&gt; <ul><li>1<li><a href='#'>2</a></ul><"
    assert [b.text for b in page_blocks(page)] == ["a & b bold c", "one", "two", "tail <i>", "1", "2", "<"]
    assert page_blocks(None) == page_blocks("<script>never closed") == []
    assert len(page_blocks("<div>" * 30_000 + "x")) == 1


def test_skipped_elements_without_an_end_tag_hide_no_text():
    head = "<html><head><meta charset='utf-8'><title>no</title><script>'<p>no'</script>"
    assert [b.text for b in page_blocks(head + "<body><p>one")] == [b.text for b in page_blocks(head + "<p>one")] == ["one"]
    assert [b.text for b in page_blocks(head + "</head><p>one</head>")] == ["one"]
    page = "<p>one<svg width='1'/><p>two<svg><svg/><text>no</text></svg><p>three<iframe src='x'><p>four<object><object>no</object>no</object><p>five<svg><p>six<svg>no</svg>"
    assert [b.text for b in page_blocks(page)] == ["one", "two", "three", "four", "five", "six"]
    assert len(page_blocks("<svg><p>x" * 20_000)) == 20_000


def test_stray_quotes_hide_no_text():
    texts = lambda page: [b.text for b in page_blocks(page)]
    assert texts("<img alt=it's><p>one</p><p>two</p><p>don't go</p> <p>five</p>") == ["one", "two", "don't go", "five"]
    assert texts('<p class="a"">one two</p><p title = \'x>y\'>three</p><p title="never closed>four') == ["one two", "three", "four"]
    assert texts("<p>one</p>two <b class='x'") == ["one", "two <b class='x'"]


def test_unclosed_tags_take_time_in_proportion():
    start = time.monotonic()
    for tag in ("<b ", "<!x ", "</ ", "</p ", '<a b="', "<a b='<c d=\"", "<svg ", "<svg><svg ", "<head></head ", "<script></script "):
        page_blocks("<p>x</p>" + tag * 100_000)
        page_blocks("<p>x</p>" + tag * 100_000 + '=">"')
    assert time.monotonic() - start < 60


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    model = BiLSTMLabeller(3, hidden=2)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, labels = rng.normal(size=(4, 2, 3)), rng.integers(0, 2, (4, 2)).astype(float)
    mask = np.array([[1, 1], [1, 1], [1, 0], [1, 0]], dtype=float)

    def loss():
        p = model.predict(model.project(x), mask)
        return -(mask * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / mask.sum()

    for name, gradient in model.gradients(x, mask, labels).items():
        flat = model.weights[name].reshape(-1)
        for i in rng.integers(0, flat.size, 4):
            before = flat[i]
            flat[i] = before + 1e-5
            up = loss()
            flat[i] = before - 1e-5
            down = loss()
            flat[i] = before
            assert gradient.reshape(-1)[i] == pytest.approx((up - down) / 2e-5, abs=2e-3)


def test_main_texts_in_known_and_new_layouts(spark, sf001):
    model = fit_block_labeller(read_table(spark, sf001, "pages"))
    article = "<h1>Title</h1><p>First  <i>paragraph</i> of\nthe text.</p><p>Second &eacute;tude.</p>"
    around = "<nav><a href='/'>Home</a></nav>{}<div class='comments'><p>Nice text!</p></div><footer>About us</footer>"
    rows = [(1, around.format(f"<article>{article}</article>"), "old"), (2, around.format(f"<main>{article}</main><aside><p>More</p></aside>"), None),
            (3, None, None), (4, "", None), (1, around.format(f"<article>{article}</article>"), "old"),
            (5, f"<article>{article + '<p>word word</p>' * 20_000}</article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = [r["text"] for r in extract_main_text(pages, model).collect()]
    expected = "Title\n\nFirst paragraph of the text.\n\nSecond étude."
    assert got[:5] == [expected, expected, "", "", expected] and got[5] == expected + "\n\nword word" * 20_000
    assert extract_main_text(pages.limit(0), fit_block_labeller(pages.limit(0))).collect() == []
