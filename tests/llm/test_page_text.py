"""Main text of pages on layouts that training has not seen, and on broken markup."""

from __future__ import annotations

import numpy as np
import pytest

from streamforge.llm.dom import node_features, parse_page
from streamforge.llm.page_text import choose_elements, chosen_text, extract_main_text, train_trees, training_page


@pytest.fixture(scope="module")
def trees(spark):
    return train_trees(spark)


def test_unseen_layouts(trees):
    right = 0
    for seed in range(10_000, 10_200):
        page = parse_page(training_page(seed))
        chosen = choose_elements(page, trees.odds(np.array(node_features(page))))
        right += chosen_text(page, chosen) == chosen_text(page, page.main)
        assert not any(chosen[i] and not chosen[p] and any(chosen[q] for q in _above(page, p)) for i, p in enumerate(page.parents))
    assert right > 190


def _above(page, i):
    while i:
        i = page.parents[i]
        yield i


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site-header"><a href="/">Home of things</a></header><nav><ul><li><a href="/a">One<li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice"><p>We keep cookies, as all do.</p><button>Accept</button></div>
<main class="content"><h1>A title &amp; more</h1><p>First <b>bold</b>\n  line,<br>still &eacute; the same.<p>Second paragraph, with a <a href="/x">link</a>.
<div class="ad">Buy this now.</div><ul><li>An item of text.<li>Another item, longer.</ul></main>
<div class="comments"><p>I liked this, a lot.</p><p>Me too, and I have much more to say about it.</p></div>
<form class="search-form">Search <input name="q"></form><footer>&copy; Someone</footer></body></html>"""

TEXT = "A title & more\n\nFirst bold line, still é the same.\n\nSecond paragraph, with a link.\n\nAn item of text.\n\nAnother item, longer."


def test_page_written_by_hand_and_odd_pages(spark, trees):
    odd = [None, "", "<", "<p", "</div></div>", "<!-- open", '<a "' * 300, "<div>" * 5000, "<script>never closed"]
    rows = [(i, h, "u") for i, h in enumerate([PAGE, PAGE, *odd])] + [(None, PAGE, "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages, trees).collect()}
    assert got[0] == got[1] == got[None] == TEXT
    assert len(got) == len(rows) and got[2] == got[3] == got[10] == ""
    assert extract_main_text(pages.limit(0), trees).count() == 0
