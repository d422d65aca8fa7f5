"""Minimum cuts against all labellings, and the main text of made-up pages."""

from __future__ import annotations

import time
import random
from itertools import product

from marketbars.llm.extraction import extracted_pages, main_text, minimum_cut


def test_minimum_cut_has_the_least_cost():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            wrong = sum(abs(s) for s, label in zip(scores, labels) if (s > 0) != label)
            return wrong + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost(labels) for labels in product((False, True), repeat=n))
        assert abs(cost(minimum_cut(scores, edges)) - best) < 1e-6


PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home page</a><li><a href="/b">News</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies on this site, and you agree to that.</div>
<article><header><h1>Big &eacute;vent</h1></header><p><b>First
 part</b> of<br>it &lt;here&gt;.<p>Short</p><div class="ad">Buy this wonderful thing today, really now.</div>
<p>See <a href="/c">the list</a> of 3 &#60; 4 things, which is long enough to count.</p></article>
<section id="comments"><p>I think that this is a wonderful article, thank you for it.</p></section>
<aside><p>Another story that has nothing to do with the first one.</p></aside><form><p>Your name, please, and your address.</p></form>
<footer>&copy; Site</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == (
        "Big évent\n\nFirst part of it <here>.\n\nShort\n\nSee the list of 3 < 4 things, which is long enough to count."
    )
    assert main_text("<p>Just a plain paragraph that is long enough to be the text of this page.") == (
        "Just a plain paragraph that is long enough to be the text of this page."
    )


def test_names_of_boilerplate_are_weighed():
    sentence = "This is a sentence of the story that is long enough to be read."
    page = f"""<div class="site has-sidebar sidebar-right"><article><h2 id="related-work">Related work</h2><p>{sentence}</p>
<section id="legal-status"><p>{sentence}</p></section><div class="ad"><p>{sentence * 4}</p></div></article>
<div class="sidebar"><p>{sentence}</p></div><div class="comments"><article><p>{sentence}</p></article></div></div>"""
    assert main_text(page) == f"Related work\n\n{sentence}\n\n{sentence}"
    assert main_text(f'<div class="site has-sidebar"><p>{sentence}</p></div>') == sentence
    assert main_text(f'<div id="legal"><p>{sentence * 4}</p></div><p>{sentence}</p>') == f"{sentence * 4}\n\n{sentence}"
    comments = f'<div class="comments"><article><p>{sentence}</p></article></div>'
    assert main_text(f"<div><p>{sentence * 2}</p></div>{comments * 3}") == sentence * 2


def test_formulas_stay_and_drawings_end_at_their_own_tag():
    start, end = "The energy of a body at rest is", "as everyone knows who has read this."
    formula = """<math display="block"><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>
<annotation encoding="application/x-tex">E=mc^2</annotation></semantics></math>"""
    assert main_text(f"<article><p>{start} {formula} {end}</p></article>") == f"{start} E=mc2 {end}"
    for empty in ('<svg class="a>b" />', "<svg/>", "<math/>", "<math class='x' />", "<svg><text>no</text><path d='M0' /></svg>"):
        assert main_text(f"<article><p>{start} {empty} {end}</p><p>{end}</p></article>") == f"{start} {end}\n\n{end}"


def test_odd_pages(spark):
    long = "<article>" + "<p>One more paragraph of the story.</p>" * 5000 + "</article>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<div" * 2000), (5, "u", PAGE), (5, "u", PAGE), (6, "u", long)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, text string")
    result = [tuple(row) for row in extracted_pages(frame).orderBy("page_id").collect()]
    assert [row[:2] for row in result] == [row[:2] for row in rows]
    assert [row[2] for row in result[:2]] == ["", ""] and result[4] == result[5]
    assert result[6][2].count("\n\n") == 4999
    assert all(row[3] == len(row[2]) for row in result)
    assert extracted_pages(frame.limit(0)).collect() == []


def test_long_page_of_mixed_blocks():
    kinds = ["<p>A sentence of some length that belongs to the article and ends here.</p>", "<p><a href='/x'>link</a></p>"]
    for blocks in ([kinds[0]] * 40_000 + [kinds[1]], [kinds[1]] + [kinds[0]] * 40_000, (kinds[:1] * 30 + kinds[1:] * 10) * 1000):
        started = time.monotonic()
        assert main_text("".join(blocks)).count("A sentence") == blocks.count(kinds[0])
        assert time.monotonic() - started < 20
