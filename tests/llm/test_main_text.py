"""Minimum cuts against all labellings, and pages with answers written by hand."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from arearank.llm.main_text import extract_main_text, label_blocks, learn_weights, read_blocks
from arearank.llm.min_cut import cheapest_labels

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style>
<script>var t="</p>";</script></head><body><div id="cookieNotice">We use cookies.</div><nav><ul><li><a href="/a">Menu</a></ul></nav>
<header>Site name</header><article class="post"><header><h1>The  head&amp;line</h1></header><p>First <b>bold</b>
text<br>goes on.<p>Second &lt;p&gt; &copy; 2020.<div class="ad">Buy now.</div><form>Your name</form><ul><li>One<li>Two</ul>
<section id="comments"><p>A reader says hello.</p></section></article><aside>Elsewhere</aside><footer>&copy; me</footer></body></html>"""
TEXT = "The head&line\nFirst bold text goes on.\nSecond <p> © 2020.\nOne\nTwo"


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(0, 7)
        keep, drop = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        links = [(*rng.sample(range(n), 2), rng.randint(0, 9)) for _ in range(rng.randint(0, 9))] if n > 1 else []

        def cost(labels):
            own = sum(k if label else d for label, k, d in zip(labels, keep, drop))
            return own + sum(c for a, b, c in links if labels[a] != labels[b])

        best = min(product([False, True], repeat=n), key=lambda x: (cost(x), -sum(x)))
        found = cheapest_labels(keep, drop, links)
        assert (cost(found), sum(found)) == (cost(best), sum(best))


def test_pages(spark):
    plain = "<body><div><a href=x>Home</a> <a href=y>News</a></div><div><p>" + "It is a long sentence. " * 8 + "</p></div>"
    pages = [(k, PAGE, "x") for k in range(5)] + [(10, None, "x"), (11, "", "x"), (12, "<p>&am", "x"), (13, "<div>" * 3000 + "deep", "x")]
    pages += [(20, plain, "x"), (21, "<article>" + "<p>a</p>" * 4000, "x")]
    usual = "<nav><a href=x>Home</a></nav><article><p>" + "This one is long as well. " * 9 + "</p></article>"
    pages += [(k, usual, "x") for k in range(30, 50)]
    df = spark.createDataFrame(pages, "page_id long, html string, text string")
    weights = learn_weights(df, "page_id", "html")
    got = {r.page_id: r.text for r in extract_main_text(df, weights).collect()}
    assert all(got[k] == TEXT for k in range(5))
    assert got[10] == got[11] == "" and len(got) == len(pages)
    assert got[20] == ("It is a long sentence. " * 8).strip()
    assert got[21] == "\n".join("a" * 4000)
    none = df.limit(0)
    assert extract_main_text(none, learn_weights(none, "page_id", "html")).collect() == []


WEIGHTS = {"tag p": 5.0, "tag li": -5.0, "tag footer": -5.0, "linked 4": -5.0, "size 9": 5.0}
LONG = "It is a long sentence. " * 12
BODY = f"<nav><ul><li><a href=x>Home</a></ul></nav>%s<p>{LONG}<p>Short.<p>{LONG}%s<footer>Me</footer>"


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{BODY % ('', '')}</form>",
        f"<div class='has-sidebar'>{BODY % ('', '')}</div>",
        f"<form>{BODY % ('<article>', '</article>')}</form>",
        f"<div class='has-sidebar'>{BODY % ('<main>', '</main>')}</div>",
        BODY % ("<article>", "</article><aside><article><p>Another story.</article></aside>"),
        BODY % ("<article>", f"<p class='notice'>{LONG}</p><p>Short.</article>"),
    ],
)
def test_a_name_alone_does_not_drop_the_main_text(page):
    blocks = read_blocks(page)
    kept = [b.text for b, label in zip(blocks, label_blocks(blocks, WEIGHTS)) if label]
    end = ["Short."] if "notice" in page else []
    assert kept == [LONG.strip(), "Short.", LONG.strip(), *end]


@pytest.mark.parametrize("wrapper", ["%s", "<form>%s</form>", "<div class='has-sidebar'>%s</div>"])
def test_named_boilerplate_of_plain_prose_goes_from_an_article(wrapper):
    apart = ["<div class='notice'>%s</div>", "<div class='advert'>%s</div>", "<aside>%s</aside>", "<form>%s</form>"]
    inside = "".join(f"<p>{LONG}</p>" + a % f"<p>{LONG}Apart.</p>" for a in [*apart, "<section id='comments'>%s</section>"])
    blocks = read_blocks(wrapper % f"<article><div class='post-header'><h1>Head</h1></div>{inside}<p>End.</p></article>")
    kept = [b.text for b, label in zip(blocks, label_blocks(blocks, WEIGHTS)) if label]
    assert kept == ["Head", *[LONG.strip()] * 5, "End."]


def test_unclosed_elements_take_linear_time():
    start = time.monotonic()
    assert len(read_blocks("<div>a<b>" * 50_000)) == 50_000
    assert time.monotonic() - start < 10


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mspace/><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert [b.text for b in read_blocks(f"<article><p>So {formula} holds.")] == ["So x=2 holds."]
