"""Main text of made-up pages, with and without an article element."""

from __future__ import annotations

import json
import random

import pytest

from ledgerline.llm import page_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p><b>First&nbsp;line<br>goes
 on<p>Second <i>in</i>line &lt;p&gt; 3 < 4</p><script>var a = "</p><p>no";</script>
<ul><li>one<li>two</ul><form><p>Mail</p></form><div id="comments"><p>Nice!</p></div>
<table><tr><td>a<td>b</table></article><aside>Links</aside><footer>&copy; Site</footer>"""


def test_article():
    assert page_text.main_text(ARTICLE).split("\n\n") == [
        "Title & more", "First line goes on", "Second inline <p> 3 < 4", "one", "two", "a", "b"]


@pytest.mark.parametrize("attributes", [
    'class="layout right-sidebar"', 'class="no-sidebar overflow-hidden"', 'class="post comments-open"',
    'id="related-work"', 'id="naval-history"', 'style="overflow:hidden"', 'aria-hidden="false"',
    'data-from="/the-hidden-valley"', "title='class=\"ad\"'", 'class="sidebar"', "hidden"])
def test_names_of_layouts_and_sections_keep_their_text(attributes):
    page = f"<body {attributes}><div {attributes}><article {attributes}><p>Long text</p></article></div>"
    assert page_text.main_text(page) == "Long text"
    if attributes not in ('class="sidebar"', "hidden"):
        section = f"<article><p>One</p><section {attributes}><p>Two</p></section></article>"
        assert page_text.main_text(section) == "One\n\nTwo"


@pytest.mark.parametrize("html, text", [
    ('<p>Hello world text <a href="http://x.y/z', "Hello world text"), ("<p>Hello</p><", "Hello\n\n<"),
    ('<p>Hello <a title="foo>bar</a> end', "Hello bar end"), ("<p>Hello <b", "Hello"),
    ("<p>Hello <a title='it>bar</a> end</p><p>3 < 4", "Hello bar end\n\n3 < 4"),
    ('<p>Hello</p><a title="a > b">more</a>', "Hello\n\nmore"), ("<p>Hello</p><!-- no end <p>x", "Hello")])
def test_broken_tags_leave_no_markup(html, text):
    assert page_text.main_text(html) == text


def test_asides_around_other_articles_go():
    page = ("<form><main><article><p>A long enough text</p></article></main></form>"
            "<div class='box Comments'><article>Nice!</article></div><p hidden>No</p>")
    assert page_text.main_text(page) == "A long enough text"


def test_text_in_and_after_a_deep_nest():
    deep = ("<div>" * 250 + "in <b>the</b> nest<p>two</p>" + "<nav><div>menu</div></nav><div>three</div>four"
            + "</div>" * 250)
    page = f"<div><article><p>before</p>{deep}<p>after</p></article></div><footer>no</footer>"
    assert page_text.main_text(page) == "before\n\nin the nest\n\ntwo\n\nthree\n\nfour\n\nafter"


def page(i: int) -> str:
    return (f"<body><div>Daily News</div><div><p>Story {i}</p><p>Text <b>shared</b> {i * 7}</p></div>"
            "<div><p>All rights reserved</p></div></body>")


def test_template_of_a_host_goes(spark):
    rows = [(i, f"http://News.example/{i}", page(i), "h", "w") for i in range(9)]
    rows += [(20 + i, f"http://copies.example/{i}", page(1), "h", "w") for i in range(5)]
    rows += [(30, None, None, "h", "w"), (31, "", "", "h", "w"), (32, "x", "<" * 500 + "a", "h", "w"),
             (33, "x", "<div>" * 5000 + "deep", "h", "w")] + [(34, "y", ARTICLE, "h", "w")] * 2
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    got = page_text.extract_text(df.repartition(4)).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    for i in range(9):
        assert text[i] == f"Story {i}\n\nText shared {i * 7}"
    assert "Text shared 7" in text[20]
    assert text[30] == text[31] == "" and text[33] == "deep" and text[32] == "<" * 499
    assert page_text.extract_text(df.limit(0)).count() == 0


def test_matching_finds_the_largest_common_tree():
    a = ["r", ["x", ["p", ["1"]], "y", ["p", ["2", "3"]]]]
    b = ["r", [["p", ["2", "3"]], "x", "y", ["p", ["2", "3"]]]]
    assert page_text.matched(a, b) == (6, ["r", ["x", "y", ["p", ["2", "3"]]]])


def test_matching_is_the_best_of_all_alignments():
    rng = random.Random(5)

    def best(a, b):
        if isinstance(a, str) or isinstance(b, str):
            return int(a == b)
        x, y = a[1], b[1]
        most = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, left in enumerate(x):
            for j, right in enumerate(y):
                size = best(left, right)
                most[i + 1][j + 1] = max(most[i][j + 1], most[i + 1][j], most[i][j] + size)
        return (1 + most[-1][-1]) * (a[0] == b[0] and most[-1][-1] > 0)

    def tree(depth):
        return [rng.choice("pq") if depth < 3 else "r", [
            rng.choice("abcde") if not depth or rng.random() < 0.5 else tree(depth - 1)
            for _ in range(rng.randrange(1, 7))]]

    for _ in range(300):
        a, b = tree(3), tree(3)
        size, common = page_text.matched(a, b)
        assert size == max(best(a, b), 1)
        assert not common[1] or best(common, a) == best(common, b) == size


def test_template_of_long_pages_goes():
    def long_page(i: int) -> str:
        own = "".join(f"<p>Story {i} part {k}</p><p>Reply</p>" for k in range(400 + 900 * (i == 2)))
        return f"<body><p>Daily News</p><p>Sections</p>{own}<p>All rights reserved</p>"

    wrapper = None
    for i in range(4):
        wrapper = page_text.merged(wrapper, [1, page_text.outline(page_text.parse(long_page(i)))])
    text = page_text.main_text(long_page(1), json.dumps(wrapper)).split("\n\n")
    assert [line for line in text if line != "Reply"] == [f"Story 1 part {k}" for k in range(400)]


def texts_of_host(pages: list[str]) -> list[str]:
    wrapper = None
    for html in pages:
        wrapper = page_text.merged(wrapper, [1, page_text.outline(page_text.parse(html))])
    return [page_text.main_text(html, json.dumps(wrapper)) for html in pages]


def test_template_inside_articles_goes():
    pages = [f"<div>News</div><article><p>Story {i} of a day</p><p>Read our app</p><p>Its end {i}</p></article>"
             f"<div>Seen {i}</div>" for i in range(5)]
    assert texts_of_host(pages) == [f"Story {i} of a day\n\nIts end {i}" for i in range(5)]


def test_text_beside_cards_stays():
    cards = "<article>Win a trip</article><article>Weather</article>"
    pages = [f"<div><p>Story {i}, told at length</p><p>and its end {i}</p></div>{cards}" for i in range(5)]
    assert texts_of_host(pages) == [f"Story {i}, told at length\n\nand its end {i}" for i in range(5)]
    assert page_text.main_text(pages[0]).startswith("Story 0, told at length\n\nand its end 0")


def test_versions_of_one_article_stay():
    pages = [f"<div>News</div><article><p>The one story of this host</p><p>v{i}</p></article>" for i in range(5)]
    assert texts_of_host(pages) == [f"The one story of this host\n\nv{i}" for i in range(5)]
