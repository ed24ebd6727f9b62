"""Main text of made-up web pages."""

from __future__ import annotations

import time

import pytest

from ledgerloom.llm.html_text import extract_pages, main_text

FIRST = "A long first paragraph about the harbour, the boats and the people who mend their nets there."
LAST = "A last paragraph that is about as long as the first one and closes the story of the harbour."


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a> <a>News</a></nav>"
        "<header><h1>Site</h1></header><article>{}</article><aside>More</aside><footer>Imprint</footer></body></html>",
        "<body><div class='cookie-notice'>We use cookies, as nearly every other site on the web does today.</div>"
        "<div class=content>{}</div><div id=comments><p>A reader's comment, which is quite long as well."
        "</div><script>var a = '<p>no</p>';</script>",
        "<div><ul class='menu'><li>One<li>Two</ul><div>{}</div><form>Name <input></form></div>",
    ],
)
def test_only_the_article_is_kept(page):
    body = f"<p>{FIRST}</p>\n<p>Short &amp; <b>bo</b>ld\n  &eacute;.<p>{LAST}</p>"
    assert main_text(page.format(body)) == f"{FIRST} Short & bold é. {LAST}"


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=a>", ""])
def test_a_head_may_lack_its_end_tag(start):
    assert main_text(f"<html><head><title>T</title><meta name=a>\n{start}{FIRST}") == FIRST
    assert main_text(f"<html><title>T</title>{start}{FIRST}") == FIRST


@pytest.mark.parametrize(
    "page",
    [
        "<main><article><p>{0}<p>{0}</article><nav>Next</nav><article><p>{1}</article></main>",
        "<main><article><p>{0}<p>{0}<p>{0}</article><article>{1}</article></main>",
        "<div><div><p>{0}<p>{0}<p>{0}<p>{0}<p>{0}<p>{0}<p>{0}<p>{0}<p>{0}<p>{0}</div><div><p>{1}</div></div>",
    ],
)
def test_all_parts_of_a_split_text_are_kept(page):
    end = "The harbour closes at nine in the evening."
    text = main_text(f"<body><ul class=menu><li>Home</ul>{page.format(FIRST, end)}<footer>Imprint</footer>")
    assert text == " ".join([FIRST] * page.count("{0}") + [end])


@pytest.mark.parametrize(
    "page",
    [
        '<nav>Home</nav><article class="post category-search tag-social"><p>{0}<p>{1}</article>',
        '<ul class=menu><li>Home</ul><div class="post type-post category-newsletter"><p>{0}<p>{1}</div>',
        '<div class="page-with-sidebar"><article><p>{0}<p>{1}</article><div class=sidebar>More</div></div>',
        '<div class="layout-right-sidebar"><article><p>{0}<p>{1}</article><aside>More</aside></div>',
        "<form action=/><nav>Home</nav><input><article><p>{0}<p>{1}</article><footer>Imprint</footer></form>",
        "<form action=/><nav>Home</nav><div><p>{0}<p>{1}</div><footer>Imprint</footer></form>",
        '<div id="social"><main><p>{0}<p>{1}</main></div>',
        '<main><p>{0}<p>{1}</main><div class=related><article>Another story of some length</article></div>',
    ],
)
def test_names_and_frames_never_cost_the_article(page):
    assert main_text(f"<body>{page.format(FIRST, LAST)}") == f"{FIRST} {LAST}"


def test_deep_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div><b>x</i>" * depth + "</p>" * depth + "deep").endswith("deep")
        return time.process_time() - start

    assert seconds(40_000) < 20 * max(seconds(5_000), 0.02)


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (3, "u", "plain text"), (None, "u", "<p>"),
            (4, "u", "<div>" * 3000 + "deep"), (5, "u", "<p>" + "word " * 200_000), (6, "u", "<p>a<br>😀</p><!-- x")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = extract_pages(pages).collect()
    assert extract_pages(pages).columns == ["page_id", "url", "text", "n_chars"] and len(got) == len(rows)
    text = {r["page_id"]: r["text"] for r in got}
    assert text[1] == text[2] == text[None] == "" and text[3] == "plain text" and text[4] == "deep"
    assert len(text[5]) == 999_999 and text[6].startswith("a 😀")
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert extract_pages(pages.limit(0)).collect() == []
