"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from demandgrid.llm import queries
from demandgrid.llm.corpus import Corpus
from demandgrid.llm.dom import match_trees, parse_html, build_tree_shape
from demandgrid.llm.html_extraction import (
    apply_wrappers,
    extract_main_text,
    induce_wrappers,
)
from tests.llm.made_up import documents, sort_nulls_first, generate_text
from tests.support import collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article(seed: int, num_paragraphs: int = 3) -> list[str]:
    return [
        generate_text(("title", seed), 4),
        *(generate_text((seed, n), 30) for n in range(num_paragraphs)),
    ]


def make_unlabelled_page(seed: int, blocks: list[str], banner: str = "") -> str:
    """Build a page with no semantic tags or class names that identify the article."""
    body = f"<h1>{blocks[0]}</h1><div>Posted by our staff</div>" + "".join(
        f"<p>{block}" for block in blocks[1:]
    )
    return (
        f"<title>{blocks[0]}</title>{banner}<div class=k1>Welcome to the site</div><div class=k2>"
        f"<div class=k3>{body}<p>Support us today.</div><div class=k4><p>{generate_text(('teaser', seed), 25)}</div></div>"
        f"<div class=k5>{generate_text('terms of use', 300)}</div>"
    )


def test_wrapper_removes_boilerplate_and_sidebars(spark):
    articles = (
        [make_article(n, 1 + n) for n in range(6)]
        + [["Short", "Brief."]]
        + [make_article(0, 1)] * 40
    )
    banners = ["", "<div class=flash>Only today</div>"]
    pages = [
        make_unlabelled_page(n, blocks, banners[n == 3])
        for n, blocks in enumerate(articles)
    ]
    rows = [(n, f"https://A.example/{n}", page) for n, page in enumerate(pages)]
    actual = collect_sorted(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    assert actual == [(n, "\n".join(blocks)) for n, blocks in enumerate(articles)]


def test_wrapper_applies_only_to_new_pages_from_same_host(spark):
    training_pages = [
        (n, f"http://a.example/{n}", make_unlabelled_page(n, make_article(n)))
        for n in range(4)
    ]
    new_pages = [
        (n, url, make_unlabelled_page(9, make_article(9)))
        for n, url in enumerate(["//me@a.example:80/", "//b.example"])
    ]
    wrappers = induce_wrappers(documents(spark, training_pages, PAGES_SCHEMA))
    same_host_row, other_host_row = collect_sorted(
        apply_wrappers(
            documents(spark, new_pages, PAGES_SCHEMA), wrappers, max_broadcast_bytes=0
        )
    )
    assert same_host_row[2] == "\n".join(make_article(9)) != other_host_row[2]


EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    "<nav><a href=/>Home</a></nav><script>'</p>'</script><style>p{}</style><!-- <p>no -->": "",
    "<p>One <b>bo</b>ld&nbsp;&#233;&lt;p&gt;\n word<br>Two<p title='a>b'>Three<p": "One bold é<p> word\nTwo\nThree",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me</header><p>Text <button>Like</button>"
    "<div class='ad-slot'>Buy</div><ul><li>a<li>b</ul><p hidden>x</p><form><p>Mail</form></article><aside>More</aside>"
    f"<section id=userComments><p>{generate_text('comment')}</section><footer>Legal</footer>": "Title\nText\na\nb",
    "<form><div class=has-sidebar><h1>Title</h1><p>All of the text</p></div></form>": "Title\nAll of the text",
    f"<h1>Title</h1><div><p>{generate_text(1)}</div><div><a>1</a> <a>2</a> <a>3</a></div>": f"Title\n{generate_text(1)}",
    "<p>An <svg><path d=1><text>icon</svg> and <select><option>a choice</select> amid text": "An and amid text",
    "<div><b>" * 3_000 + "deep": "deep",
    f"<p>&#{'9' * 5_000};": "�",
    "<article>" + "<p>many" * 20_000: "\n".join(["many"] * 20_000),
}


def test_extracts_text_from_standalone_and_malformed_pages(spark):
    urls = [
        None,
        "",
        "no url",
        *(f"https://host{n}.example" for n in range(len(EXPECTED_TEXT_BY_HTML))),
    ]
    rows = [
        (n or None, url, markup)
        for n, (url, markup) in enumerate(zip(urls, EXPECTED_TEXT_BY_HTML))
    ]
    rows += rows[-4:-2]
    expected = sort_nulls_first(
        (page_id, url, EXPECTED_TEXT_BY_HTML[markup]) for page_id, url, markup in rows
    )
    assert (
        collect_sorted(extract_main_text(documents(spark, rows, PAGES_SCHEMA)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("left", "right", "partners"),
    [
        ("<div id=a>x</div><div id=b>x</div>", "<div id=b>y</div>", {1: 0}),
        (
            "<h1>x</h1><div><p>x<ul><li>x</ul></div>",
            "<div><p>y<ul><li>y</ul></div><h1>y</h1>",
            {1: 0},
        ),
        ("<p>x<p>x<p>x<h2>x</h2>", "<pre>y</pre><p>y<h2>y</h2>", {0: 1, 1: 2}),
    ],
    ids=["by name", "heaviest in order", "repeats folded"],
)
def test_tree_matching(left, right, partners):
    _, alignment = match_trees(
        build_tree_shape(parse_html(left)[0]), build_tree_shape(parse_html(right)[0])
    )
    assert {
        left_index: right_index for left_index, (right_index, _) in alignment.items()
    } == partners


def test_query_extracts_articles_from_sample_pages(spark, sample_tables):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (n, extract_article_text(markup))
        for n, markup in collect_sorted(
            Corpus(spark, sample_tables).pages, "page_id", "html"
        )
    ]
    actual = collect_sorted(
        queries.main_text_of_pages(spark, sample_tables), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]
