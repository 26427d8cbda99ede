"""Test main-text extraction on handwritten pages, and the minimum cut against exhaustive search."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import html_extraction, queries
from tallymill.llm.min_cut import find_source_side
from tallymill.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support import sample_dir

# These pages and their reader comments are synthetic test data.
FIRST_PARAGRAPH = "The river rose through the night and by morning had covered the lower meadows and the road."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, and the ferry stayed at its mooring until the water fell."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)

PAGES = {
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article><header><h1>Flood</h1></header>{ARTICLE_HTML}"
    f'<div class="ad-slot">{FIRST_PARAGRAPH}</div><aside>{SECOND_PARAGRAPH}</aside><form><p>Join us.</p><button>Go</button></form>'
    f'{MENU_HTML}</article><section id="comments"><article>{ARTICLE_HTML}</article></section><footer>x</footer>': f"Flood {ARTICLE_TEXT}",
    f"<div>{MENU_HTML}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Oh<p>{SECOND_PARAGRAPH}</div><div>&copy; 2020</div>": (
        f"Flood {FIRST_PARAGRAPH} Oh {SECOND_PARAGRAPH}"
    ),
    f'<div class="cookie-notice">{FIRST_PARAGRAPH}</div><div id="content">{ARTICLE_HTML}</div><div class="sidebar">{ARTICLE_HTML}</div>': ARTICLE_TEXT,
    f'<body class="sidebar"><form><div class="has-comments"><main>{ARTICLE_HTML}</main></div></form>': ARTICLE_TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}</table>": ARTICLE_TEXT,
    "<article><ul><li>one<li>two</ul><table><tr><td>1<td>2</table><pre>a\n  b</pre></article>": "one two 1 2 a b",
    f'{MENU_HTML}<div class="post"><ul><li>eggs<li>milk<li>salt</ul></div><div>Print</div>': "eggs milk salt",
    "<ARTICLE><p>un<b>bro</b>ken &amp;lt; &#233;&#x41;&nbsp;1 < 2<br>next</ARTICLE>": "unbroken &lt; éA 1 < 2 next",
    '<article><p title="a>b">x<script>"</p><p>no"</script><!-- <p>no --><style>p{}</style>y</p></i>': "xy",
    '<article><p>x <span hidden>no</span><span style="display: none">no</span><svg><text>no</text></svg>y': "x y",
    '<article><p>before<span class="advert">buy now</span>after<p><a href="/x">a link</a><p>cut <a href="/': (
        "before after a link cut"
    ),
    "<article>&#"
    + "0" * 5000
    + "65; &#"
    + "9" * 5000
    + "; <![odd]> <?odd?></article>": "A �",
    "<title>Only a title</title><script>never closed <p>no": "",
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "": "",
}


@pytest.fixture(scope="module")
def learned(spark):
    return html_extraction.train_classifier(
        read_corpus_table(spark, sample_dir("sf0.01"), "pages"), sample_pages=100
    )


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_extracts_main_text_with_prior_and_learned_weights(page, learned):
    assert html_extraction.extract_main_text(page) == PAGES[page]
    assert html_extraction.extract_main_text(page, learned) == PAGES[page]


def test_min_cut_removes_only_boilerplate_inside_main_region():
    def extract_with(block):
        return html_extraction.extract_main_text(
            f"<main><p>{FIRST_PARAGRAPH}</p>{block}<p>{SECOND_PARAGRAPH}</p></main>"
        )

    assert (
        extract_with("<p>Advertisement</p>")
        == extract_with("<div>We use cookies to improve this site.</div>")
        == ARTICLE_TEXT
    )
    content = "The ferry firm uses cookies to count its passengers."
    assert (
        extract_with(f"<p>{content}</p>")
        == f"{FIRST_PARAGRAPH} {content} {SECOND_PARAGRAPH}"
    )


def test_ambiguous_block_is_classified_by_its_neighbours():
    assert html_extraction.extract_main_text("<p>Oh</p>") == ""
    block = "<li>Free delivery on all orders this week."
    assert html_extraction.extract_main_text(block) != ""
    assert (
        html_extraction.extract_main_text(
            MENU_HTML.replace("</ul>", block) + MENU_HTML.removeprefix("<ul>")
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</b>", '<a b="', "<", "<p>Some text.", "<!--", "<script "],
)
def test_long_and_deeply_nested_pages_take_linear_time(piece):
    text = html_extraction.extract_main_text(f"<article>{ARTICLE_HTML}{piece * 30_000}")
    assert text.startswith(ARTICLE_TEXT) and text.count("Some text.") == 30_000 * (
        "text" in piece
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 6)), max_size=10
    ),
)
def test_min_cut_finds_minimum_cost_labelling(scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), sum(labels)

    assert tuple(find_source_side(scores, edges)) == min(
        product((False, True), repeat=6), key=cost
    )


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = with_clashing_columns(
        table(
            spark,
            "pages",
            [{}, {"html": ""}, {"html": ARTICLE_HTML}, {"html": ARTICLE_HTML}],
        )
    )
    rows = html_extraction.with_main_text(
        pages, html_extraction.train_classifier(pages)
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [("", 0)] * 2 + [
        (ARTICLE_TEXT, len(ARTICLE_TEXT))
    ] * 2
    assert_clashing_columns_preserved(rows)


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, learned):
    data_dir = sample_dir("sf0.01")
    rows = (
        queries.page_texts(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "pages"), "page_id")
        .collect()
    )
    n_matches = 0
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        non_semantic_html = re.sub("(</?)(article|nav|footer)>", r"\1div>", row.html)
        n_matches += (
            html_extraction.extract_main_text(non_semantic_html, learned) == row.text
        )
    assert n_matches > 0.9 * len(rows)
