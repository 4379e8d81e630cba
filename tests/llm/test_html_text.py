"""Tests for main-text extraction on synthetic HTML pages."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from headroom.llm.html_text import (
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.corpus import LONG_TEXT, generate_text

FIRST = generate_text(1)
SECOND = generate_text(2)
CHATTER = generate_text(3, 300)
MENU_HTML = "<ul>" + '<li><a href="/x">Some link</a>' * 8 + "</ul>"
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
HEADED = f"<h1>A headline</h1>{ARTICLE_HTML}"
REMARK = generate_text(4, 20)


def pages(spark, html_pages, known=None):
    rows = [(page_id, None, html, known, 0) for page_id, html in enumerate(html_pages)]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, text string, n_chars int"
    ).coalesce(2)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    max_sum = max(
        (
            sum(scores[start:stop])
            for start, stop in combinations(range(len(scores) + 1), 2)
        ),
        default=0,
    )
    assert sum(scores[find_best_region(scores)]) == max(max_sum, 0)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{CHATTER}</footer>",
        f'<main><article>{ARTICLE_HTML}</article><section id="comments"><article><p>{CHATTER}</article></section></main>',
        f'<article><p>{FIRST}</p><div class="ad-slot">{MENU_HTML * 3}Buy now</div><p>{SECOND}</p></article>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights reserved</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
        f'<form><div class="has-sidebar"><main>{ARTICLE_HTML}<form>Search</form></main><aside>{CHATTER}</aside></div></form>',
        f'<script>var t="</p>{CHATTER}";</script><!-- <p>{CHATTER} --><p hidden>{CHATTER}</p><ARTICLE>{ARTICLE_HTML}',
        f"<div>{CHATTER}</div><article>{ARTICLE_HTML}</article><div>{CHATTER}</div>",
    ],
    ids=[
        "semantic",
        "comments",
        "advert inside",
        "divs",
        "table",
        "wrapped",
        "unseen text",
        "text outside",
    ],
)
def test_removes_boilerplate(page):
    assert extract_page_text(page, {}) == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout-sidebar"><article>{HEADED}</article></div>',
        f'<article class="post comments-open">{HEADED}</article>',
        f'<div id="content-sidebar-wrap"><div>{HEADED}</div><div class="sidebar"><p>{REMARK}</p></div></div>',
        f"<nav>{MENU_HTML}<article>{HEADED}</article>",
        f"<form>{MENU_HTML}<div>{HEADED}</div></form>",
        f"<article>{HEADED}</article><section><article><p>{REMARK}</p></article></section>",
        f"<article>{HEADED}<section><article><p>{CHATTER}</p></article></section></article>",
        f'<article>{HEADED}<div class="adSlot">{REMARK}</div><div id="commentList"><p>{CHATTER}</p></div></article>',
        f'<body hidden><iframe src="x" /><article>{HEADED}<p aria-hidden="true">{REMARK}</p></article>',
        f"<header><h1>Site</h1><p>{CHATTER}</p></header><article>{HEADED}</article>",
    ],
    ids="layout state wrapper open-menu form teaser reply camel-case hidden wordy-header".split(),
)
def test_extracts_only_article_despite_misleading_markup(page):
    assert extract_page_text(page, {}) == f"A headline\n\n{FIRST}\n\n{SECOND}"


def test_handles_block_elements_entities_and_malformed_html():
    page = '<article><h1> A &amp;\n B </h1><p><b>un<i>bro</i>ken<br>1 < 2<p title="a>b">&#x1F600;&lt;p&gt;</span><p>'
    assert extract_page_text(page, {}) == "A & B\n\nunbroken 1 < 2\n\n😀<p>"
    assert extract_page_text("<p>a &#" + "9" * 5000 + ";", {}) == "a \ufffd"


def test_weights_fitted_on_labelled_pages_change_extracted_text(spark):
    items = [generate_text(n, 2) for n in range(12)]
    page = f"<p>{generate_text('teaser', 8)}</p>{MENU_HTML}<dl>{''.join(f'<dd>{item}</dd>' for item in items)}</dl>"
    weights = fit_weights(
        pages(spark, [page] * 40, known="\n".join(items)), main_text="text"
    )
    assert all(
        (score > 0) == feature.startswith("word") for feature, score in weights.items()
    )
    assert extract_page_text(page, {}) == generate_text("teaser", 8)
    assert extract_page_text(page, weights) == "\n\n".join(items)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "no markup": "no markup",
        "<div>" * 5000 + "deep" + "</b>" * 5000: "deep",
        f"<article><p>{LONG_TEXT}<p>End</article>": f"{LONG_TEXT}\n\nEnd",
    }
    pages_df = pages(spark, [*cases] * 2)
    rows = extract_main_text(pages_df, fit_weights(pages_df)).collect()
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in cases.values()
    ] * 2


def test_empty_input_yields_no_weights_or_rows(spark):
    assert fit_weights(pages(spark, [])) == {}
    assert extract_main_text(pages(spark, []), {}).count() == 0
