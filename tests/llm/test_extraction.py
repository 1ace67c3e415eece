"""Tests for main-text extraction on synthetic HTML pages."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from surgecast.llm.extraction import (
    max_sum_subarray,
    extract_main_text,
    learn_weights,
    extract_page_text,
)
from tests.llm.corpus import collect_tuples

ARTICLE_TEXT = "The river rose all night and by morning the lower town was under water."
FILLER_TEXT = "what a long and entirely pointless remark " * 20
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    assert sum(scores[i] for i in max_sum_subarray(scores)) == max(sums)


def test_max_sum_subarray_returns_first_range_on_tie():
    assert max_sum_subarray([2, -9, 2]) == range(0, 1)


@pytest.mark.parametrize(
    "page",
    [
        "<title>T</title><script>'</p>'</script><nav>{menu}</nav><article>{body}</article>",
        "<div class=ad>{chatter}</div><article>{body}</article><footer>{chatter}</footer>",
        "<main>{body}<section id='comments'><article>{chatter}</article></section></main>",
        "<article>{body}<article>{chatter}</article><form><p>{chatter}</form></article>",
        "<div>{menu}</div><div><div>{body}</div></div><div>{menu}<span>Imprint</span></div>",
        "<body class='sidebar'><form><div class='with-sidebar'>{body}</div><aside>{chatter}",
        "<header><h1>Site</h1></header><p hidden>{chatter}</p><!-- <p>no --><div>{body}</div>",
        "<article><a href='a>b'>Teaser of another story</a></article><article>{body}</article>",
    ],
)
def test_extracts_article_across_layouts(page):
    body = f"<h1>Flood</h1><p>{ARTICLE_TEXT}<div class='ad-slot'>Buy now</div><p>{ARTICLE_TEXT}</p><p>End.</p>"
    html = page.format(menu=MENU_HTML, body=body, chatter=FILLER_TEXT)
    assert (
        extract_page_text(html, {})
        == f"Flood\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}\n\nEnd."
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div><h1>Flood</h1><p>{story}</p></div><div><ul>{teasers}</ul></div>",
        "<article><h1>Flood</h1><ul>{teasers}</ul><p>{story}</p></article>",
        "<p><a>Home</a> | <a>News</a> | <a>Town</a></p><h1>Flood</h1><p>{story}</p>",
        "<article><ul>{teasers}</ul><h1><a href='/flood'>Flood</a></h1><p>{story}</p></article>",
        "<header><h1>Site</h1></header><main><header><h1>Flood</h1></header><p>{story}</main>",
        "<main><div class='post-header'><h2>Flood</h2></div><p>{story}</p></main>",
        "<article><h2 id='flood-alert'>Flood</h2><p>{story}</p></article>",
    ],
)
def test_removes_unlabelled_link_lists_and_keeps_headlines(page):
    teasers = (
        "<li><a href='/x'>Ten things that you never knew about the river</a></li>" * 8
    )
    assert (
        extract_page_text(page.format(story=ARTICLE_TEXT, teasers=teasers), {})
        == f"Flood\n\n{ARTICLE_TEXT}"
    )


def test_keeps_inline_and_unclosed_links():
    html = (
        "<article><p>See <a>one</a>, <a>two</a>, <a>three</a>."
        + f"<p><a name=x>{ARTICLE_TEXT}" * 3
    )
    assert extract_page_text(html, {}) == "\n\n".join(
        ["See one, two, three.", ARTICLE_TEXT, ARTICLE_TEXT, ARTICLE_TEXT]
    )


def test_decodes_html_entities_and_normalizes_whitespace():
    html = "<article><p> a\n&amp;\t<b>b</b>c<br>&#x1F600; 1 < 2 </p><ul><li>x<li>&lt;y&gt;</ul>"
    assert extract_page_text(html, {}) == "a & bc 😀 1 < 2\n\nx\n\n<y>"


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</b>", "<!--", "<a x='", "<script>", "<"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000 + "&#" + "9" * 5000, {})
    assert time.process_time() - start_time < 10


def test_learns_weights_from_labelled_pages(spark):
    page = f"<p>{ARTICLE_TEXT}</p><aside>A note that belongs to the story on this site.</aside>"
    expected = f"{ARTICLE_TEXT}\n\nA note that belongs to the story on this site."
    labelled = spark.createDataFrame(
        [(page, expected)] * 100, "html string, article string"
    )
    assert extract_page_text(page, {}) == ARTICLE_TEXT
    assert (
        extract_page_text(page, learn_weights(labelled, article_col="article"))
        == expected
    )


def test_handles_edge_case_pages(spark):
    regular_page = f"<nav>{MENU_HTML}</nav><article><p>{ARTICLE_TEXT}</article>"
    long_page = "<article>" + f"<p>{ARTICLE_TEXT}" * 20_000
    rows = [
        (1, regular_page),
        (1, regular_page),
        (2, None),
        (3, ""),
        (None, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
    ]
    pages = spark.createDataFrame(
        [(*r, "old") for r in rows], "id long, html string, text string"
    )
    extracted = extract_main_text(pages, learn_weights(pages))
    expected = [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "",
        "",
        "\n\n".join([ARTICLE_TEXT] * 20_000),
    ]
    assert extracted.columns == pages.columns
    assert [text for (text,) in collect_tuples(extracted, "text")] == expected
    assert extract_main_text(pages.limit(0), learn_weights(pages.limit(0))).isEmpty()
