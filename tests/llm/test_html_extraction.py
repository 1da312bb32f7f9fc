"""Tests for HTML extraction: max-subarray search, page layouts and held-out accuracy."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.llm import jobs
from fleetwatt.llm.html_extraction import (
    UNMARKED,
    TokenWeights,
    find_max_subarray,
    extract_text,
    fit_weights,
)
from fleetwatt.llm.markup import WORD_KINDS
from tests.llm.corpus import collect_by_id, make_documents_df, sample

# All pages in these tests are synthetic.
FIRST_PARAGRAPH = "The turbine was lifted into place on Monday after a week of strong wind and heavy rain."
SECOND_PARAGRAPH = "Engineers expect it to deliver its first power to the island before the end of the month."
BODY = f"<h1>New turbine</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
ARTICLE = f"New turbine\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nMore soon."
LINKS = "<ul>" + '<li><a href="/x">Some other section</a></li>' * 6 + "</ul>"
COMMENT_TEXT = (
    "I have been reading this site for years and I have quite a lot to say about it. "
    * 4
)


@pytest.fixture(scope="module")
def weights(spark, medium_data):
    return fit_weights(jobs.read(spark, medium_data, "pages").where("page_id % 2 = 0"))


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
        "<b>", ""
    )
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", article_html)
    )
    return "\n".join(block for block in blocks if block)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    indices = range(len(scores) + 1)
    start, stop = find_max_subarray(scores)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in indices for b in indices
    )


def test_word_scores_are_positive_and_tag_scores_are_not(weights):
    for side, kind in [*weights.counts, (UNMARKED, "unseen")]:
        assert (weights.score(side, kind) > 0) == (kind in WORD_KINDS)
    assert weights.score(UNMARKED, "p") > TokenWeights().score(UNMARKED, "p")
    assert weights.score(UNMARKED, "body") < TokenWeights().score(UNMARKED, "body")


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><div>Imprint</div>{LINKS}</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>(c) Example</table>",
        f"<div class='cookieNotice'>{COMMENT_TEXT}</div><div id=text>{BODY}</div><aside>{COMMENT_TEXT}",
        f"<main><article>{BODY}</article><div id=comments><article>{COMMENT_TEXT}</article></main>",
        f"<div>{COMMENT_TEXT}</div><article>{BODY}</article><article><p>A teaser for another story.",
        f"<main><article>{BODY}</article><article><p>{COMMENT_TEXT}</article><p>{COMMENT_TEXT}</main>",
        f"<body class='has-sidebar'><form><nav>{LINKS}<article>{BODY}</article></form>",
        "<article><header><h1>New turbine</h1></header>"
        f"<p>{FIRST_PARAGRAPH}<div class='ad-slot'>{COMMENT_TEXT}{LINKS}</div><p>{SECOND_PARAGRAPH}"
        f"<form><label>Your mail<input></form><p>More soon.<footer>Filed under wind</footer>",
        f"<SCRIPT>a='<p>{COMMENT_TEXT}'</SCRIPT><!--<p>{COMMENT_TEXT}--><div title='a > b'>{BODY}<a href=",
    ],
)
def test_extracts_article_from_varied_layouts(weights, page):
    assert weights.main_text(page) == ARTICLE
    assert TokenWeights().main_text(page) == ARTICLE


def test_excludes_unmarked_boilerplate_and_includes_second_section(weights):
    comment = "<div><p>What a lovely piece, thank you so much for writing all this down.</p></div>"
    sections = f"<div>{BODY * 4}</div><div>{BODY * 3}</div>"
    page = (
        f"<body>{comment}<div>{sections}</div><div><h3>Replies</h3>{comment * 8}</div>"
    )
    assert weights.main_text(page) == "\n".join([ARTICLE] * 7)


def test_handles_entities_whitespace_and_block_elements(weights):
    page = (
        "<article><h2> Fish &amp;\n chips </h2><p>un<b>broken</b> <a href=x>link</a>&#33; 1 < 2 "
        "&lt;p&gt; &amp;amp;<ul><li>one<li><a href=y>two</a></ul></article>"
    )
    assert (
        weights.main_text(page)
        == "Fish & chips\nunbroken link! 1 < 2 <p> &amp;\none\ntwo"
    )


@pytest.mark.parametrize(
    "junk", ["<", "<a ", "<div>", "</p>", "<a b='", "<!--", "&#" + "9" * 5000]
)
def test_parses_long_malformed_pages_in_linear_time(weights, junk):
    page = f"<article>{BODY}</article>" + junk * (200_000 // len(junk))
    assert weights.main_text(page) == ARTICLE


def test_extracts_held_out_pages_without_semantic_markup(weights, medium_data):
    pages = [
        page["html"] for page in sample(medium_data, "pages") if page["page_id"] % 2
    ]
    extracted_chars = expected_chars = matched_chars = 0
    for page in pages:
        unmarked_page = re.sub(
            r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page
        )
        extracted_lines = set(weights.main_text(unmarked_page).split("\n"))
        expected_lines = set(extract_article_text(page).split("\n"))
        extracted_chars += sum(map(len, extracted_lines))
        expected_chars += sum(map(len, expected_lines))
        matched_chars += sum(map(len, extracted_lines & expected_lines))
    assert (
        matched_chars / expected_chars > 0.99 and matched_chars / extracted_chars > 0.99
    )


def test_job_extracts_every_page(spark, medium_data):
    texts = collect_by_id(jobs.page_texts(spark, medium_data))
    for page in sample(medium_data, "pages"):
        article = extract_article_text(page["html"])
        assert texts.pop(page["page_id"])[1:] == (page["url"], article, len(article))
    assert not texts


def test_handles_edge_case_rows_and_empty_table(spark, empty_data):
    pages = make_documents_df(
        spark, [None, "", LINKS, "bare", "bare"], ids=[1, 2, None, 4, 4]
    )
    weights = fit_weights(pages, html_col="text", id_col="doc_id")
    texts = extract_text(pages, weights, html_col="text", keep=pages.columns)
    assert [row.text for row in texts.collect()] == ["", "", "", "bare", "bare"]
    assert jobs.page_texts(spark, empty_data).collect() == []
