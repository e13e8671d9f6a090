"""Tests for main-text extraction. The pages are synthetic, and several are deliberately malformed."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import pytest

from chargelens.llm import jobs
from chargelens.llm.html_text import extract_main_text, extract_page_text
from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_df, with_conflicting_columns

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)

FIRST_PARAGRAPH = (
    "The river rose, and by morning the bridge was closed. Nobody, it seems, was hurt."
)
SECOND_PARAGRAPH = "Repairs will take a week, perhaps two. Until then, a ferry runs hourly from the pier."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Next</h2><ul><li>One<li>Two</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = "\n".join(
    ["Flood", FIRST_PARAGRAPH, "Next", "One", "Two", SECOND_PARAGRAPH]
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}.</a></li>' for n in range(20)
)
COMMENT_HTML = (
    "<p>I disagree, strongly, and I will say why at length. Again and again, if need be.</p>"
    * 9
)


@pytest.mark.parametrize(
    "html",
    [
        f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Flood</h1></header><div class="entry">{BODY_HTML}
        <div class="ad-slot">Buy now, pay later.</div></div><footer>Filed, today.</footer>
        <section id="readerComments">{COMMENT_HTML}</section></article><aside>{COMMENT_HTML}</aside></main>""",
        f"""<div class="a"><ul>{LINKS_HTML}</ul></div><div class="b">We use biscuits.</div>
        <div class="c"><div class="d"><h1>Flood</h1></div><div class="e">{BODY_HTML}</div></div>
        <div class="f"><p>All rights reserved.</p></div>""",
        f"""<body class="sidebar"><form><div class="has-sidebar"><main><h1>Flood</h1>{BODY_HTML}
        <form><p>Sign up, please.</p><textarea><p>x</textarea></form>
        <p hidden>Hidden.</p><div style="DISPLAY: none"><p>Hidden.</p></div></main></div></form>""",
        f"""<table><tr><td class="l"><ul>{LINKS_HTML}</ul><td class="r"><H1><a href="/">Flood</a></H1>
        {BODY_HTML}</span></div><!-- <p>No.</p> --><script>"<p>No."</script>""",
        f"""<div class="content-sidebar-wrap"><div id="story"><article><h1 id="notice">Flood</h1>
        {BODY_HTML}</article></div><div id="comments"><article>{COMMENT_HTML}</article></div></div>""",
        f"""<div class="c1"><h1>Site</h1></div><div class="c2"><h1>Flood</h1>{BODY_HTML}</div>
        <div class="c3"><h3>Your say</h3><div>{COMMENT_HTML}</div></div>""",
        f"<div><p>Biscuits? Accept.</div><div><h1>Flood</h1>{BODY_HTML}</div><div><p>The end.</div>",
    ],
    ids=["semantic", "unnamed", "framed", "broken", "wrapped", "numbered", "bare"],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_page_text(html) == ARTICLE_TEXT


def test_handles_inline_markup_entities_and_whitespace():
    html = "<p> un<b>break</b>able &amp;amp; &lt;p&gt;\n\t&#x1F600;&nbsp;a"
    html += "<br>b<br> <br>c<p><i>d<p>e"
    assert extract_page_text(html) == "unbreakable &amp; <p> 😀 a b\nc\nd\ne"


def test_sample_pages_match_reference(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir).collect(), expected)


def test_handles_edge_case_rows(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav><article></article><footer>The end.</footer>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<![odd]><?pi?><p>cut <a href=": "cut",
        "open" + "<a " * 50_000: "open",
        f"<p title='a > b'>&#{'9' * 5000};<!-- <p>never closed": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST_PARAGRAPH}" * 30_000: "\n".join([FIRST_PARAGRAPH] * 30_000),
    }
    rows = [
        {"page_id": None, "html": html, "text": "given"} for html in expected_by_html
    ] * 2
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA))
    ).select("text", "path")
    assert_same_rows(
        result_df.collect(), [(text, "given") for text in expected_by_html.values()] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []
