"""Tests for HTML main text extraction. All pages, comments and malformed markup are synthetic."""

import math

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.html_text import composite_density, extract_main_text, main_text
from tests.llm.corpus import (
    make_df,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 45),
    generate_text(3, 30),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(9))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(n, 90)}</p></div>'
    for n in range(20, 26)
)
HTML_FRAGMENTS = (
    "< > </ <![ ]]> <!-- &# x <p> </p> <a> <li> <td> <svg/> <div> </div>".split()
)
HTML_FRAGMENTS += "<header> <h1> </h1> <article>".split()


def render_paragraphs(blocks):
    return "".join(f"<p>{block}</p>" for block in blocks)


ARTICLE_HTML = HEADLINE + render_paragraphs(BLOCKS[1:])
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}"
    f"</article></main><aside>{render_paragraphs([generate_text(9, 300)])}</aside><footer>© Site</footer>",
    "no hints at all": f"<div>{LINKS}</div><div>{generate_text(8, 25)}</div><div><div>{ARTICLE_HTML}</div>"
    f'<div><h3>More</h3>{LINKS}</div></div><div>{generate_text(7, 12)} <a href="/">Home</a></div>',
    "comments longer than the text": f'<div class="post">{ARTICLE_HTML}</div>'
    f'<div id="commentList">{COMMENTS}</div>',
    "unmarked comments": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>Talk</h3>{COMMENTS}</div>",
    "unmarked comments after an article": f"<article>{ARTICLE_HTML}</article><section>{COMMENTS}</section>",
    "a layout table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{generate_text(6, 9)}{LINKS}</table>",
    "a form around the page": f'<form><div class="top-nav">{LINKS}</div><div>{ARTICLE_HTML}</div></form>',
    "a wrapper named for its sidebar": f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div></div>',
    "furniture within the article": f"<article><header>{HEADLINE}<span>By me</span></header>"
    f'{render_paragraphs(BLOCKS[1:3])}<div class="ad-slot">Buy now</div><p hidden>No</p><script>a="</p>"'
    f"</script><form><label>Mail</label></form>{render_paragraphs(BLOCKS[3:])}"
    f"<div>{LINKS}</div></article>",
    "sections": f"<div>{LINKS}</div><div>{HEADLINE}<section>{render_paragraphs(BLOCKS[1:4])}</section>"
    f"<section>{render_paragraphs(BLOCKS[4:])}</section></div>",
    "an interrupted text": f'<div>{LINKS}</div><div class="one">{HEADLINE}{render_paragraphs(BLOCKS[1:3])}'
    f'</div><div>{LINKS}</div><div class="two">{render_paragraphs(BLOCKS[3:])}</div>',
    "a headline above the text": f"<div>{LINKS}</div><div><div>{HEADLINE}</div><div><div>"
    f"{render_paragraphs(BLOCKS[1:])}</div></div></div>",
    "divisions as paragraphs": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "line breaks only": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div>",
    "a list and a quotation": f"<div>{LINKS}</div><div>{HEADLINE}<ul><li>{BLOCKS[1]}<li>{BLOCKS[2]}"
    f"<li>{BLOCKS[3]}</ul><blockquote>{BLOCKS[4]}</blockquote></div>",
    "a site header in a frame": f"<div><header><h1>Site</h1></header><div><h2>{BLOCKS[0]}</h2>"
    f"{render_paragraphs(BLOCKS[1:])}</div><footer>© Site</footer></div>",
    "a site header and a post header": f"<div><header><h1>Site</h1></header><div><header>{HEADLINE}"
    f"<i>By me</i></header>{render_paragraphs(BLOCKS[1:])}</div></div>",
    "a frame named for its sidebar": f'<div class="content-sidebar-wrap"><div><h2>{BLOCKS[0]}</h2>'
    f'{render_paragraphs(BLOCKS[1:])}</div><div class="sidebar">{generate_text(6, 50)}</div></div>',
    "tags left open": f"<nav>{LINKS}</nav><div>{HEADLINE}<p><b>"
    + "<p>".join(BLOCKS[1:]),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>"
    )
    assert extract_main_text(head + LAYOUTS[layout]).split("\n") == BLOCKS


def test_prefers_short_article_over_longer_unmarked_notices_and_comments():
    notices = "".join(f"<div>{generate_text(n, 30)}</div>" for n in range(2))
    comments = "".join(f"<p><b>reader</b> {generate_text(n, 60)}</p>" for n in range(9))
    page = f"<div>{LINKS}</div>{notices}<div>{HEADLINE}<p>{BLOCKS[4]}</div><div>{comments}</div>"
    assert extract_main_text(page).split("\n") == [BLOCKS[0], BLOCKS[4]]


def test_decodes_entities_and_collapses_whitespace():
    html = "<p> R&amp;D&nbsp;&#8364;&#x35;\n\t<i>in</i>line &lt;b&gt; <!--x--><a href>link</a></p>"
    assert extract_main_text(html) == "R&D €5 inline <b> link"


def test_composite_density_matches_formula_and_decreases_with_links():
    expected = (
        200
        / 4
        * math.log(200 / 20 * 4 / 2)
        / math.log(math.log(200 / 180 * 20 + 50 + math.e))
    )
    assert composite_density(200, 20, 4, 2, 0.25) == pytest.approx(expected)
    assert (
        composite_density(200, 200, 4, 4, 0.25)
        == 0
        < expected
        < composite_density(200, 0, 4, 0, 0.25)
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_always_returns_string(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_text(4, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, "<div>" * 20_000 + "deep"),
    ]
    rows += [
        (5, f"<p>{long_text}"),
        (6, "&#" + "9" * 5000),
        (None, "bare"),
        (None, "bare"),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, rows, page_id=pa.int64(), html=pa.string())
    )
    texts = [
        text
        for _, text in collect_sorted(pages_df.select("page_id", main_text("html")))
    ]
    assert texts == [
        "",
        "",
        "",
        "deep",
        long_text,
        "\N{REPLACEMENT CHARACTER}",
        "bare",
        "bare",
    ]
    assert pages_df.filter("page_id < 0").select(main_text("html")).collect() == []
