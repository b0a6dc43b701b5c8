"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm import queries
from patronlens.llm.html_extraction import extract_main_text, parse_main_text
from tests.llm.examples import add_conflicting_columns
from tests.support import assert_rows, get_data_dir, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The river rose in the night, as it does each spring, and by morning the lower meadow was one sheet of water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the bridge, the mill and two barns will need repairs before autumn."
NON_ARTICLE_TEXT = "This is not the article, but it is long, wordy, and full of commas, so that it could easily be taken for one."
MENU_HTML = (
    '<ul><li><a href="/a">The front page</a><li><a href="/b">All about us</a></ul>'
)
MARKUP_FRAGMENTS = "<p>|</p>|<div>|</div>|<li>|<td>|<tr>|<a href>|</a>|<svg>|<nav>|<h1>|<article>|<|<!|&|x|,|\n".split(
    "|"
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
POST_HTML = f"<div><b>Sam</b> 3 May</div><p>{NON_ARTICLE_TEXT}</p>"


def test_query_extracts_every_article(spark):
    data_dir, expected = get_data_dir("sf0.1"), []
    for page_id, url, page in rows_of(
        queries.read_corpus_table(spark, data_dir, "pages")
    ):
        fragments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.html_extraction(spark, data_dir), expected)


@pytest.mark.parametrize(
    "page",
    [
        BODY_HTML,
        f"<header><h1>Site</h1>{MENU_HTML}</header><article>{BODY_HTML}</article><aside><p>{NON_ARTICLE_TEXT}</aside><footer>{NON_ARTICLE_TEXT}",
        f"<div>{MENU_HTML}</div><div>{BODY_HTML}</div><div>Imprint</div>",
        f'<div id="x1"><p><a href="/">{NON_ARTICLE_TEXT}{NON_ARTICLE_TEXT}</a></div><div id="x2">{BODY_HTML}</div>',
        f'<div class="cookieBanner"><p>{NON_ARTICLE_TEXT}</div><div>{BODY_HTML}</div><div id="comments">{f"<p>{NON_ARTICLE_TEXT}" * 9}</div>',
        f'<main><article>{BODY_HTML}</article><section class="comments"><article><p>{NON_ARTICLE_TEXT}</article></section></main>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{NON_ARTICLE_TEXT}</div>{MENU_HTML}<form><p>{NON_ARTICLE_TEXT}</form><p>{SECOND_PARAGRAPH}</article>',
        f'<form><div class="has-sidebar"><main>{BODY_HTML}</main><div class="sidebar"><p>{NON_ARTICLE_TEXT}</div></div></form>',
        f"<div><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div><div>{MENU_HTML}</div></div>",
        f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section><p>{SECOND_PARAGRAPH}</section></article><p>Imprint",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>Imprint</table>",
        f"<div>{FIRST_PARAGRAPH}<br>\n<br>{SECOND_PARAGRAPH}</div>",
        f'<title>T</title><script>a="</p><p>{NON_ARTICLE_TEXT}"</script><!-- <p>{NON_ARTICLE_TEXT} -->{BODY_HTML}<p hidden>{NON_ARTICLE_TEXT}<![x[y]]>',
        f'<div class="page sidebar-left"><div class="content"><h1></h1>{BODY_HTML}</div><div id="sidebar">{NON_ARTICLE_TEXT}</div>',
        f'<article class="tag-social">{BODY_HTML}</article><article><h2>Teaser</h2><p>Read on</article>',
        f'<div class="post"><div class="post-header"><h1>{FIRST_PARAGRAPH}</h1></div><div class="post-body"><p>{SECOND_PARAGRAPH}</div></div>',
        f'<nav><a href="/a">Open<a href="/b">links</a></nav><p>{FIRST_PARAGRAPH}<pre><span class="comment">{SECOND_PARAGRAPH}</span></pre>',
        f'{BODY_HTML}&#{"9" * 5000};<a href="cut off',
        f"</p></div><div><p><b>{FIRST_PARAGRAPH}<br><p></i>{SECOND_PARAGRAPH}",
        f'<div class="layout sidebar-right">{BODY_HTML}</div><div>Imprint</div>',
        f'<div class="sponsored"><article>{BODY_HTML}</article></div><div><p>{NON_ARTICLE_TEXT}</div>',
        f'<div>{BODY_HTML}</div><div class="comment-list">{f"<p>{NON_ARTICLE_TEXT}" * 90}</div>',
        f'<div>{BODY_HTML}</div><div class="comment-list">{f"<article><p>{NON_ARTICLE_TEXT}</article>" * 9}</div>',
        f'<article>{BODY_HTML}{f"<div class=comment-item><p>{NON_ARTICLE_TEXT}</div>" * 3}</article>',
        f'<div class="cookie-bar"><p>{NON_ARTICLE_TEXT}</div>{BODY_HTML}<div class="site-footer"><p>{NON_ARTICLE_TEXT}</div>',
        f'<article>{BODY_HTML}<div><span class="ad-label">Buy now</span></div><p><a class="share">Tweet</a></article>',
        f"<ul><li hidden>{NON_ARTICLE_TEXT}<li>{FIRST_PARAGRAPH}<li style='display: none'><b>{NON_ARTICLE_TEXT}<li>{SECOND_PARAGRAPH}</ul>",
    ],
    ids=lambda page: re.sub(r"[^<>]{30,}|\W", "", page)[:50],
)
def test_extracts_main_text_across_layouts(page):
    assert parse_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "beside",
    [
        f'<div class="col-4"><h3>About</h3><p>{NON_ARTICLE_TEXT}</div>',
        f'<div><h3>90 Comments</h3>{f"<p>{NON_ARTICLE_TEXT}" * 90}</div>',
        f'<section><h2>Related articles:</h2>{f"<p>{NON_ARTICLE_TEXT}" * 9}</section>',
        f'<div>{f"<div>{POST_HTML}</div>" * 90}</div>',
        f'<div><h3>Stimmen</h3><ol>{f"<li>{POST_HTML}" * 90}</ol></div>',
    ],
    ids=[
        "grid column",
        "counted comments",
        "related articles",
        "thread",
        "listed thread",
    ],
)
def test_removes_boilerplate_without_css_class_hints(beside):
    assert (
        parse_main_text(
            f'<div class="col-8"><h1>Flood</h1>{BODY_HTML * 5}</div>{beside}'
        )
        == "Flood" + f"\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}" * 5
    )


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU_HTML}<div><h1>Comments</h1>{BODY_HTML}<p>{NON_ARTICLE_TEXT}</div>",
        f"<div><h1>Flood</h1>{BODY_HTML}<section><h2>Comments by the mayor</h2><p>{NON_ARTICLE_TEXT}</section></div>",
        f'<div><h1>Flood</h1>{BODY_HTML}<div>{f"<div>{POST_HTML}</div>" * 2}</div></div>',
        f'<article><div><h1>Flood</h1>{BODY_HTML}</div><ol>{f"<li>{POST_HTML}" * 3}</ol></article>',
        f'<div><h1>Forum</h1></div><div><div>{POST_HTML}{BODY_HTML}</div>{f"<div>{POST_HTML}</div>" * 3}</div>',
        f'<div><h1>Site</h1><p>News for all.</div><div>{BODY_HTML}{f"<div>{POST_HTML}</div>" * 2}</div>',
        f'<header><h1>Site</h1><p>{SECOND_PARAGRAPH}</header><div><div>{POST_HTML}{BODY_HTML}</div>{f"<div>{POST_HTML}</div>" * 3}</div>',
        f'<div><h1>Site</h1><p>{SECOND_PARAGRAPH}</div><article>{BODY_HTML}<ol>{f"<li>{POST_HTML}" * 3}</ol></article>',
    ],
    ids=[
        "title",
        "section",
        "interview",
        "steps",
        "forum",
        "motto",
        "long motto",
        "article after a motto",
    ],
)
def test_preserves_articles_that_resemble_boilerplate(page):
    assert {FIRST_PARAGRAPH, SECOND_PARAGRAPH, NON_ARTICLE_TEXT} <= set(
        parse_main_text(page).split("\n")
    )


@pytest.mark.parametrize(
    "beside",
    ["", f'<div class="sidebar"><p>{NON_ARTICLE_TEXT}</div><p>Imprint'],
    ids=["alone", "furnished"],
)
@pytest.mark.parametrize(
    "page",
    [
        f'<div class="site sticky-header"><main><article><h1>Flood</h1>{BODY_HTML}</article></main></div>',
        f'<div class="layout sidebar-right"><article><h2>Flood</h2>{BODY_HTML}</article></div>',
        f'<form id="aspnetForm"><article><h2>Flood</h2>{BODY_HTML}</article></form>',
        f"<article><h1>Flood</h1><p hidden>x<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        f'<h1>Flood</h1><article class="post comments-open">{BODY_HTML}</article>',
        f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<section id="market-share"><p>{SECOND_PARAGRAPH}</section></article>',
        f'<article><section id="social-impact"><h2 id="social-cost">Flood</h2><p>{FIRST_PARAGRAPH}</section><p>{SECOND_PARAGRAPH}</article>',
        f'<article><h1>Flood</h1>{BODY_HTML.replace("each spring", "<span class=share-price>each spring</span>")}</article>',
    ],
    ids=[
        "header",
        "sidebar",
        "form",
        "hidden paragraph",
        "comments",
        "share",
        "social",
        "inline",
    ],
)
def test_single_boilerplate_keyword_does_not_drop_article_text(page, beside):
    assert (
        parse_main_text(page + beside)
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        parse_main_text(
            f'<div class="ad">{NON_ARTICLE_TEXT}</div><div id="comments">{f"<p>{NON_ARTICLE_TEXT}" * 30}</div>'
        )
        == ""
    )


def test_preserves_short_section_next_to_long_section():
    assert parse_main_text(
        f"<div><section>{BODY_HTML * 20}</section><section><p>End.</section></div>"
    ).endswith(f"{SECOND_PARAGRAPH}\nEnd.")


def test_preserves_all_article_blocks():
    page = """<article><header><h1>Caf&eacute;  &amp;\n bar</h1></header><p>A <a href=x>li<b>nk</b></a>,<br>&#x1F600;
        &lt;b&gt;<ul><li>one<li>two<ol><li>three</ol></ul>loose<blockquote><p>Said.</blockquote><pre> a\n b</pre>
        <table><tr><th>k<td>v</table><p><a href=y>Source</a></article>"""
    blocks = [
        "Café & bar",
        "A link, 😀 <b>",
        "one",
        "two",
        "three",
        "loose",
        "Said.",
        "a b",
        "k",
        "v",
        "Source",
    ]
    assert parse_main_text(page).split("\n") == blocks


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = parse_main_text(" ".join(fragments))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows(frame):
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", f"<nav>{NON_ARTICLE_TEXT}</nav>{MENU_HTML}", ""),
        (3, "u", "plain 👍", "plain 👍"),
        (3, "u", "plain 👍", "plain 👍"),
        (4, "u", "<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            5,
            "u",
            f"<p>{FIRST_PARAGRAPH}" * 20_000,
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
    ]
    actual_df = extract_main_text(
        add_conflicting_columns(
            frame([case[:3] for case in cases], PAGES_SCHEMA)
        ).selectExpr("*", "1 AS text")
    )
    assert_rows(
        actual_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert extract_main_text(frame([], PAGES_SCHEMA)).isEmpty()
