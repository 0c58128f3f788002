"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from random import Random

import pytest

from ludolake.llm import queries
from ludolake.llm.extraction import extract_main_text, extract_page_text
from ludolake.llm.html_blocks import parse_blocks
from tests.compare import collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say the old dam held, although the spillway, built in 1920, needs repair soon."
THIRD_PARAGRAPH = "The council meets on Monday. It will hear from farmers, shop owners and the fire service."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Repairs</h2><p>{SECOND_PARAGRAPH}<ul><li>Sand<li>Pumps</ul><p>{THIRD_PARAGRAPH}"
BLOCKS = [
    "Flood",
    FIRST_PARAGRAPH,
    "Repairs",
    SECOND_PARAGRAPH,
    "Sand",
    "Pumps",
    THIRD_PARAGRAPH,
]
COMMENTS = (
    "<p>I disagree, strongly, with all of this. Really. And I have much more to say!"
    * 20
)

BODY = ARTICLE_HTML.removeprefix("<h1>Flood</h1>")
COMMENT_HTML = "<p>I disagree, strongly, with all of this. Really. And I have much more to say about it!"
COMMENT_THREAD = "".join(
    f"<div class=x><b>Reader {n}</b>{COMMENT_HTML}</div>" for n in range(12)
)
TEASERS = (
    f"<article><h3><a href=/next>Another story</a></h3>{COMMENT_HTML}</article>" * 6
)
WRAPPED_BLOCKS = "".join(f"<div class=w><p>{block}</div>" for block in BLOCKS[1:])

LAYOUTS = {
    "landmarks": f"""<title>Paper</title><header><h1>Paper</h1><nav>{MENU}</nav></header>
        <main><article>{ARTICLE_HTML}<aside>Read more, now.</aside><form>Your name, please.</form>
        </article><section id="comments"><article>{COMMENTS}</article></section></main>
        <footer>All rights reserved.</footer>""",
    "class names": f"""<div class="page has-sidebar"><div class="cookieNotice">We use cookies.</div>
        <div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy this, today!</div></div>
        <div class="sidebar"><p>About us, in brief.</p></div></div>
        <div class="comment-list">{COMMENTS}</div>""",
    "ratios alone": f"""<div class="a">{MENU}</div><div class="b">Half price today</div>
        <div class="c">{ARTICLE_HTML}</div><div class="d"><p>Contact us<p>Imprint</div>""",
    "tables": f"<table><tr><td class=l>{MENU}<td class=m>{ARTICLE_HTML}<td class=r>Sunny, 20</table>",
    "one big form": f"<form><div>{MENU}</div><div id=x>{ARTICLE_HTML}</div></form>",
    "wrapped title": f"""<article><header><h1><a href="/flood">Flood</a></h1></header>
        <div class="body">{BODY}</div></article>""",
    "grid": f"<div class=col-8>{ARTICLE_HTML}</div><div class=col-4><p>About us<h2>Archive</h2></div>",
    "numbered ids": f"<div id=c1>{MENU}</div><div id=c2>{ARTICLE_HTML}</div><div id=c3><p>Imprint</div>",
    "bare columns": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><p>Imprint<p>Contact</div>",
    "bare cells": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><p>Sunny, 20</table>",
    "unnamed comments": f"<div class=a>{ARTICLE_HTML}</div><div class=b><h3>Views</h3>{COMMENT_THREAD}</div>",
    "comments in main": f"<main><article>{ARTICLE_HTML}</article><section>{COMMENT_THREAD}</section></main>",
    "nested articles": f"<article>{ARTICLE_HTML}{COMMENT_THREAD.replace('div', 'article')}</article>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><section>{TEASERS}</section></main>",
    "topic classes": f'<article class="tag-social category-ads">{ARTICLE_HTML}</article>{COMMENTS}',
    "inline advert": f'<article>{ARTICLE_HTML}<span class="ad">Buy this, today!</span></article>',
    "link to another story": f"<article>{ARTICLE_HTML}<p><a href=/next>Read this next</a></article>",
    "custom element": f"<cookie-banner>{COMMENTS}</cookie-banner>{ARTICLE_HTML}",
    "unnamed notice": f"<div class=q>{COMMENT_HTML}</div><div class=a>{ARTICLE_HTML}</div>",
    "named anchor": f"<a name=top>{ARTICLE_HTML}",
    "post header": f"<div><div class=post-header><h1>Flood</h1></div><div>{BODY}</div></div>",
    "wrapped paragraphs": f"<div><h1>Flood</h1>{WRAPPED_BLOCKS}</div><div>{MENU}</div>",
    "sections": f"<h1>Flood</h1><section>{BODY.replace('<h2>', '</section><section><h2>')}",
    "split body": f"""<div class=p>{ARTICLE_HTML.removesuffix(f"<p>{THIRD_PARAGRAPH}")}</div>
        <div class=ad>Buy</div><div class=p><p>{THIRD_PARAGRAPH}</div>""",
    "site title": f"""<div class=t><h1>The Paper</h1><p>News, since 1920.</div><div>{MENU}</div>
        <div class=z><h2>Flood</h2>{BODY}</div><div class=k>{COMMENT_THREAD}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> Fish &amp;\n <b>ch</b>ips&#33; &lt;b&gt;<br>caf&eacute; ",
            "Fish & chips! <b> café",
        ),
        ('<script>a = "</p>no"</script><style>p {}</style><!-- no --><p>Yes.', "Yes."),
        ('<p hidden>No.<p>Yes.<span style="display: none">No.</span>', "Yes."),
        ("</div><![if x]><![odd]><p>Yes, 1 < 2.</b></p><a href=", "Yes, 1 < 2."),
        ("<div class=a>Same.</div><div class=b>Same.</div>", "Same.\n\nSame."),
        ("no markup", "no markup"),
        (f"<nav>{MENU}</nav><footer>Only furniture.</footer>", ""),
    ],
)
def test_decodes_markup_and_tolerates_malformed_html(page, text):
    assert extract_page_text(page) == text


def test_keeps_posts_when_page_has_no_article():
    assert (
        extract_page_text(f"<h1>Flood</h1><div>{COMMENT_THREAD}</div>").count(
            "I disagree"
        )
        == 12
    )


def test_sections_with_headings_are_not_treated_as_comments():
    sections = f"<section><h2>Repairs</h2><p>{SECOND_PARAGRAPH}</section>" * 3
    page = f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div>{sections}</div></article>"
    assert extract_page_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *["Repairs", SECOND_PARAGRAPH] * 3,
    ]


LEADS = {
    "bare": (f"<p>{FIRST_PARAGRAPH}</p>", [FIRST_PARAGRAPH]),
    "wrapped": (f"<div class=lead><p>{FIRST_PARAGRAPH}</div>", [FIRST_PARAGRAPH]),
    "short": ("<p>Wet night</p>", ["Wet night"]),
    "far from the body": (
        f"<p>{FIRST_PARAGRAPH}<h2>Needs</h2><ul><li>Sand</ul><h3>Steps</h3><ol><li>Pump</ol><h4>Dam</h4>",
        [FIRST_PARAGRAPH, "Needs", "Sand", "Steps", "Pump", "Dam"],
    ),
}


@pytest.mark.parametrize("wrapper", ["<main>{}</main>", "<div class=a>{}</div>", "{}"])
@pytest.mark.parametrize("lead", LEADS)
def test_keeps_surrounding_text_regardless_of_body_length(wrapper, lead):
    lead_html, lead_blocks = LEADS[lead]
    for num_paragraphs in (3, 40, 2_000):
        article = f"<h1>Flood</h1>{lead_html}<section>{f'<p>{SECOND_PARAGRAPH}' * num_paragraphs}</section><p>{THIRD_PARAGRAPH}"
        blocks = extract_page_text(wrapper.format(article)).split("\n\n")
        assert blocks == [
            "Flood",
            *lead_blocks,
            *[SECOND_PARAGRAPH] * num_paragraphs,
            THIRD_PARAGRAPH,
        ]


@pytest.mark.parametrize("wrapper", ["<div class=a>{}</div>", "{}"])
def test_removes_boilerplate_around_unwrapped_article(wrapper):
    article = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<section>{f'<p>{SECOND_PARAGRAPH}' * 40}</section>"
    footer = f"<div class=d>Imprint</div><div class=q>{COMMENT_HTML}</div>"
    page = wrapper.format(f"<div class=b>Half price today</div>{article}{footer}")
    assert extract_page_text(page).split("\n\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        *[SECOND_PARAGRAPH] * 40,
    ]


@pytest.mark.parametrize(
    "page",
    [
        "<main>{}</main>",
        "<div><h2>Flood</h2>{}</div>",
        "<div><h1>News</h1><h1>Flood</h1>{}</div>",
    ],
)
def test_long_article_without_unique_title_keeps_lead(page):
    text = extract_page_text(
        page.format(
            f"<p>{FIRST_PARAGRAPH}<section>{f'<p>{SECOND_PARAGRAPH}' * 60}</section>"
        )
    )
    assert text.split("\n\n")[-61:] == [FIRST_PARAGRAPH, *[SECOND_PARAGRAPH] * 60]


def test_random_html_yields_subsequence_of_visible_blocks():
    tags = "a article div footer h1 h2 header li main p script section span td x-ad".split()
    parts = [
        f"<{tag}{attrs}>"
        for tag in tags
        for attrs in ("", " href=x", " class=post-header")
    ]
    parts += [f"</{tag}>" for tag in tags] + [FIRST_PARAGRAPH, "Word"] * 10
    for seed in range(3_000):
        page = "".join(Random(seed).choices(parts, k=seed % 60))
        visible = iter(block.text for block in parse_blocks(page)[0])
        assert all(
            text in visible for text in extract_page_text(page).split("\n\n") if text
        ), page


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}" * 20_000).count(FIRST_PARAGRAPH)
        == 20_000
    )


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [(1, None, "old"), (2, "", None), *[(None, "<p>\U0001f600!", "old")] * 2]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    result_df = extract_main_text(pages_df)
    expected = [*[(None, "\U0001f600!", 2)] * 2, (1, "", 0), (2, "", 0)]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected
    assert_extra_columns_preserved(result_df, ())
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_from_every_sample_page(spark, sample_folder):
    pages_df = spark.read.parquet(f"{sample_folder}/pages.parquet")
    for row in (
        queries.main_texts(spark, sample_folder).join(pages_df, "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n\n".join(filter(None, blocks))
