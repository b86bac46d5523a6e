"""Test on synthetic pages that extraction keeps the full article and removes boilerplate."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from netcord.llm import queries
from netcord.llm.html_text import BlockRules, extract_main_text
from tests.llm.support import (
    collect_by_id,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

extract = BlockRules().extract
FIRST, SECOND, ASIDE = (generate_text(seed, 60) for seed in range(3))
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
KEYWORDS = (
    "cheap flights hotels rentals cruises tickets deals discounts vouchers offers sales"
)
MARKUP_FRAGMENTS = [
    *'<>&;/!-[]"= a#',
    "<p>",
    "</p>",
    "<li>",
    "<script>",
    "<![",
    "&#x",
    "<article>",
    "<tr>",
]


def test_classifies_blocks_without_semantic_tags():
    page = f"""{MENU}<div>Welcome, guest</div>{MENU}<h1>Title</h1><div>{FIRST}</div>
        <div>Short.</div><div>{SECOND}</div><p>The end.</p>{MENU}<div>{KEYWORDS}</div><p>© us</p>"""
    assert extract(page) == f"Title {FIRST} Short. {SECOND} The end."


def test_keeps_short_blocks_in_same_element_as_prose():
    page = f"""<div id=header><h1>Site</h1></div><div><p>Lead.<div class=ad>Buy</div><p>{FIRST}
        <ol><li>One<li>Two</ol></div><div><p>All rights reserved.</div>"""
    assert extract(page) == f"Lead. {FIRST} One Two"


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "around",
    [
        "<nav>{}</nav>",
        "<footer><p>{}</footer>",
        "<aside><article>{}</article></aside>",
        "<form><label>{}</label><input></form>",
        "<section id=comments><article><p>{}</p></article></section>",
        "<div class='box cookieNotice'><p>{}</p></div>",
        "<div class=ad-slot>{}</div>",
        "<span class=sponsored>{}</span>",
        "<cookie-banner><p>{}</p></cookie-banner>",
        "<div><h3>Comments</h3><div><h4>Ann</h4><p>{}</p></div></div>",
        "<div hidden>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>let end = '</p>'; // {}</script>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_around_article(container, around):
    boilerplate = around.format(ASIDE)
    page = f"{boilerplate}<{container} class=has-sidebar><p>{FIRST}</p>{boilerplate}<p>{SECOND}</{container}>"
    assert (
        extract(f"<header>{ASIDE}</header>{page}{boilerplate}") == f"{FIRST} {SECOND}"
    )


@pytest.mark.parametrize("frame", ["form id=page", "div class=content-sidebar-wrap"])
@pytest.mark.parametrize("container", ["article", "div"])
def test_extracts_article_inside_page_wrapper(frame, container):
    article = f"<{container}><h1>Title</h1><p>{FIRST}<p>{SECOND}</{container}>"
    page = f"Skip<{frame}><header><h1>Site</h1>{MENU}</header>{article}<aside>{ASIDE}</aside>"
    assert extract(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        "<form><h1>Sign in</h1><p>{}</form>",
        "<header><h1>Site</h1><nav>Home</nav><p>{}</header>",
        "<div class=masthead><h1>Site</h1><nav>Home</nav></div><footer>{}</footer>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert extract(page.format(ASIDE)) == ""


@pytest.mark.parametrize("heading", ["3 comments", "Kommentare (12)", "Leave a Reply"])
@pytest.mark.parametrize("container", ["article", "div", "body"])
def test_detects_reader_comments_by_heading(heading, container):
    page = f"<{container}><p>{FIRST}<p>The end.<h2>{heading}</h2><h3>Ann</h3><p>{ASIDE}"
    assert extract(page) == f"{FIRST} The end."


def test_keeps_article_section_about_comments():
    page = f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}<pre><span class=comment># note</span>"
    assert extract(page) == f"{FIRST} Comments {SECOND} # note"


def test_keeps_short_and_atypical_article_blocks_but_drops_link_lists():
    page = f"""<p>{ASIDE}<article><header><h1><a href=/x>Title</a></h1></header><p>{KEYWORDS}
        <p>See <a href=/y>this page</a>.<p>Yes.</p>{MENU}</article>"""
    assert extract(page) == f"{ASIDE} Title {KEYWORDS} See this page. Yes."
    assert (
        extract(page.removeprefix(f"<p>{ASIDE}"))
        == f"Title {KEYWORDS} See this page. Yes."
    )


@pytest.mark.parametrize("container", ["main", "div", "article"])
def test_prefers_main_article_over_teaser_card(container):
    teaser = "<article><h2><a href=/next>Next story</a></h2><p>Read on.</p></article>"
    article = (
        f"<{container}><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>The end.</{container}>"
    )
    assert extract(article + teaser) == extract(teaser + MENU + article)
    assert extract(article + teaser) == f"Title {FIRST} {SECOND} The end."


@pytest.mark.parametrize("container", ["main", "article"])
def test_keeps_prose_outside_semantic_container(container):
    page = f"<div><p>{FIRST}</div><{container}><p>{SECOND}</{container}>{MENU}<div>{ASIDE}</div>"
    assert extract(page) == f"{FIRST} {SECOND} {ASIDE}"


def test_applies_stop_word_heuristic_inside_article():
    sentence = "This is the last word on the matter, and it is as long as a list of keywords is."
    page = f"<article><h1>Title</h1>{MENU}<p>{FIRST}</p>{MENU}<p>{{}}</article>"
    assert extract(page.format(KEYWORDS)) == f"Title {FIRST}"
    assert extract(page.format(sentence)) == f"Title {FIRST} {sentence}"


def test_keeps_article_of_short_lines_alongside_other_prose():
    page = f"<article><h1>Poem</h1><p>One line,<p>and another.</article>{MENU}<div>{ASIDE}</div>"
    assert extract(page) == f"Poem One line, and another. {ASIDE}"


def test_handles_entities_whitespace_and_inline_tags():
    page = "<article><p> a&amp;b\n &lt;i&gt;&nbsp;&#233;<b>t</b>&eacute;<br>next &amp;amp;<p>last"
    assert extract(page) == "a&b <i> été next &amp; last"


@pytest.mark.parametrize(
    "tail", ['<a href="x', "<!-- x", "<script>a<b", "<a " * 99_999], ids=len
)
def test_truncated_page_does_not_leak_markup(tail):
    assert extract(f"<p title='a > b'>1 < 2<svg/> stays{tail}") == "1 < 2 stays"


def test_keeps_non_english_text():
    paragraph = "καλημέρα κόσμε " * 20
    assert (
        extract(f"{MENU}<p>{paragraph}<p>{paragraph}{MENU}") == (paragraph * 2).strip()
    )


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_normalizes_whitespace_in_malformed_markup(page):
    text = extract(page)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    large_page = "<div>" * 20_000 + f"<p>{FIRST}" * 5_000
    oversized_entity = "<p>a &#" + "9" * 5_000 + "; b"
    rows = [None, "", "<p></p>", "plain", "plain", large_page, oversized_entity]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, html string")
    texts = with_conflicting_columns(pages, "text").select(
        "page_id", extract_main_text("html")
    )
    expected = ["", "", "", "plain", "plain", " ".join([FIRST] * 5_000), "a � b"]
    assert [text for _, text in sorted(texts.collect())] == expected
    assert pages.limit(0).select(extract_main_text("html")).collect() == []


def test_extracts_exact_article_text_from_sample(spark, sample):
    result = queries.page_texts(spark, sample)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    actual = collect_by_id(result, "page_id")
    for page in read_table(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
