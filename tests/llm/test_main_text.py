"""Tests for main text extraction. All pages, including comments and notices, are synthetic."""

import html
import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.planning import get_physical_plan
from tillroll.llm.main_text import (
    ScoringSettings,
    select_article_blocks,
    extract_main_text,
)
from tillroll.llm.page_tree import parse_page
from tillroll.llm.queries import page_texts

LINKS = "".join(
    f'<li><a href="/{n}">Another page, number {n}, worth a visit</a>' for n in range(9)
)

# `{0}` is a headline, `{1}` and `{2}` are paragraphs, and `{x}` is boilerplate to be excluded.
LAYOUTS = {
    "by tags": """<header><h1>{x}</h1></header><nav><ul>{links}</ul></nav><main><article><header>
        <h1>{0}</h1><p>by someone</p></header>{1}<aside><p>{x}</aside>{2}<footer>{x}</footer>
        </article><section id=comments><article><p>{x}{x}<p>{x}{x}</article></section></main>""",
    "by classes": """<div class="cookie-notice">{x}</div><div class="page has-sidebar"><div
        id=sideBar-x class=widget><p>{x}</div><div class=post><h1>{0}</h1>{1}<div class="AdSlot">
        {x}</div>{2}</div></div><div class="commentList"><p>{x}{x}</div>""",
    "by nothing but scores": """<div><ul>{links}</ul></div><div><div><h2>{0}</h2>{1}<ul>{links}
        </ul>{2}</div><div><p>Short teaser</p></div></div><div>All rights reserved</div>""",
    "in a table": """<table><tr><td><ul>{links}</ul><td><h2>{0}</h2>{1}{2}<td><p>Weather: fine
        <tr><td colspan=3><a href=/>Home</a> | <a href=/top>Top</a></table>""",
    "split among siblings": """<div><h1>{0}</h1><div class=a>{1}</div><div><a href=/>{x}</a></div>
        <div><div>{2}</div></div></div><div><ul>{links}</ul></div>""",
    "in sections": "<article><h1>{0}</h1><section>{1}</section><section>{2}</section></article>",
    "inside a form": """<form><div><ul>{links}</ul></div><div><h1>{0}</h1>{1}{2}<form><p>{x}
        <textarea>{x}</textarea></form></div></form>""",
    "under a header of its own": """<div class=main-header><h1>{x}</h1></div><div><div
        class=post-header><h1>{0}</h1><p>by someone</div><div class=post-body>{1}{2}</div></div>""",
    "under the main header": "<header><h1>{x}</header><main><header><h1>{0}</header>{1}{2}</main>",
    "by role": """<div class=sidebar-layout><div role=main><h2>{0}</h2>{1}{2}</div>
        <div role=complementary><p>{x}</div></div>""",
    "open to comments": """<div class="post comments-open"><h2>{0}</h2>{1}{2}</div>
        <div class="comments comments-open"><p>{x}{x}{x}<p>{x}{x}{x}</div>""",
    "cut off": "<nav><ul>{links}</ul></nav><div><div><h1>{0}</h2>{1}</span>{2}<div clas",
}


def extract_article_text(
    page: str, scoring: ScoringSettings = ScoringSettings()
) -> str:
    return "\n".join(
        block.text for block in select_article_blocks(*parse_page(page), scoring)
    )


def random_sentence(rng: random.Random) -> str:
    return (
        ", ".join(" ".join(random_words(rng, rng.randint(5, 12))) for _ in range(3))
        + "."
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    rng = random.Random(layout)
    for _ in range(30):
        headline = " ".join(random_words(rng, 4))
        sections = [
            [random_sentence(rng) for _ in range(rng.randint(2, 6))] for _ in range(2)
        ]
        sections_html = (
            "".join(f"<p>{text}{rng.choice(['</p>', ''])}" for text in section)
            for section in sections
        )
        page = LAYOUTS[layout].format(
            headline, *sections_html, x=random_sentence(rng), links=LINKS
        )
        assert extract_article_text(page) == "\n".join(
            [headline, *sections[0], *sections[1]]
        )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#322;&#x1F33F; &copy &bogus;",
            "a &amp; b <p> ł🌿 © &bogus;",
        ),
        ("<p>\n one\t<b>t</b>w<i>o </i>&nbsp; three <br> four ", "one two three four"),
        (
            "<div>one<br>\n<br>two<hr>three<p>four</p>five</div>",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<p><b>one<p>two</b> and <a href=/>a link<p>three",
            "one\ntwo and a link\nthree",
        ),
        (
            "<main><p>Do:<ul><li>this<li>that<ol><li>too</ol></ul>",
            "Do:\nthis\nthat\ntoo",
        ),
        ('<p>a<script>"</p><p>no"</script><!-- <p>no --><style>p{}</style>b', "ab"),
        (
            '<p title="a > b">seen<span hidden>no</span><p style="display: none">no',
            "seen",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<P>a<!-->b<svg/>c<SCRIPT>no</script >d&#" + "9" * 5000 + ";<!-- no",
            "abcd\ufffd",
        ),
        (
            '<div class="page with-sidebar"><p class=tag-ads>seen<p class=top-ads>no',
            "seen",
        ),
        (
            "<h2 id=how-to-share>Sharing</h2><p>So.<h2 id=comments>no</h2>",
            "Sharing\nSo.",
        ),
        (
            "<h2 class=section-header>One</h2><h2 class=ad-header>no</h2><p>So.",
            "One\nSo.",
        ),
        ("<p>same<p>same", "same\nsame"),
        ("\ufeffplain text, 1 < 2", "plain text, 1 < 2"),
        (
            "<title>Only</title><nav>Home</nav><div class=ad>Buy, now</div><footer>c</footer>",
            "",
        ),
        (f"<ul>{LINKS}</ul>", ""),
        ("</p></div></body><![bad]><?x?>", ""),
    ],
)
def test_handles_markup_and_whitespace(page, text):
    assert extract_article_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article id=cookie-recipes><h2>Cookie recipes</h2><p>Bake.",
            "Cookie recipes\nBake.",
        ),
        (
            "<main><div id=setup><h2>Setup</h2><p>One.</div>"
            "<div id=how_to_share><h2>How to share?</h2><p>Two.</div>"
            "<div id=comments><h2>Comments</h2><p>No.</div>",
            "Setup\nOne.\nHow to share?\nTwo.",
        ),
        (
            "<section id=guide><h2>Guide</h2><p>One.<section id=the-menu><h3>The menu</h3><p>Two.",
            "Guide\nOne.\nThe menu\nTwo.",
        ),
        ("<main><p>One.<div id=leave-a-reply><h3>Leave a reply</h3><p>No.", "One."),
        (
            "<main><p>One.<article id=share-it class=promo><h3>Share it</h3><p>No.",
            "One.",
        ),
        ("<main><p>One.<article id=comment-12><h3>Comment 12</h3><p>No.", "One."),
    ],
)
def test_heading_slug_id_does_not_mark_section_as_boilerplate(page, text):
    assert extract_article_text(page) == text


def test_scoring_rewards_commas_penalizes_links_and_breaks_ties_by_position():
    def build_page(*texts: str) -> str:
        return "".join(f"<div><div><p>{text}</div><h6>.</h6></div>" for text in texts)

    plain = "one two three four five six seven"
    with_commas = "one, two, three, four, five, six"
    assert extract_article_text(build_page(plain, with_commas)) == with_commas
    assert (
        extract_article_text(build_page(plain, f"<a href=/>{with_commas[:-3]}</a>six"))
        == plain
    )
    assert extract_article_text(build_page(plain, plain.upper())) == plain
    assert ScoringSettings().points("a, b" * 100) == 1 + 3 + 100


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    paragraphs = [f"Paragraph {n}, in full." for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<p>twice", "twice"),
        ("<p>twice", "twice"),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(None, page, "replaced") for page, _ in cases]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    texts = extract_main_text(pages.coalesce(2))
    assert_same_rows(texts, [(None, *CONFLICTING_COLUMNS, text) for _, text in cases])
    assert "Exchange" not in get_physical_plan(texts)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, medium_dir), expected)
