"""Tests for main text extraction. Pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.html_extraction import extract_main_text
from claimloom.llm.html_outline import PageOutline
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import read_table_rows, values

HTML_FRAGMENTS = (
    """<p> </p> <div> </div> <a> </a> <li> <nav> <article> <h1> <main> <button> <script>
<!-- < > " &amp; x""".split()
)


def pages(spark, records):
    return add_conflicting_columns(
        spark.createDataFrame(records, "page_id long, url string, html string")
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&#233;\n\t c<br>d<p>e<b>f</B>g", ["a &lt; bé c d", "efg"]),
        (
            '<script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p id="a>b">1<2',
            ["1<2"],
        ),
        (
            "<head><title>no</title><body><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            list("abcd"),
        ),
        ("<header>no</header><nav>no</nav><p>a</p><aside>no</aside><footer>no", ["a"]),
        (
            "<p>no<article><header><h1>a</h1></header>b<form>no</form></article><p>no",
            ["a", "b"],
        ),
        (
            '<div role="main">a<div id=readerComments><article>no</article></div></div>no',
            ["a"],
        ),
        (
            '<p>a <i class="ad-slot">no</i>b<p hidden>no<p class="shadow has-ads">c',
            ["a b", "c"],
        ),
        (
            '<div><a href="/">no</a> | <a href=x/>no</a></div><p>see <a href="/">a</a>',
            ["see a"],
        ),
        (
            "<form><nav>no</nav><h1>a</h1><p>the whole page</p></form>",
            ["a", "the whole page"],
        ),
        ('<pre>x <span class="comment"># why</span></pre>', ["x # why"]),
        (
            "<article>no</article><article><h1>a</h1><article>no</article>b</article>",
            ["a", "b"],
        ),
        (
            "<div>no</div><div><div><h1>a</h1>b</div><p>the story</div>no",
            ["a", "b", "the story"],
        ),
        ("<b><p>a</b>b</p><p>cut <a hre", ["ab", "cut"]),
    ],
)
def test_extracts_content_blocks_from_page(page, blocks):
    assert PageOutline(page).content() == blocks


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_blocks_are_trimmed_and_non_empty_for_any_markup(page):
    assert all(
        block and block == block.strip() for block in PageOutline(page).content()
    )


def test_query_returns_full_article_text(spark, sample):
    def extract_article(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    expected_texts = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(sample, "pages")
    ]
    actual = values(
        queries.html_extraction(spark, sample), "page_id", "text", "n_chars"
    )
    assert actual == [
        (page_id, text, len(text)) for page_id, text in sorted(expected_texts)
    ]


def test_detects_unmarked_boilerplate_per_host(spark):
    banner = "<div><p>Welcome!<p>We bake daily.</div>"
    urls = [
        "https://A.example/1",
        "http://me@a.example:80/2?x",
        "a.example/3",
        "//b.example",
        None,
    ]
    records = [(n, url, f"{banner}<div>story {n}</div>") for n, url in enumerate(urls)]
    texts_with_banner = [f"Welcome!\n\nWe bake daily.\n\nstory {n}" for n in (3, 4)]
    actual = values(extract_main_text(pages(spark, records)), "page_id", "text")
    assert actual == list(
        enumerate(["story 0", "story 1", "story 2", *texts_with_banner])
    )


def test_duplicate_articles_and_common_quotes_are_not_boilerplate(spark):
    stories = [f"story {n}" + "<p>a popular quote" * (n % 2) for n in range(12)] + [
        "copied"
    ] * 99
    page_template = "<article><p>{}<div>Printed on every page.</div></article>"
    records = [
        (n, "https://a.example/", page_template.format(story))
        for n, story in enumerate(stories)
    ]
    actual = values(extract_main_text(pages(spark, records)), "page_id", "text")
    assert actual == [
        (n, story.replace("<p>", "\n\n")) for n, story in enumerate(stories)
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    records = [
        (None, None, None),
        (1, "", ""),
        (2, "::", "<div><b>" * 20_000 + long_text),
    ]
    records += [(3, "https://a.example/", "<p>twice")] * 5
    expected = [(None, ""), (1, ""), (2, long_text), *[(3, "twice")] * 5]
    assert (
        values(extract_main_text(pages(spark, records)), "page_id", "text") == expected
    )
    assert extract_main_text(pages(spark, [])).collect() == []
