"""All pages in this module are synthetic test data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import extract_main_text, extract_host
from tallyhouse.llm.html_page import Page
from tallyhouse.llm.queries import page_texts
from tallyhouse.operators.joins import BROADCAST_THRESHOLD_SETTING
from tests.llm.support import generate_text
from tests.support import (
    assert_expression_results,
    assert_same_rows,
    create_df,
    settings,
    read_table_rows,
)

BOILERPLATE_HTML = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookieNotice">We use cookies</div>
    <aside>More</aside><form><label>Search</label></form><footer>Imprint</footer><!-- <p>old</p> -->
    <script>var end = "</p>"</script><style>p {}</style><ul><li><a href=/a>Unmarked menu</a></ul>"""
HTML_FRAGMENTS = [
    " ",
    *"< </ > /> <!-- --> ' = p a div li nav main article script class=ad &amp".split(),
]


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (BOILERPLATE_HTML, ""),
        ("just 1 < 2 &amp;amp; text", "just 1 < 2 &amp; text"),
        (
            f"<title>T</title>{BOILERPLATE_HTML}<article><header><h1>A</h1></header><p>b<footer>c</footer></article>",
            "A\nb",
        ),
        (
            "<article><p> a\n\tb&nbsp;<B>c</B>d<br>e<p><b>f<br><p>&#233;&eacute;&#x1F642;</article>g",
            "a b cd e\nf\néé🙂",
        ),
        (
            "<article><ul><li>a<li class=ad>x<li><a href='>'>b</a></ul><table><tr><td>c<td>d</table>e",
            "a\nb\nc\nd\ne",
        ),
        (
            "<article><p>a <span class=share>x</span>b<p class=ad>x<p>c<p>c<p hidden>x</article>",
            "a b\nc\nc",
        ),
        ("<article>a<a class=ad><div>x</div>y</a>b</article>", "a\nb"),
        (
            f"<article><p>a</p></article><section id=comments><article>{generate_text(1, 99)}</article></section>",
            "a",
        ),
        (
            "<form><div class='sidebar-layout'><main><p>a</p></main><div class=sidebar>x</div></div></form>",
            "a",
        ),
        (
            "<div class='post has-sidebar'><h1>A</h1><div class=text><p>more</p></div></div><div>x</div>",
            "A\nmore",
        ),
        (
            "<main><section><p>a longer part</p></section><section><p>b</p></section></main>",
            "a longer part\nb",
        ),
        (
            "<div class=c1>the main text</div><div class=c2>x</div><div class=c1>goes on</div>",
            "the main text\ngoes on",
        ),
        (
            "<div class=post><header class=entry-header><h1>A</h1></header><p>b</div>",
            "A\nb",
        ),
        (
            "<div class=header><h1>Site</h1></div><main><header><h1>A</h1></header><p>b</main>",
            "A\nb",
        ),
        (
            "<div class=content-sidebar><div><h1>A</h1><p>bb<p>cc</div><div class=sidebar><p>x</div>",
            "A\nbb\ncc",
        ),
        (
            "<div class=site-header><h1>Site</h1><p>All the news of the day</div><div><p>a</div>",
            "a",
        ),
        ("<ul><li><a href=/about/>About this site</a></ul><div><svg/><p>a</div>", "a"),
        ("<div class=col-8>the text</div><div class=col-4>x</div>", "the text"),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000, "deep"),
        ("<p>&#" + "1" * 5000 + ";</p>", "�"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(page, text):
    assert Page(page).main_text() == text


@hypothesis_settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    text = Page("".join(fragments)).main_text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTP://u:p@WWW.A.org:80/x": "a.org",
        "//b.org?q=//c": "b.org",
        "no url": None,
        None: None,
    }
    assert_expression_results(spark, "string", extract_host("value"), expected_hosts)


@pytest.mark.parametrize("broadcast_bound", ["1000000", "0"])
def test_host_template_selects_article_when_comments_are_longer(spark, broadcast_bound):
    def build_page(page_id, article, comments):
        return f"<div class='story post-{page_id}'><p>{article}</p></div><div class=talk><p>{comments}</p></div>"

    long_comments = generate_text(9, 200)
    rows = [
        (n, f"https://news.example/{n}", build_page(n, generate_text(n, 50), "Nice."))
        for n in range(4)
    ]
    rows += [
        (4, "http://www.news.example/4", build_page(4, "Brief.", long_comments)),
        (5, None, build_page(5, "Brief.", long_comments)),
    ]
    rows += [(6, "https://news.example/6", "<article>Another template</article>")]
    rows += [(None, "https://news.example", None)] * 2
    expected = [(n, generate_text(n, 50)) for n in range(4)] + [
        (4, "Brief."),
        (5, long_comments),
        (6, "Another template"),
    ]
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: broadcast_bound}):
        texts_df = extract_main_text(
            create_df(spark, "page_id bigint, url string, html string", rows)
        )
        assert_same_rows(texts_df.drop("url"), expected + [(None, "")] * 2)


def test_extracts_exact_article_text_from_all_sample_pages(spark, medium_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, medium_dir),
        list(map(build_expected_row, read_table_rows(medium_dir, "pages"))),
    )
