"""Tests for main text extraction on synthetic HTML and the sample pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhaul.llm.html_text import (
    score_elements,
    extract_main_text,
    extract_pages,
    score,
)
from tallyhaul.llm.html_tree import CONTENT_WORDS, BOILERPLATE_WORDS, Page
from tallyhaul.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import frame, collect_tuples

ONE = generate_text(1, 70)
TWO = generate_text(2, 50)
THREE = generate_text(3, 60)
CHATTER = generate_text(4, 400)
LINKS = "".join(f'<li><a href="/{n}">Link number {n}, and so on</a>' for n in range(25))
TAGS = "<p> </p> <li> <a <![ <!-- <main> </html> <h1> <header> <article> <form> <tr> <td> <div>"
ARTICLE_HTML = f"<p>{ONE}<p>{TWO}<p>{THREE}"
COMMENTS_HTML = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(20 + n, 200)}</div>" for n in range(8)
)

PAGES = {
    "landmarks": f"""<header>Site</header><nav><ul>{LINKS}</ul></nav><main><article>
        <h1>Title</h1><p>{ONE}<aside>Also</aside><p>{TWO}<div class="ad">Buy</div><p>{THREE}
        <form><label>Sign up</label></form></article><section id="comments"><article><p>{CHATTER}
        </article></section></main><footer>Legal</footer>""",
    "only anonymous boxes": f"""<div><div><ul>{LINKS}</ul></div><div>We use biscuits.</div>
        <div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div><ul>{LINKS}</ul><div>{THREE}</div></div>
        <div>All rights reserved</div></div>""",
    "split between siblings": f"""<body><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div>Buy now</div>
        <div><p>{THREE}</div><div>{LINKS}</div></body>""",
    "meaningless names": f"""<p>We use biscuits.</p><div class="c1">{LINKS}</div><div class="ad3f">
        <h1>Title</h1><p>{ONE}<p>{TWO}<p>{THREE}</div><h3>Replies</h3><div class="c3">
        {f"<div><b>A reader</b><p>{generate_text(5, 30)}</div>" * 5}</div><p>Imprint</p>""",
    "table layout": f"""<table><tr><td>{LINKS}<td>Title<br>{ONE}<br><br>{TWO}<br>{THREE}
        <tr><td>Imprint</table>""",
    "inside a page-wide form": f"""<form><div class="page has-sidebar"><div class="sideBar">x</div>
        <article><h1>Title</h1><section><p>{ONE}<p>{TWO}</section><section><p>{THREE}</section>
        </article><div class="userComments"><p>{CHATTER}</div></div></form>""",
    "hidden parts": f"""<head><title>Tab</title><style>p{{}}</style><script>a="</p><p>x"</script>
        <body><!-- <p>note --><div class="post"><h2>Title</h2><p hidden>No<p>{ONE}
        <span style="display: none">No</span><p>{TWO}<button>No</button><p>{THREE}""",
    "headline in the article's header": f"""<header><h1>Site</h1></header>
        <article><header><h1>Title</h1><p>Posted today</header>{ARTICLE_HTML}</article>""",
    "frame named after its sidebar": f"""<div class="layout-sidebar">
        <div class="sidebar-wrapper"><p>{TWO}</div><div><h1>Title</h1>{ARTICLE_HTML}</div></div>""",
    "framed article without a headline": f"""<div class="content-sidebar-wrap">
        <article class="post comments-open"><h2>Title</h2>{ARTICLE_HTML}</article><aside>x</div>""",
    "long sidebar with an article of its own": f"""<div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class="sidebar-wrapper"><article><p>{CHATTER}</article></div>""",
    "plain boxes in a page-wide form": f"""<form><div><ul>{LINKS}</ul></div>
        <div><h1>Title</h1>{ARTICLE_HTML}<div role="alert">We use biscuits.</div></div></form>""",
    "a box for every paragraph": f"""<div><h1>Title</h1>
        {"".join(f"<div><div><div><p>{text}</div></div></div>" for text in (ONE, TWO, THREE))}
        </div><div>Imprint</div>""",
    "lead before the body": f"""<main><h1>Title</h1><p>{ONE}</p>
        <div class="entry-content"><p>{TWO}<p>{THREE}</div></main>""",
    "unnamed discussion longer than the article": f"""<div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><h3>8 voices</h3>{COMMENTS_HTML}</div>""",
    "teaser for another article": f"""<article><h1>Title</h1>{ARTICLE_HTML}</article>
        <article><h3><a href="/next">Next story</a></h3><p>{generate_text(6, 70)}</article>""",
    "frame named after its header": f"""<div class="sticky-header">
        <article><header><h1>Title</h1></header>{ARTICLE_HTML}</article></div>""",
    "frame with a sidebar to one side": f"""<h1>Site</h1><div class="page sidebar-right">
        <article><h2>Title</h2>{ARTICLE_HTML}</article></div><footer>{TWO}</footer>""",
    "frame with a closed menu": f"""<div class="site menu-closed">
        <div><h1>Title</h1>{ARTICLE_HTML}</div></div><div>Imprint</div>""",
    "post that can be shared": f"""<div class="post share-enabled"><h3>Title</h3>{ARTICLE_HTML}</div>
        <div>Imprint</div>""",
    "menu that is never closed": f"<nav><ul>{LINKS}</ul><article><h1>Title</h1>{ARTICLE_HTML}</article>",
    "sections named after their topics": f"""<article><h1>Title</h1>
        <section id="social-history"><p>{ONE}</section><section id="market-share"><p>{TWO}</section>
        <section id="binary-search"><p>{THREE}</section>
        <section class="share-bar"><p>{TWO}</section><div class="house-ad">{TWO}</div></article>""",
    "list of comments inside the article": f"""<article><h1>Title</h1>{ARTICLE_HTML}
        <ol class="commentlist"><li><p>{CHATTER}<li><p>{TWO}</ol></article>""",
    "signed posts inside the article": f"<article><h1>Title</h1>{ARTICLE_HTML}<h3>Voices</h3>{COMMENTS_HTML}",
    "box of posts inside the article": f"<article><h1>Title</h1>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div>",
}

# Articles identified by a headline or tag, with a placeholder for each ancestor's class attribute.
PAGE_TEMPLATES = [
    f"""<body {{}}><div>We use biscuits, {ONE}</div><div {{}}><div class="menu">{LINKS}</div>
        <div {{}}>{article}<div id="comments"><p>{CHATTER}</div></div></div><div>Imprint</div>"""
    for article in (
        f"<article><header><h1>Title</h1></header>{ARTICLE_HTML}</article>",
        f"<article><h2>Title</h2>{ARTICLE_HTML}</article>",
        f"<div><h1>Title</h1>{ARTICLE_HTML}</div>",
    )
]
CLASS_NAME_LISTS = st.lists(
    st.sampled_from([*sorted(BOILERPLATE_WORDS | CONTENT_WORDS), " ", "-", "open"])
)

# Trees of attribute-free divs (lists) whose leaves are (plain text, link text) paragraphs.
TEXTS = st.text("ab,", min_size=1, max_size=300)
TREES = st.recursive(
    st.tuples(TEXTS, st.just("") | TEXTS),
    lambda children: st.lists(children, min_size=2),
)


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(PAGES[layout]) == f"Title {ONE} {TWO} {THREE}"


@settings(deadline=None)
@given(
    st.sampled_from(PAGE_TEMPLATES),
    st.tuples(CLASS_NAME_LISTS, CLASS_NAME_LISTS, CLASS_NAME_LISTS),
)
def test_ancestor_class_names_do_not_affect_extraction(template, class_names):
    page = template.format(*(f'class="{"".join(words)}"' for words in class_names))
    assert extract_main_text(page) == f"Title {ONE} {TWO} {THREE}"


def markup(node) -> str:
    if isinstance(node, tuple):
        return "<p>{}<a href=x>{}</a></p>".format(*node)
    return f"<div>{''.join(map(markup, node))}</div>"


def reference_scores(container: list) -> list[float]:
    """Score a div and all its descendant divs in preorder, computing each from scratch."""

    def collect_paragraphs(node, depth: int) -> list[tuple]:
        if isinstance(node, tuple):
            return [(depth, "".join(node), node[1])]
        return [
            paragraph
            for child in node
            for paragraph in collect_paragraphs(child, depth + 1)
        ]

    paragraphs = collect_paragraphs(container, -1)
    content_score = sum(
        (min(len(text) / 25, 1) + len(text) / 100 + text.count(","))
        / [1, 2, 6, 9, 12][depth]
        for depth, text, _ in paragraphs
        if depth < 5
    )
    link_density = sum(len(link) for *_, link in paragraphs) / sum(
        len(text) for _, text, _ in paragraphs
    )
    descendant_scores = (
        reference_scores(child) for child in container if isinstance(child, list)
    )
    return sum(descendant_scores, [content_score * (1 - link_density)])


@settings(deadline=None)
@given(st.lists(TREES, min_size=2, max_size=4))
def test_scores_match_recursive_reference(tree):
    page = Page(markup(tree))
    score_elements(page)
    actual = [score(element) for element in page.elements if element.tag == "div"]
    assert actual == pytest.approx(reference_scores(tree))


def test_keeps_article_content_that_resembles_boilerplate():
    page = f"""<article><h1>Title</h1><p>{ONE} Call <code class="search">find</code> now.
        <table><tr class="header"><th>Year<th>Site<tr><td>2020<td><a href="/a">here</a></table>
        <p><a class="share" href="/s">Share</a> | <span class="ad">Advertisement</span>
        <ul><li><a href="/b">The first source</a><li><a href="/c">The second source</a></ul>
        <ul><li><a href="/">Home</a><li><a href="#">Top</a></ul></article>"""
    expected_suffix = (
        "Call find now. Year Site 2020 here The first source The second source"
    )
    assert extract_main_text(page).replace(" |", "") == f"Title {ONE} {expected_suffix}"


def test_boilerplate_only_page_returns_empty_text():
    boilerplate = (
        f'<nav>{LINKS}</nav><div class="ad">{ONE}</div><footer>Imprint, terms</footer>'
    )
    assert (
        extract_main_text(boilerplate)
        == extract_main_text(f"{boilerplate}<article><h1></h1></article>")
        == ""
    )


def test_keeps_short_blocks_and_links_and_decodes_entities():
    page = """<article><h1>A&amp;B</h1><p>un<b>broken</b>  &#233;&#x1F642;\n&lt;p&gt; &amp;lt;
        <p><a href="/x">Source</a><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></article>"""
    assert extract_main_text(page) == "A&B unbroken é🙂 <p> &lt; Source one two 3 4"


def test_prefers_short_article_over_long_notice():
    assert (
        extract_main_text(f"<div>{ONE} {TWO}</div><article><h1>Title</h1><p>Brief.")
        == "Title Brief."
    )


def test_preserves_text_with_anchors_and_unmatched_end_tags():
    page = '<article><h1>Title</h1>one</p>two</br>three<h2 id="related-work">Related work</h2>'
    assert extract_main_text(page) == "Title one two three Related work"


def test_keeps_data_table_with_its_introduction():
    page = f"""<div><h1>Title</h1><p>See:<table><tr><td>{ONE}<td>{TWO}<tr><td>{THREE}<td>x</table>
        </div><div>Imprint</div>"""
    assert extract_main_text(page) == f"Title See: {ONE} {TWO} {THREE} x"


def test_deeply_nested_and_long_pages():
    assert extract_main_text(f"&#{'9' * 5000}; &#{'0' * 5000}65;") == "\ufffd A"
    assert extract_main_text("<div>" * 20_000 + ONE) == ONE
    assert extract_main_text(f"<p><b>{TWO}" * 5000) == " ".join([TWO] * 5000)


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"<>&#;/! x,", *TAGS.split()])))
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    schema = "page_id LONG, url STRING, html STRING, text STRING"
    rows = [
        (None, None, None),
        (1, "a", "<nav>Menu</nav>"),
        *[(2, "b", "plain 🙂", "extra")] * 2,
    ]
    assert collect_tuples(
        extract_pages(with_conflicting_columns(frame(spark, schema, rows)))
    ) == [
        (None, None, "", 0),
        (1, "a", "", 0),
        *[(2, "b", "plain 🙂", 7)] * 2,
    ]
    assert extract_pages(frame(spark, schema, [])).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_tuples(read_table(spark, sample_dir, "pages"), "page_id", "html")
    actual = collect_tuples(page_texts(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, extract_article_text(page)) for page_id, page in pages]
