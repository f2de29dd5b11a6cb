"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.html_layout import render_text
from shoptrail.llm.html_text import extract_text
from shoptrail.llm.html_tree import parse_html
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import PAGE_SCHEMA, with_clashing_columns

EXPECTED_TEXT_BY_HTML = {
    "<h1>A</h1><p>b <b> c</b>\n d<p>e<div>f</div><div>g</div>": "A\n\nb c d\n\ne\n\nf\ng",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p>a<br></p><p>b": "a\n\nb",
    "un<i>broken</i> &amp; &lt;p&gt; 1 < 2&nbsp;&#x41;": "unbroken & <p> 1 < 2 A",
    "<a title='a > b'>x</a><!-- <p>no --><?pi?><![CDATA[no]]>y<!-- open": "xy",
    "<head><title>t</title><script>'</p>'</script><STYLE>p{}</STYLE>body": "body",
    "<p hidden>a<p style='color:red; DISPLAY: none'>b<p>c<template><p>d</template>": "c",
    "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div>": "b",
    "<dialog>a</dialog><dialog open>b</dialog><noscript><p>c</noscript>": "b",
    "<svg><title/><desc>a</desc><text>b</text></svg><b hidden><p>c</b></p>d": "bd",
    "<span style='display:block'>a</span>b<div style='display:inline'>c</div>": "a\nbc",
    "x<pre>\n  a\r\n\n   b </pre>y": "x\n\n  a\n\n   b\n\ny",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>": "- a\n  9. b\n  10. c\n      d\n- e",
    "<ol><li>a<li hidden>b<li>c<li value=7>d</ol>": "1. a\n2. c\n7. d",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<table><th>name<th>n<tr><td>日本語<td>1<tr><td><td>22": "name    n\n日本語  1\n        22",
    "<table><tr><td colspan=2>long head<td>c<tr><td>a<td>b<td>d": "long head  c\na  b       d",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e": "a  b\n   c\nd  e",
    "<table><caption>cap<tbody><tr><td>a<br>b<td>c<tr hidden><td>no</table>z": "cap\na  c\nb\n\nz",
    "<table>stray<tr><td>a<td><table><td>b<td>c</table><td>d</table>": "stray\na  b  c  d",
    "<p style='/**/display:none'>a<p style='display:none!important;display:block'>b<p>c": "c",
    "<style>li{display:inline}b{display:block}</style><ul><li>a<li>b</ul>c<b>d": "a b\n\nc\nd",
    "<style>p{display:none}</style><p>a<p style=display:block>b": "b",
    "<style media=print>p{display:none}</style><p>a<template><style>p{display:none}": "a",
    "<details><summary>a</summary>b</details>": "a\nb",
    "<td>no</td> <tr>table</div></span>": "no table",
}


@pytest.mark.parametrize("html", EXPECTED_TEXT_BY_HTML)
def test_render_text_preserves_layout(html):
    assert render_text(parse_html(html)) == EXPECTED_TEXT_BY_HTML[html]


@pytest.mark.parametrize(
    ("css", "shown"),
    [
        (".x{display:none}", "c"),
        ("P.x.y, #z {color:red; visibility:hidden}", "a"),
        (".X, div.x, .x.absent {display:none}", "abc"),
        (".x.y{display:block} .x{display:none}", "bc"),
        (".y{display:block} .x{display:none}", "c"),
        ("p{display:none !important} #z{display:block}", ""),
        ("@import 'a{';/* .x{display:none} */ #z{content:'}'; display:none", "ab"),
        (
            "@media print{p{display:none}} nav .x, .x:hover, [id], .y::after{display:none}",
            "abc",
        ),
        (":not(a, .x, b), :is(:not(a), .y, b){display:none}", "abc"),
        ("p{display:none} nav:hover > .y{display:block}", "b"),
        (r"p{display:none} @media (min-width:9em){.wide\:on{display:block}}", "c"),
    ],
)
def test_stylesheet_removes_only_unambiguously_hidden_text(css, shown):
    html = (
        f"<p class=x>a<p class='x y'>b<p id=z class=wide:on>c</p><style>{css}</style>"
    )
    assert render_text(parse_html(html)).split() == list(shown)


@pytest.mark.parametrize(
    "noise", ["{", "}", "(", "[", "/*", "'", "\\", "a,", ".a", "; ", "a{}"]
)
def test_pathological_stylesheets_do_not_hide_text(noise):
    html = f"<style>{noise * 20_000}.b{{display:none}}</style>" + "<p>a" * 2000
    assert render_text(parse_html(html)).split() == ["a"] * 2000


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "<{} colspan=3 rowspan=2>", "<{}/>"]),
            st.sampled_from(
                "p b a h1 li ul dd pre br table caption tbody tr td svg".split()
            ),
        ),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(
        f"{template.format(tag)} w{i} " for i, (template, tag) in enumerate(tags)
    )
    word_indices = re.findall(r"w(\d+)", render_text(parse_html(html)))
    assert sorted(map(int, word_indices)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opener", ["<div>", "<ul><li>", "<table><td>", "<b>", "<", "&#99999"]
)
def test_pathological_pages_preserve_text(opener):
    assert render_text(parse_html(opener * 20_000 + "9" * 5000 + " end")).endswith(
        "end"
    )


@pytest.mark.parametrize(
    "opener", ["<font>", "<div class=post><font>", "<font><b><i><div></i></b></font>"]
)
def test_unclosed_tags_do_not_break_layout_or_expose_hidden_text(opener):
    hidden = f"<section hidden>{opener * 70}<p>secret</section>"
    table = "<table><tr><td>a<td>b<tr><td>c<td>d</table>"
    assert render_text(parse_html(opener * 200 + table)) == "a  b\nc  d"
    for repeats in range(200):
        assert render_text(parse_html(opener * repeats + hidden + "shown")) == "shown"


def test_padding_is_bounded_for_large_tables():
    text = render_text(parse_html("<table>" + "<td>wide" * 3000 + "<br>tall" * 3000))
    assert text.split() == ["wide"] * 3000 + ["tall"] * 3000 and len(text) < 4_000_000


def test_page_texts_preserve_all_visible_characters(spark, corpus_dir):
    invisible_pattern = re.compile(
        r"<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", re.DOTALL
    )
    pages = dict(
        queries.read_table(spark, corpus_dir, "pages")
        .select("page_id", "html")
        .collect()
    )
    for row in queries.page_texts(spark, corpus_dir).collect():
        visible_text = unescape(
            invisible_pattern.sub("", pages.pop(row.page_id).replace("<li>", "-"))
        )
        assert "".join(row.text.split()) == "".join(visible_text.split())
    assert not pages


def test_handles_edge_case_rows_and_empty_input(spark):
    titled_page = (
        2,
        "u",
        "<svg><title>icon</title></svg><div><title> A &amp;\nB </title>c",
    )
    pages = make_df(
        spark, [(None, None, None), (1, "u", ""), titled_page, titled_page], PAGE_SCHEMA
    )
    expected = [
        (None, None, None, ""),
        (1, "u", None, ""),
        *[(2, "u", "A & B", "c")] * 2,
    ]
    assert_same_rows(extract_text(with_clashing_columns(pages)), expected)
    assert extract_text(pages.limit(0)).collect() == []
