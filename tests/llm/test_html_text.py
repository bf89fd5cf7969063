import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listing_lake.llm.html_text import extract_text, html_extraction, render
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, collect_dicts

# Synthetic pages, several of them intentionally malformed.
EXPECTED_TEXT_BY_HTML = {
    "<h1>Head</h1><p>one\n  two<p>three<div>four</div>five": "Head\n\none two\n\nthree\n\nfour\nfive",
    "a<b>b</b> <i> c </i> d<br>e<br><br>f": "ab c d\ne\n\nf",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e<li value=1>f</ol></ul>": "- a\n- b\n  9. c\n  10. d\n      e\n  1. f",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n  b\nc\n\n  d\n\n  e",
    "<pre>\n a  b\n\n  c</pre>d": " a  b\n\n  c\n\nd",
    "<table><tr><th>Name<th>Qty<tr><td>Watermelon<td>1<tr><td><td>22</table>": (
        "Name        Qty\nWatermelon  1\n            22"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>": (
        "wide cell  c\na  b       c\n   d       e"
    ),
    "<table><tr><td>日本<td>x<br>y<tr><td>abc<td>z</table>": "日本  x\n      y\nabc   z",
    "<table><caption>Title</caption>stray<tr><td>a<td><table><td>b<td>c</table></table>": "Title\nstray\na  b  c",
    "<head><title>t</title><style>p{}</style><script>a='</p>'<b</script><body>x<!-- <p> -->y": "xy",
    "a<p hidden>b<p style='color:red; DISPLAY : none'>c<p>d<template><p>e</template>": "a\n\nd",
    "<span style=visibility:hidden>a<b style='visibility: visible'>b</b></span>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<a title='a>b' href=x>c</a> 1 < 2 &amp;&lt;&copy;&#39;&nbsp;&#x41;<a href='cut": "c 1 < 2 &<©' A",
    "<span style=display:block>a</span><div style=display:inline>b</div>c</p>d</div>": "a\nbc\n\nd",
    "&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;": "\N{REPLACEMENT CHARACTER}A",
    "<script>never closed": "",
    "<p>before</p><svg><title/><style/><g hidden/><text>in</text></svg><p>after</p>": "before\n\nin\n\nafter",
    "<svg/><math><mi>x</mi></math><title/>no end": "x",
    "<body hidden>a": "",
    "<html style=visibility:hidden>a<p style=visibility:visible>b": "b",
    "<ul><li><ul><li><p>a<p>b</ul><li></li><li>c</ul>d": "- - a\n\n    b\n- c\n\nd",
    f"<table><tr><td>{'word ' * 13}<td>a<tr><td>b<td>c</table>": f"{'word ' * 12} a\nword\n{'b':61}c",
    f"<table><tr><td>{'x' * 61}<td>a<tr><td>b<td>c</table>": f"{'x' * 61}  a\n{'b':63}c",
}


@pytest.mark.parametrize(
    "html", EXPECTED_TEXT_BY_HTML, ids=range(len(EXPECTED_TEXT_BY_HTML))
)
def test_renders_expected_layout(html):
    assert render(html) == EXPECTED_TEXT_BY_HTML[html]


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>"])
def test_preserves_visibility_and_alignment_at_any_nesting_depth(opening):
    inner_html = "<div hidden><p>SECRET</p></div><table><tr><td>one<td>two<tr><td>three<td>four</table><ol><li>a</ol>"
    assert {render(opening * depth + inner_html) for depth in (0, 2, 130, 20_000)} == {
        "one    two\nthree  four\n\n1. a"
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=70), min_size=3, max_size=3),
        min_size=1,
    )
)
def test_table_cells_are_padded_to_column_width(rows):
    html = "".join("<tr>" + "".join(f"<td>{cell}" for cell in row) for row in rows)
    widths = [max(map(len, column)) for column in zip(*rows)]
    assert render(f"<table>{html}").split("\n") == [
        "  ".join(map(str.ljust, row, widths)).rstrip() for row in rows
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "</"]),
            st.sampled_from("p b li ul td tr table pre h1 a dd br".split()),
        )
    )
)
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_text(tags):
    html = "".join(
        f"{opening}{tag}> w{index} " for index, (opening, tag) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render(html))) == sorted(
        f"w{index}" for index in range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<td>x",
        "<b>x</p>",
        "<!--x-->x",
        "x<i a='",
    ],
)
def test_long_and_deeply_nested_pages_render_in_subquadratic_time(piece):
    start_time = time.process_time()
    assert "x" in render("<table>" + piece * 10_000)
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [(1, None), (None, ""), (2, "<p>a"), (2, "<p>a")]
    pages_df = corpus.with_conflicting_columns(
        documents(spark, rows, "page_id bigint, html string"), "text"
    )
    corpus.assert_extra_columns_preserved(collect_dicts(extract_text(pages_df)))
    assert_rows_equal(
        extract_text(pages_df).select("page_id", "text"),
        [(1, None), (None, ""), (2, "a"), (2, "a")],
    )
    assert_rows_equal(extract_text(pages_df.limit(0)), [])


def test_query_preserves_visible_words_in_order(spark, sample):
    html_by_page_id = dict(
        spark.read.parquet(f"{sample}/pages.parquet")
        .select("page_id", "html")
        .collect()
    )
    for row in collect_dicts(html_extraction(spark, sample)):
        body = re.sub(
            r"<head>.*?</head>|<!--.*?-->",
            "",
            html_by_page_id.pop(row["page_id"]),
            flags=re.DOTALL,
        )
        expected = unescape(re.sub("<[^>]*>", " ", body.replace("<li>", " - "))).split()
        assert row["text"].split() == expected
    assert not html_by_page_id
