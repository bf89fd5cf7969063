"""Test link, heading, price and object name parsing. All HTML is synthetic and often deliberately malformed."""

import random
from datetime import UTC, date, datetime
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import col, lit

from listing_lake.functions import names
from listing_lake.functions.dates import stamp_date, utc_date
from listing_lake.functions.html import anchor_hrefs, decode_references, heading_texts
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal, fingerprint
from listing_lake.records.pages import last_linked_page, page_ids, page_prices
from tests.support import settings


class ReferencePageParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.hrefs = []
        self.headings = []
        self.inside = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]
        if tag == "h3":
            self.headings.append("")
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag != "h3"

    def handle_data(self, data):
        if self.inside and self.cdata_elem is None:
            self.headings[-1] += data


HTML_FRAGMENTS = [
    '<a href="/en/d/1">',
    "<A HREF='/en/d/2?a=1&amp;b=2'>",
    "<a href=/en/d/3>",
    '<a\nclass="x" href = "/4" href="/5">',
    '<a title="a > b href=\'/no\'" href="/6">',
    '<a title=\'<a href="/no">\' data-href="/no">',
    "<a href>",
    '<a href="">',
    '<a href=" /en/d/7 ">',
    '<a hreflang="de" href="/8&#x41;&#66;&euro;&apos;&unknown;&amp;amp;">',
    '<abbr href="/no">',
    '<img alt="<h3>CHF 1</h3><!--" src="x">',
    "</a>",
    '<!-- <a href="/no"> <h3>no</h3> -->',
    "<script>if (a < b) { '<a href=\"/no\"><!--' }</script>",
    "<STYLE media='>'>h3 { content: '<h3>' }</STYLE >",
    "<scripted>",
    "<!DOCTYPE html>",
    "<h3>",
    '<H3 class="a>b">',
    "</h3>",
    "<h30>",
    "<span>",
    "CHF&nbsp;1&#8217;250&#39;000",
    "1 < 2 & 3 > 2",
    "&lt;a href=&quot;x&quot;&gt; &#150; &#0; &#x1F600; &#99999999;",
    "\n",
]


def evaluate_expression(spark, build_expr, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return [
        row[1] for row in sorted(df.select("number", build_expr(col("text"))).collect())
    ]


def test_links_and_headings_match_reference_parser(spark):
    choices = random.Random(0).choices
    pages = ["".join(choices(HTML_FRAGMENTS, k=25)) for _ in range(400)]
    assert evaluate_expression(spark, anchor_hrefs, pages) == [
        ReferencePageParser(page).hrefs for page in pages
    ]
    assert evaluate_expression(spark, heading_texts, pages) == [
        ReferencePageParser(page).headings for page in pages
    ]


@pytest.mark.parametrize(
    "ending", ['<a href="/x', "<a href=/x", "<!-- <a href=/x>", "<script><a href=/x>"]
)
def test_links_in_truncated_markup_are_ignored(spark, ending):
    assert evaluate_expression(spark, anchor_hrefs, [f'<a href="/1">{ending}']) == [
        ["/1"]
    ]


def test_very_long_pages_are_fully_parsed(spark):
    filler = (
        "<p a=b>x</p>" * 200_000
        + f"<!--{'-x' * 500_000}-->"
        + f"<b {'a=1 ' * 100_000}>"
    )
    page = (
        f'{filler}<a href="/en/d/7"><h3>{filler}CHF 5</h3>'
        + "<" * 100_000
        + "<!--" * 100_000
    )
    assert evaluate_expression(spark, page_ids, [page]) == [[7]]
    assert evaluate_expression(spark, page_prices, [page]) == [[("CHF", 5)]]


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    texts = ["?a=1&copy=2&amp;reg=3", "a &amp b", "&amp;nbsp;", "&"]
    assert evaluate_expression(spark, decode_references, texts) == [
        "?a=1&copy=2&reg=3",
        "a & b",
        "&nbsp;",
        "&",
    ]


def test_extracts_prices(spark):
    cases = {
        "CHF 1,250,000.—": [("CHF", 1_250_000)],
        "3.5 rooms, 90 m², CHF 1'250'000.—": [("CHF", 1_250_000)],
        "3.5 rooms, 90 m², EUR 800.000": [("EUR", 800_000)],
        "CHF\n 1 250&nbsp;000": [("CHF", 1_250_000)],
        "from CHF2345000.50": [("CHF", 2_345_000)],
        "CH<b>F 12</b>,34": [("CHF", 12)],
        "EUR on request, or CHF 5’000": [("CHF", 5000)],
        "EUR or CHF on request": [("EUR", None)],
        "CHF 9,223,372,036,854,775,808": [("CHF", None)],
        "CHF ٣": [("CHF", None)],
        "Prices in chf 5": [],
    }
    headings = [f"<h3>{text}</h3>" for text in cases]
    assert evaluate_expression(spark, page_prices, headings) == list(cases.values())


def test_extracts_listing_ids_and_page_numbers(spark):
    links = [
        "/en/d/flat/7000002?s=1",
        "/en/d/4-room-flat/7000002",
        "/en/downloads",
        "/de/d/5",
    ]
    links += [
        " /en/d/6",
        f"/en/d/{2**63}",
        "/en/d/007",
        "?pn=2",
        "?pn=12&pn=99",
        f"?pn={2**31}",
        "?pn=",
    ]
    page = "".join(f'<a href="{link}">' for link in links)
    assert evaluate_expression(spark, page_ids, [page]) == [[7000002, 4, 7]]
    assert evaluate_expression(spark, last_linked_page, [page, ""]) == [12, None]

    last_segment_portal = Portal(id_pattern="/([0-9]+)(?:[?#]|$)")
    assert evaluate_expression(
        spark, lambda html: page_ids(html, last_segment_portal), [page]
    ) == [[7000002, 7000002, 7]]


def test_other_currencies_can_be_configured(spark):
    page = "<h3>US$ 5,000</h3><h3>CHF 7</h3>"
    usd_portal = Portal(currencies=("US$",))
    assert evaluate_expression(
        spark, lambda html: page_prices(html, usd_portal), [page]
    ) == [[("US$", 5000)]]
    assert evaluate_expression(
        spark, lambda html: page_prices(html, DEFAULT_PORTAL), [page]
    ) == [[("CHF", 7)]]


def test_fingerprint_ends_with_hyphen_when_price_is_null(spark):
    def build_fingerprint(price_col):
        return fingerprint(lit(7), price_col.cast("bigint"))

    assert evaluate_expression(spark, build_fingerprint, ["12500000", None]) == [
        "7-12500000",
        "7-",
    ]


def test_invalid_date_stamps_parse_to_null(spark):
    stamps = [
        "240229",
        "230229",
        "991231",
        "000000",
        "24022",
        "2402290",
        "240229\n",
        "24-2-9",
        None,
    ]
    expected = [date(2024, 2, 29), None, date(2099, 12, 31), *[None] * 6]
    assert evaluate_expression(spark, stamp_date, stamps) == expected


def test_utc_date_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        end_of_day = lit(datetime(2024, 3, 25, 23, 59, 59, tzinfo=UTC))
        assert spark.range(1).select(utc_date(end_of_day)).first()[0] == date(
            2024, 3, 25
        )


def test_object_names_round_trip(spark):
    day = date(2024, 1, 2)
    city = "st_gallen_2_km_part_3"
    page_name = names.page_name(lit(day), lit(city), lit("2.5"), lit(12))
    document_name = names.document_name(lit(7), lit("240102"), lit(city), lit("2.5"))
    row = (
        spark.range(1)
        .select(
            names.parse_page_name(page_name), names.parse_document_name(document_name)
        )
        .first()
    )
    assert tuple(row) == ((day, city, "2.5", 12), (7, day, city, "2.5"))
