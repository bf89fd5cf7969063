"""Parse saved search result pages into listings and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, arrays_zip, col, posexplode, size

from listing_lake.functions.html import anchor_hrefs, heading_texts
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal
from listing_lake.operators.projection import with_columns_evaluated_once

# Sort order for deduplicating a listing's observations; the last is kept, regardless of file listing order.
OBSERVATION_ORDER = ["city", "radius", "page_no", "file_path", "pos"]


def page_ids(html: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Extract the listing ids that a page links to."""
    return portal.listing_ids(anchor_hrefs(html))


def page_prices(html: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Extract ``(currency, price)`` from each price heading on a page."""
    return portal.prices(heading_texts(html))


def last_linked_page(html: Column, portal: Portal = DEFAULT_PORTAL) -> Column:
    """Return the highest page number that a page links to, or null if there is none."""
    return array_max(portal.page_numbers(anchor_hrefs(html)))


def extract_page_elements(
    pages: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Add the array columns ``hrefs``, ``ids`` and ``prices``, extracted from each page's ``html``."""
    html = col("html")
    extracted = with_columns_evaluated_once(
        pages, hrefs=anchor_hrefs(html), prices=page_prices(html, portal)
    )
    return with_columns_evaluated_once(extracted, ids=portal.listing_ids(col("hrefs")))


def parse_pages(pages: DataFrame, portal: Portal = DEFAULT_PORTAL) -> DataFrame:
    """Replace each page's ``html`` with its extracted ``ids`` and ``prices``."""
    return extract_page_elements(pages, portal).drop("html", "hrefs")


def has_count_mismatch() -> Column:
    """Check whether a parsed page has different numbers of ids and prices.

    Prices are matched to ids by position only, so one extra link or heading would misalign every
    subsequent price. The entire page is rejected in that case.
    """
    return size("ids") != size("prices")


def rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages with a count mismatch, replacing ``ids`` and ``prices`` with their sizes."""
    counts = {name: size(name) for name in ("ids", "prices")}
    return parsed_pages.filter(has_count_mismatch()).withColumns(counts)


def explode_observations(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per listing, with ``pos``, ``id``, ``currency`` and ``price``."""
    page_cols = parsed_pages.drop("ids", "prices").columns
    pairs = posexplode(arrays_zip("ids", "prices")).alias("pos", "pair")
    return (
        parsed_pages.filter(~has_count_mismatch())
        .select(*page_cols, pairs)
        .select(*page_cols, "pos", col("pair.ids").alias("id"), "pair.prices.*")
    )
