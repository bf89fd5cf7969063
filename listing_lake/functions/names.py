"""Build request URLs, and build and parse the file names of saved pages and documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    split_part,
    struct,
    substring_index,
    when,
)

from listing_lake.functions.dates import date_stamp, stamp_date

# The portal's URL templates. ``map=1`` restricts results to listings with a price heading.
SEARCH_URL = "%s%s?r=%s&map=1"
PAGE_URL = "%s%s?pn=%s&r=%s&map=1"

# File name templates and the regexes that parse them. A city may contain underscores; a radius may not.
PAGE_NAME = "%s_real_estate_data_%s_%s_km_part_%s.html"
PAGE_NAME_GLOB = PAGE_NAME.replace("%s", "*")
PAGE_NAME_PATTERN = (
    r"(?s)\A([0-9]{6})_real_estate_data_(.+)_([^_]+)_km_part_([0-9]+)\.html\z"
)
DOCUMENT_NAME = "%s_%s_%s_%skm.gz"
DOCUMENT_NAME_PATTERN = r"(?s)\A([0-9]+)_([0-9]{6})_(.+)_([^_]+)km\.gz\z"

Text = Column | str


def search_url(base_url: Text, city: Text, radius: Text) -> Column:
    """Build the URL of a search's landing page, whose pagination links give the page count."""
    return when(isnotnull(base_url), format_string(SEARCH_URL, base_url, city, radius))


def page_url(base_url: Text, city: Text, radius: Text, page_no: Text) -> Column:
    """Build the URL of a result page, or return null if the base URL is null."""
    return when(
        isnotnull(base_url), format_string(PAGE_URL, base_url, city, page_no, radius)
    )


def detail_url(endpoint: str, listing_id: Column) -> Column:
    """Build the API URL for a listing's details."""
    return concat(lit(endpoint), listing_id.cast("string"))


def page_name(day: Text, city: Text, radius: Text, page_no: Text) -> Column:
    """Build the file name of a saved result page."""
    return format_string(PAGE_NAME, date_stamp(day), city, radius, page_no)


def document_name(listing_id: Text, stamp: Text, city: Text, radius: Text) -> Column:
    """Build the object name of a detail document."""
    return format_string(DOCUMENT_NAME, listing_id, stamp, city, radius)


def base_name(path: Text) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def parse_document_date(name: Column) -> Column:
    """Parse the date in the second field of a document's base name, or return null if invalid.

    The whole field must match, so an id that happens to contain a date stamp is never read as a date.
    """
    return stamp_date(split_part(name, lit("_"), lit(2)))


def parse_page_name(name: Column) -> Column:
    """Parse a page's base name into ``(search_date, city, radius, page_no)``, or null if malformed."""
    stamp, city, radius, page_digits = (
        regexp_extract(name, PAGE_NAME_PATTERN, group) for group in range(1, 5)
    )
    search_date = stamp_date(stamp)
    page_no = page_digits.try_cast("int")
    fields = struct(
        search_date.alias("search_date"),
        city.alias("city"),
        radius.alias("radius"),
        page_no.alias("page_no"),
    )
    return when(search_date.isNotNull() & page_no.isNotNull(), fields)


def parse_document_name(name: Column) -> Column:
    """Parse a document's base name into ``(id, search_date, city, radius)``, or null if malformed."""
    id_digits, stamp, city, radius = (
        regexp_extract(name, DOCUMENT_NAME_PATTERN, group) for group in range(1, 5)
    )
    search_date = stamp_date(stamp)
    listing_id = id_digits.try_cast("bigint")
    fields = struct(
        listing_id.alias("id"),
        search_date.alias("search_date"),
        city.alias("city"),
        radius.alias("radius"),
    )
    return when(search_date.isNotNull() & listing_id.isNotNull(), fields)
