"""Derive current listings and offers from property table and staging zone rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lower, transform, trim, when

from listing_lake.functions.columns import quoted
from listing_lake.functions.geo import valid_coordinates
from listing_lake.operators.joins import broadcast_or_salted_join
from listing_lake.operators.latest import get_latest_records

COLUMN_PREFIX = "propertydetails_"
KEY_COLUMN = f"{COLUMN_PREFIX}id"
TRANSIT_STOPS_COLUMN = f"{COLUMN_PREFIX}commutetimes_defaultpois_transportations"
# Maps the short column names used by jobs to field names, where the two differ.
FIELD_NAMES = {
    "price": "normalizedprice",
    "city": "searchcity",
    "radius": "searchradius",
    "year_built": "yearbuilt",
    "zip": "address_zip",
    "lat": "address_geo_lat",
    "lon": "address_geo_lon",
}
# Sort order for a listing's stored rows; the last is current. Tied rows are duplicates.
ROW_ORDER = [
    f"{COLUMN_PREFIX}{name}"
    for name in ("searchdate", "searchcity", "searchradius", "propertyid")
]
STAGED_ORDER = [*ROW_ORDER[:3], "object_name"]

MARKET_CURRENCY = "CHF"
# Offers are compared within groups that share these keys.
PEER_GROUP_KEYS = ["city", "category"]
# Asking prices below this are placeholders.
MIN_PLAUSIBLE_PRICE = 10_000


def property_col(name: str) -> Column:
    """Return the property table column for a short name."""
    return col(COLUMN_PREFIX + FIELD_NAMES.get(name, name))


def select_short_names(
    table: DataFrame, *names: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select flattened property columns aliased to their short names, plus the columns in ``also``."""
    return table.select(*(property_col(name).alias(name) for name in names), *also)


def get_current_listings(
    table: DataFrame, *names: str, order: list[str] = ROW_ORDER
) -> DataFrame:
    """Return ``id`` and the named columns from each listing's current row."""
    rows = select_short_names(
        table.filter(property_col("id").isNotNull()), "id", *names, also=order
    )
    return get_latest_records(rows, ["id"], order, keep=names)


def get_current_rows(table: DataFrame, order: list[str] = ROW_ORDER) -> DataFrame:
    """Return each listing's current row with all columns in their original order."""
    rows = get_latest_records(
        table.filter(property_col("id").isNotNull()), [KEY_COLUMN], order
    )
    return rows.select(*map(quoted, table.columns))


def with_price_per_m2(listings: DataFrame, name: str = "ppm2") -> DataFrame:
    """Add the price per square metre, which is null unless price and surface are positive."""
    price, surface = col("price"), col("surface")
    return listings.withColumn(name, when((price > 0) & (surface > 0), price / surface))


def get_comparable_offers(
    table: DataFrame, *names: str, currency: str = MARKET_CURRENCY
) -> DataFrame:
    """Return the current listings in ``currency`` that have a positive price and surface.

    The result has ``id``, ``price``, ``surface``, ``ppm2`` and the named columns. The filter runs
    after deduplication, so a listing whose current row fails it never falls back to an older row.
    """
    listings = with_price_per_m2(
        get_current_listings(table, "currency", "price", "surface", *names)
    )
    is_comparable = (
        (col("currency") == currency) & (col("price") > 0) & (col("surface") > 0)
    )
    return listings.filter(is_comparable).drop("currency")


def located(df: DataFrame) -> DataFrame:
    """Return the rows with valid ``lat`` and ``lon`` coordinates."""
    return df.filter(valid_coordinates(col("lat"), col("lon")))


def clean_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, dropping null and empty values."""
    cleaned = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def with_town(df: DataFrame, towns: DataFrame) -> DataFrame:
    """Left join ``region`` and ``tax_rate`` on ``city``; both are null for an unknown city."""
    town_lookup = towns.select("city", "region", "tax_rate")
    return broadcast_or_salted_join(
        df, town_lookup, ["city"], spread_by="id", how="left"
    )
