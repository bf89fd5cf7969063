"""Scraped listing records, at a grain of one listing per search per day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from listing_lake.operators.latest import get_max_value, get_latest_records

PRICE = "last_normalized_price"
SNAPSHOT_SCHEMA = (
    f"run_date date, id bigint, fingerprint string, city string, radius string, {PRICE} bigint, "
    "currency string"
)
# Sort order for a listing's records within a day; the last determines that day's price.
RECORD_ORDER = ["scraped_at", "city", "radius"]
# Runs can be missed, so a listing is considered offline only when unseen for longer than this.
OFFLINE_AFTER_DAYS = 7


def filter_latest_day(records: DataFrame, day: date | None = None) -> DataFrame:
    """Return the records for the latest search date. Pass ``day`` if that date is already known."""
    day = day or get_max_value(records, "search_date")
    return records.filter(col("search_date") == lit(day))


def get_latest_snapshot(records: DataFrame, day: date | None = None) -> DataFrame:
    """Return ``id``, ``city``, ``radius`` and price for each listing seen on the latest search date."""
    return get_latest_records(
        filter_latest_day(records, day),
        ["id"],
        RECORD_ORDER,
        keep=["city", "radius", PRICE],
    )


def get_daily_prices(records: DataFrame) -> DataFrame:
    """Return the ``price`` per ``id`` and ``search_date``; null means "price on request".

    A listing has at most one row per calendar day, which keeps per-listing window partitions small.
    """
    price = max_by(PRICE, struct(*RECORD_ORDER))
    return records.groupBy("id", "search_date").agg(price.alias("price"))
