"""Parse saved search result pages into daily snapshots of listings and prices."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    posexplode,
    size,
    when,
)

from listing_lake.functions.dates import in_utc_date_range, utc_date
from listing_lake.functions.html import anchor_hrefs
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal, fingerprint
from listing_lake.operators.latest import get_latest_records
from listing_lake.records.pages import (
    OBSERVATION_ORDER,
    has_count_mismatch,
    page_ids,
    page_prices,
    parse_pages,
    rejected_pages,
    extract_page_elements,
    explode_observations,
)
from listing_lake.records.scrapes import PRICE
from listing_lake.sources.dataset import load_table
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import (
    materialize,
    overwrite_day_partitions,
    run_concurrently,
)

log = logging.getLogger(__name__)


def snapshots(parsed_df: DataFrame) -> DataFrame:
    """Return the latest observation per ``run_date`` and listing, from pages whose id and price counts match."""
    latest_df = get_latest_records(
        explode_observations(parsed_df),
        ["run_date", "id"],
        OBSERVATION_ORDER,
        keep=["city", "radius", "price", "currency"],
    )
    return latest_df.select(
        "run_date",
        "id",
        fingerprint(col("id"), col("price")).alias("fingerprint"),
        "city",
        "radius",
        col("price").alias(PRICE),
        "currency",
    )


@dataclass(frozen=True)
class ScrapeResult:
    """The saved snapshots and daily counts of pages, rejected pages and listings."""

    snapshots: DataFrame
    counts: dict[date, dict[str, int]]


class _PageCounts(NamedTuple):
    pages: int = 0
    rejected: int = 0
    with_listings: int = 0


def _count_pages(
    parsed_df: DataFrame, days: Collection[date]
) -> dict[date, _PageCounts]:
    """Count pages per run date, with zero counts for any of ``days`` that have no pages."""
    counts_df = parsed_df.groupBy("run_date").agg(
        count("*"),
        count_if(has_count_mismatch()),
        count_if(~has_count_mismatch() & (size("ids") > 0)),
    )
    return dict.fromkeys(days, _PageCounts()) | {
        day: _PageCounts(*counts) for day, *counts in counts_df.collect()
    }


def scrape(
    pages: DataFrame,
    lake: Lake,
    days: Collection[date] = (),
    portal: Portal = DEFAULT_PORTAL,
) -> ScrapeResult:
    """Write snapshots for ``days`` (default: all) and quarantine pages whose id and price counts differ.

    A page's run date is the UTC date on which its file was saved. The HTML is read once, and only
    the parsed values are materialized.
    """
    pages = pages.withColumn("run_date", utc_date("modified_at"))
    if days:
        in_date_range = in_utc_date_range(col("modified_at"), min(days), max(days))
        pages = pages.filter(in_date_range & col("run_date").isin(*days))
    parsed_df = materialize(parse_pages(pages, portal).hint("rebalance"))

    page_counts = _count_pages(parsed_df, days)
    days_without_listings = [
        day for day, day_counts in page_counts.items() if not day_counts.with_listings
    ]
    days_without_rejects = [
        day for day, day_counts in page_counts.items() if not day_counts.rejected
    ]
    run_concurrently(
        lake.spark,
        lambda: overwrite_day_partitions(
            snapshots(parsed_df),
            lake.output_path("snapshots"),
            "run_date",
            days_without_listings,
        ),
        lambda: overwrite_day_partitions(
            rejected_pages(parsed_df),
            lake.quarantine_path("pages"),
            "run_date",
            days_without_rejects,
        ),
    )

    snapshots_df = lake.snapshots(page_counts)
    listing_counts = dict(snapshots_df.groupBy("run_date").count().collect())
    counts = {
        day: {
            "pages": day_counts.pages,
            "rejected_pages": day_counts.rejected,
            "listings": listing_counts.get(day, 0),
        }
        for day, day_counts in sorted(page_counts.items())
    }
    for day, metrics in counts.items():
        log.info("scraped %s: %s", day, metrics)
    return ScrapeResult(snapshots_df, counts)


def _explode_with_position(pages: DataFrame, array_col: Column, name: str) -> DataFrame:
    exploded_df = pages.select("file_path", posexplode(array_col).alias("pos", name))
    return exploded_df.withColumn("pos", col("pos") + 1)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the href of every link on each page, numbered in document order."""
    pages = load_table(spark, data_dir, "search_pages")
    return _explode_with_position(pages, anchor_hrefs(col("html")), "href")


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing id from every detail link on each page, numbered in document order."""
    return _explode_with_position(
        load_table(spark, data_dir, "search_pages"), page_ids(col("html")), "id"
    )


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the currency and integer price from every price heading on each page, numbered in document order."""
    pages = load_table(spark, data_dir, "search_pages")
    return _explode_with_position(pages, page_prices(col("html")), "quote").select(
        "file_path", "pos", "quote.*"
    )


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's id and price counts match, and the highest page number it links to."""
    elements_df = extract_page_elements(load_table(spark, data_dir, "search_pages"))
    id_count = size("ids")
    price_count = size("prices")
    status = (
        when(col("html") == "", "empty")
        .when(id_count > price_count, "more_ids")
        .when(id_count < price_count, "more_prices")
        .when(id_count == 0, "no_listings")
        .otherwise("ok")
    )
    return elements_df.select(
        "file_path",
        id_count.alias("ids"),
        price_count.alias("prices"),
        status.alias("verdict"),
        array_max(DEFAULT_PORTAL.page_numbers(col("hrefs"))).alias("last_linked_page"),
    )
