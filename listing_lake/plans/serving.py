"""Build and publish the denormalized serving table used by dashboards."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from listing_lake.functions.dates import stamp_date
from listing_lake.records.properties import (
    get_current_listings,
    with_price_per_m2,
    with_town,
)
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_SEARCH = ("city", "radius")
_DESCRIPTION = (
    "category",
    "title",
    "price",
    "currency",
    "surface",
    "rooms",
    "floor",
    "year_built",
)
_LOCATION = ("zip", "lat", "lon")


def build_serving_rows(table: DataFrame, towns: DataFrame) -> DataFrame:
    """Return one row per current listing, enriched with town attributes, using types portable across databases."""
    listings_df = get_current_listings(
        table, "searchdate", *_SEARCH, *_DESCRIPTION, *_LOCATION, "tags"
    )
    return with_price_per_m2(with_town(listings_df, towns), "price_per_m2").select(
        "id",
        stamp_date(col("searchdate")).alias("search_date"),
        *_SEARCH,
        "region",
        "tax_rate",
        *_DESCRIPTION,
        "price_per_m2",
        *_LOCATION,
        to_json("tags").alias("tags"),
    )


def publish(lake: Lake, towns: DataFrame) -> DataFrame:
    """Overwrite the serving table atomically so that readers never see a partial write."""
    serving_table = VersionedTable(lake.spark, lake.output_path("serving"), ["id"])
    version = serving_table.overwrite(
        build_serving_rows(lake.properties.read(), towns), "publish"
    )
    log.info("published %d listings at %s", version.rows, version.location)
    return serving_table.read(version.number)


def publish_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the serving table, with one row of scalar columns per listing."""
    return publish(
        create_scratch_lake(spark, seeded_from=data_dir),
        load_table(spark, data_dir, "towns"),
    )
