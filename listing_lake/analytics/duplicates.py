"""Detect properties listed under multiple ids by matching on photos or on address and size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    date_diff,
    explode,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    transform,
    trim,
)

from listing_lake.functions import json_values as jv
from listing_lake.operators.components import connected_components, label_components
from listing_lake.operators.joins import skew_join
from listing_lake.records.documents import (
    DOCUMENT_ORDER,
    detail,
    build_document_history,
    known,
    get_latest_documents,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize

# A photo used by more listings than this is treated as a placeholder and ignored for matching.
MAX_LISTINGS_PER_PHOTO = 20
ADDRESS = ["zip", "street", "rooms", "surface"]


def _link_by_keys(
    rows: DataFrame, keys: list[str], max_listings: int | None = None
) -> DataFrame:
    """Link each id to the lowest id with the same keys, which yields the same components as linking all pairs."""
    listing_count = col("listings")
    groups = rows.groupBy(keys).agg(
        F.min("id").alias("least_id"), count("*").alias("listings")
    )
    is_linkable = (
        listing_count > 1
        if max_listings is None
        else listing_count.between(2, max_listings)
    )
    return skew_join(rows, groups.filter(is_linkable), keys).select("id", "least_id")


def property_groups(raw_documents: DataFrame) -> DataFrame:
    """Return each listing's ``group_id``, ``group_size``, ``first_date`` and ``first_price``.

    Listings are matched on their latest documents, and each group is a connected component of the matches.
    """
    photo_urls = transform(
        detail("images", jv.as_list), lambda image: jv.as_string(image, "$.url")
    )
    history = build_document_history(
        raw_documents,
        photos=array_distinct(photo_urls),
        zip=known("address.zip"),
        street=nullif(lower(trim(known("address.street"))), lit("")),
        rooms=known("rooms"),
        surface=known("surface"),
    )
    first_seen_aggs = {
        "first_date": F.min("search_date"),
        "first_price": min_by("price", struct(DOCUMENT_ORDER)),
    }
    listings = materialize(
        get_latest_documents(history, **first_seen_aggs).select(
            "id", "photos", *ADDRESS, *first_seen_aggs
        )
    )

    listing_photos = listings.select("id", explode("photos").alias("photo")).dropna()
    edges = _link_by_keys(
        listing_photos, ["photo"], MAX_LISTINGS_PER_PHOTO
    ).unionByName(_link_by_keys(listings.select("id", *ADDRESS).dropna(), ADDRESS))
    components = connected_components(edges, "id", "least_id")
    groups = label_components(listings.select("id", *first_seen_aggs), "id", components)
    return groups.withColumnsRenamed(
        {"component": "group_id", "component_size": "group_size"}
    )


def same_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each listing, the lowest id and the number of ids that advertise the same property."""
    groups = property_groups(load_table(spark, data_dir, "raw_documents"))
    return groups.select("id", "group_id", "group_size")


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that look new but advertise a property previously listed under another id.

    The result shows how long the property has really been on the market and its original asking price.
    """
    groups = property_groups(load_table(spark, data_dir, "raw_documents")).filter(
        "group_size > 1"
    )
    original_listing = F.min(struct("first_date", "id", "first_price")).alias(
        "original"
    )
    with_original = skew_join(
        groups, groups.groupBy("group_id").agg(original_listing), ["group_id"]
    )
    return with_original.filter(col("first_date") > col("original.first_date")).select(
        "id",
        col("first_date").alias("listed_on"),
        col("first_price").alias("price"),
        col("original.id").alias("original_id"),
        col("original.first_price").alias("original_price"),
        date_diff("first_date", "original.first_date").alias("days_earlier"),
    )
