"""Public transport distance reports. Uses staged documents, as the property table drops transit data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, when

from listing_lake.functions.columns import is_finite
from listing_lake.operators.flatten import flatten_structs
from listing_lake.operators.joins import skew_join
from listing_lake.operators.quantiles import exact_median
from listing_lake.operators.skyline import pareto_front
from listing_lake.records.properties import (
    MARKET_CURRENCY,
    PEER_GROUP_KEYS,
    COLUMN_PREFIX,
    STAGED_ORDER,
    TRANSIT_STOPS_COLUMN,
    get_current_listings,
)
from listing_lake.sources.dataset import load_table

# Maps each distance band to its exclusive upper bound in metres.
BANDS = {"under_250m": 250, "under_500m": 500, "under_1km": 1000}


def listings_with_distance(staged: DataFrame, *columns: str) -> DataFrame:
    """Return each staged listing's ``columns`` and ``distance`` to the nearest stop (null if unknown)."""
    min_distance = array_min(
        F.filter(col(TRANSIT_STOPS_COLUMN)["distance"], lambda distance: distance >= 0)
    )
    flattened = flatten_structs(staged).withColumn(
        f"{COLUMN_PREFIX}distance", min_distance
    )
    return get_current_listings(flattened, *columns, "distance", order=STAGED_ORDER)


def transit_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and median prices by city, currency and nearest-stop distance band."""
    staged = load_table(spark, data_dir, "staged_documents")
    band = when(col("distance").isNull(), "unknown")
    for label, upper_bound in BANDS.items():
        band = band.when(col("distance") < upper_bound, label)
    listings = listings_with_distance(staged, "city", "currency", "price").withColumn(
        "band", band.otherwise("beyond_1km")
    )
    group_keys = ["city", "currency", "band"]
    counts = listings.groupBy(group_keys).agg(count("*").alias("listings"))
    return skew_join(
        counts,
        exact_median(listings, group_keys, "price", "median_price"),
        group_keys,
        "left",
    )


def pareto_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal offers by price, size and transit distance per city and category."""
    staged = load_table(spark, data_dir, "staged_documents")
    candidates = listings_with_distance(
        staged, *PEER_GROUP_KEYS, "currency", "price", "surface"
    ).filter(
        (col("currency") == MARKET_CURRENCY)
        & (col("price") > 0)
        & (col("surface") > 0)
        & is_finite(col("surface"))
        & col("distance").isNotNull()
    )
    return pareto_front(
        candidates.drop("currency"),
        PEER_GROUP_KEYS,
        cost="price",
        steps="distance",
        gain="surface",
    )
