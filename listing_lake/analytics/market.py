"""Supply and pricing reports based on the current state of each listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    ln,
    sequence,
    when,
)

from listing_lake.functions.columns import is_finite
from listing_lake.operators.correlation import compute_correlations
from listing_lake.operators.joins import broadcast_or_salted_join, skew_join
from listing_lake.operators.latest import top_n_per_key
from listing_lake.operators.quantiles import exact_median
from listing_lake.records.properties import (
    PEER_GROUP_KEYS,
    clean_tags,
    get_current_listings,
    get_comparable_offers,
    with_price_per_m2,
    with_town,
)
from listing_lake.records.scrapes import filter_latest_day
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize

ROLLUP_LEVELS = ("region", "city", "category")
CORRELATED_FEATURES = ("surface", "rooms", "floor", "yearbuilt")
MIN_CORRELATED_OFFERS = 3
TAX_BAND_WIDTH = 10
MAX_TAX_RATE = 1000


def _load_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "property_table")


def add_peer_comparison(offers: DataFrame) -> DataFrame:
    """Add each offer's peer count (``peers``), peer median (``peer_ppm2``) and ratio to it (``price_ratio``).

    Peers are the offers with the same city and category, including the offer itself.
    """
    offers = materialize(offers)
    peer_medians = materialize(
        exact_median(offers, PEER_GROUP_KEYS, "ppm2", "peer_ppm2", count="peers")
    )
    with_peers = broadcast_or_salted_join(
        offers, peer_medians, PEER_GROUP_KEYS, spread_by="id"
    )
    return with_peers.withColumn("price_ratio", col("ppm2") / col("peer_ppm2"))


def best_value(spark: SparkSession, data_dir: str, per_city: int = 10) -> DataFrame:
    """Return the listings with the lowest price per square metre for each city and currency."""
    listings = get_current_listings(
        _load_property_table(spark, data_dir), "city", "currency", "price", "surface"
    )
    priced_listings = with_price_per_m2(listings, "price_per_m2").filter(
        "price > 0 AND surface > 0"
    )
    top_listings = top_n_per_key(
        priced_listings,
        ["city", "currency"],
        ["price_per_m2", "id"],
        per_city,
        "value_rank",
    )
    return top_listings.select(
        "city", "currency", "value_rank", "id", "price", "surface", "price_per_m2"
    )


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and the minimum, median and maximum price per city and currency."""
    group_keys = ["city", "currency"]
    listings = get_current_listings(
        _load_property_table(spark, data_dir), *group_keys, "price"
    )
    totals = listings.groupBy(group_keys).agg(
        count("*").alias("listings"),
        count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    summary = skew_join(
        totals,
        exact_median(listings, group_keys, "price", "median_price"),
        group_keys,
        "left",
    )
    return summary.select(
        *group_keys, "listings", "priced", "min_price", "median_price", "max_price"
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offer count, mean price and median price per square metre by region, city and category.

    ``depth`` is the number of grouping levels in a row, which distinguishes a subtotal from an unknown region.
    """
    offers = with_town(
        get_comparable_offers(_load_property_table(spark, data_dir), *PEER_GROUP_KEYS),
        load_table(spark, data_dir, "towns"),
    )
    depths = explode(sequence(lit(0), lit(len(ROLLUP_LEVELS))))
    expanded = offers.withColumn("depth", depths).withColumns(
        {
            name: when(col("depth") > i, col(name))
            for i, name in enumerate(ROLLUP_LEVELS)
        }
    )
    group_keys = ["depth", *ROLLUP_LEVELS]
    totals = expanded.groupBy(group_keys).agg(
        count("*").alias("offers"), avg("price").alias("mean_price")
    )
    return skew_join(
        totals, exact_median(expanded, group_keys, "ppm2", "median_ppm2"), group_keys
    )


def undervalued_listings(
    spark: SparkSession, data_dir: str, max_ratio: float = 0.85, min_peers: int = 5
) -> DataFrame:
    """Find active offers whose price per square metre is well below their peer median."""
    categorised_offers = get_comparable_offers(
        _load_property_table(spark, data_dir), *PEER_GROUP_KEYS
    ).filter("category IS NOT NULL")
    undervalued = add_peer_comparison(categorised_offers).filter(
        (col("peers") >= min_peers) & (col("price_ratio") < max_ratio)
    )
    active_ids = (
        filter_latest_day(load_table(spark, data_dir, "scraped_listings"))
        .select("id")
        .distinct()
    )
    return undervalued.join(active_ids, "id", "left_semi").select(
        "id", *PEER_GROUP_KEYS, "ppm2", "peer_ppm2", "peers", "price_ratio"
    )


def tag_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each feature tag, the median ratio of its offers' prices to their peer medians."""
    with_peers = add_peer_comparison(
        get_comparable_offers(
            _load_property_table(spark, data_dir), *PEER_GROUP_KEYS, "tags"
        )
    )
    offer_tags = materialize(
        with_peers.select(
            "city", "price_ratio", explode(clean_tags(col("tags"))).alias("tag")
        )
    )
    city_counts = offer_tags.groupBy("tag").agg(count_distinct("city").alias("cities"))
    premiums = exact_median(
        offer_tags, ["tag"], "price_ratio", "median_ratio", count="offers"
    )
    return premiums.join(city_counts, "tag").select(
        "tag", "offers", "cities", "median_ratio"
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate size, rooms, floor and year built with log price per square metre, by category."""
    offers = get_comparable_offers(
        _load_property_table(spark, data_dir), "category", *CORRELATED_FEATURES[1:]
    )
    numeric_features = offers.filter("category IS NOT NULL").withColumns(
        {name: col(name).try_cast("double") for name in CORRELATED_FEATURES}
    )
    pairs = numeric_features.unpivot(
        ["category", "ppm2"], list(CORRELATED_FEATURES), "feature", "value"
    )
    pairs = materialize(pairs.filter(is_finite(col("value")))).withColumn(
        "ln_ppm2", ln("ppm2")
    )
    correlations = compute_correlations(
        pairs, ["category", "feature"], "value", "ln_ppm2", y_order="ppm2"
    )
    return correlations.filter(col("pairs") >= MIN_CORRELATED_OFFERS).withColumnRenamed(
        "pairs", "offers"
    )


def tax_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median town price level by region and tax band, weighting all towns equally."""
    towns = load_table(spark, data_dir, "towns").filter(
        col("tax_rate").between(0, MAX_TAX_RATE)
    )
    tax_band = (floor(col("tax_rate") / TAX_BAND_WIDTH) * TAX_BAND_WIDTH).cast("int")
    town_medians = exact_median(
        get_comparable_offers(_load_property_table(spark, data_dir), "city"),
        ["city"],
        "ppm2",
        "level",
        count="offers",
    )
    banded_towns = materialize(
        town_medians.join(towns, "city").withColumn("tax_band", tax_band)
    )
    group_keys = ["region", "tax_band"]
    totals = banded_towns.groupBy(group_keys).agg(
        count("*").alias("towns"), F.sum("offers").alias("offers")
    )
    return skew_join(
        totals,
        exact_median(banded_towns, group_keys, "level", "median_level"),
        group_keys,
    )
