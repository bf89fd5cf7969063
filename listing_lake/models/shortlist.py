"""Buyer shortlist of the day's new offers that are underpriced and near public transport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_lake.analytics.spatial import amenity_distances
from listing_lake.analytics.transit import listings_with_distance
from listing_lake.functions.columns import is_finite
from listing_lake.models.valuation import MODEL_INPUTS, fit_price_model
from listing_lake.operators.latest import top_n_per_key
from listing_lake.records.properties import (
    MARKET_CURRENCY,
    MIN_PLAUSIBLE_PRICE,
    get_comparable_offers,
    with_town,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize

# A price below half of the estimate indicates a data entry error or a different type of sale.
MAX_DISCOUNT = 0.5


def attractive_offers(
    spark: SparkSession, data_dir: str, per_city: int = 5, max_stop_m: int = 500
) -> DataFrame:
    """Return each city's top staged offers near public transport, ranked by discount to estimate.

    The price model is trained on the property table and accounts for size, age, features and city.
    Each offer is enriched with its town's tax rate and the distance to the nearest school.
    """
    model = fit_price_model(
        materialize(
            get_comparable_offers(
                load_table(spark, data_dir, "property_table"), *MODEL_INPUTS
            )
        )
    )
    staged_df = load_table(spark, data_dir, "staged_documents")
    candidates_df = listings_with_distance(
        staged_df, "currency", "price", "surface", *MODEL_INPUTS, "lat", "lon"
    )
    eligible_df = candidates_df.filter(
        (col("currency") == MARKET_CURRENCY)
        & (col("price") >= MIN_PLAUSIBLE_PRICE)
        & (col("surface") > 0)
        & is_finite(col("surface"))
        & (col("distance") <= max_stop_m)
    )
    discount = col("discount")
    estimates_df = model.estimate(eligible_df).withColumn(
        "discount", 1 - col("price") / col("estimate")
    )
    underpriced_df = estimates_df.filter((discount > 0) & (discount <= MAX_DISCOUNT))
    top_offers_df = materialize(
        top_n_per_key(
            underpriced_df, ["city"], [discount.desc(), "id"], per_city, "rank"
        )
    )

    schools_df = load_table(spark, data_dir, "amenities").filter(
        col("kind") == "school"
    )
    school_distances_df = amenity_distances(
        top_offers_df.select("id", "lat", "lon"), schools_df
    )
    enriched_df = with_town(top_offers_df, load_table(spark, data_dir, "towns")).join(
        school_distances_df, "id", "left"
    )
    return enriched_df.select(
        *("city", "rank", "id", "category", "surface", "price", "estimate", "discount"),
        col("distance").alias("stop_m"),
        col("distance_m").alias("school_m"),
        "tax_rate",
    )
