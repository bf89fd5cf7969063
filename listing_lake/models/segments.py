"""Market segmentation by price and size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    ln,
    stddev_pop,
    struct,
)

from listing_lake.records.properties import MIN_PLAUSIBLE_PRICE, get_comparable_offers
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import save_intermediate

AXES = ("ln_price", "ln_surface")
# A log-scale standard deviation below this is floating-point noise; the feature is constant.
_VARIANCE_EPSILON = 1e-12


def market_segments(spark: SparkSession, data_dir: str, segments: int = 6) -> DataFrame:
    """Cluster offers with k-means on standardised log price and size; segment 1 is the cheapest."""
    offers_df = get_comparable_offers(load_table(spark, data_dir, "property_table"))
    points = save_intermediate(
        offers_df.filter(col("price") >= MIN_PLAUSIBLE_PRICE).select(
            "id", ln("price").alias("ln_price"), ln("surface").alias("ln_surface")
        )
    )
    if not points.count:
        return points.rows.select("id", lit(1).alias("segment"))

    feature_stats = points.rows.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in AXES)
    ).first()
    scaled_features = [
        (col(feature) - mean) / stddev if stddev > _VARIANCE_EPSILON else lit(0.0)
        for feature, (mean, stddev) in zip(AXES, feature_stats, strict=True)
    ]
    features_df = points.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    clustered_df = (
        KMeans(k=segments, seed=1, maxIter=100, tol=0.005)
        .fit(features_df)
        .transform(features_df)
    )

    cluster_means = (
        clustered_df.groupBy("prediction").agg(avg("ln_price").alias("level")).collect()
    )
    clusters_by_price = [
        row.prediction for row in sorted(cluster_means, key=lambda row: row.level)
    ]
    segment = array_position(lit(clusters_by_price), col("prediction")).cast("int")
    return clustered_df.select("id", segment.alias("segment"))
