"""Asking-price estimation from a property's size, age, features and city."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    transform,
    when,
)

from listing_lake.models.features import (
    age_decades,
    clamp,
    property_features,
    property_labels,
    is_holdout,
)
from listing_lake.operators.joins import broadcast_or_salted_join
from listing_lake.operators.quantiles import exact_median, overall_median
from listing_lake.operators.regression import linear_combination, compute_scatter_matrix
from listing_lake.operators.sparse_regression import (
    sum_of_effects,
    term,
    compute_gram_matrix,
)
from listing_lake.records.properties import (
    MARKET_CURRENCY,
    MIN_PLAUSIBLE_PRICE,
    get_current_listings,
    get_comparable_offers,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import (
    materialize,
    save_intermediate,
    run_concurrently,
)

log = logging.getLogger(__name__)

HEDONIC_TAGS = ("view", "garden", "lift")
# Columns required by the price model, in addition to price and surface.
MODEL_INPUTS = ("city", "category", "rooms", "year_built", "tags")

# Offers further than this from their category median, on a log scale, are treated as typos.
MAX_LOG_DEVIATION = 1.5
# Prior weight, as a number of offers, that shrinks feature and city effects towards zero.
PRIOR_OFFERS = 1.0


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on size, age and features, with city fixed effects."""
    property_df = load_table(spark, data_dir, "property_table")
    homes_df = get_comparable_offers(
        property_df, "city", "category", "year_built", "tags"
    ).filter(
        col("category").isin("flat", "house")
        & (col("price") >= MIN_PLAUSIBLE_PRICE)
        & col("year_built").isNotNull()
    )
    terms = {
        "ln_surface": ln("surface"),
        "age_decades": age_decades(),
        "house": col("category") == "house",
        **{tag: array_contains("tags", tag).eqNullSafe(True) for tag in HEDONIC_TAGS},
    }
    scatter = compute_scatter_matrix(
        homes_df, list(terms.values()), ln("price"), within=["city"]
    )
    coefficient_rows = [
        (name, float(value), scatter.rows)
        for name, value in zip(terms, scatter.solve(), strict=True)
    ]
    return create_local_df(
        spark, coefficient_rows, "term string, coefficient double, offers bigint"
    )


@dataclass(frozen=True)
class PriceModel:
    """Additive model of log price per square metre: category level, city and feature effects."""

    typical_ppm2: float
    category_levels: DataFrame
    city_effects: DataFrame
    common_effect: float
    feature_effect: Column

    def estimate(self, listings_df: DataFrame) -> DataFrame:
        """Add an ``estimate`` to listings with a positive surface. ``price`` is not used."""
        df = listings_df.withColumn("labels", property_labels())
        df = broadcast_or_salted_join(
            df, self.category_levels, ["category"], "id", "left"
        )
        df = broadcast_or_salted_join(df, self.city_effects, ["city"], "id", "left")
        level = coalesce("level", ln(lit(self.typical_ppm2)))
        effects = (
            self.feature_effect + self.common_effect + coalesce("city_effect", lit(0.0))
        )
        ppm2 = exp(
            level + clamp(effects, -2 * MAX_LOG_DEVIATION, 2 * MAX_LOG_DEVIATION)
        )
        return df.select(
            *listings_df.columns, (ppm2 * col("surface")).alias("estimate")
        )


def fit_price_model(training_df: DataFrame) -> PriceModel:
    """Fit the model on listings with a positive price and surface. The input is read several times.

    Size, room and age coefficients are fitted within each city and category. An effect for every tag
    and category, however rare, is then fitted on the within-city residuals.
    """
    spark = training_df.sparkSession
    df = training_df.withColumns(
        {"ppm2": col("price") / col("surface"), "labels": property_labels()}
    )
    medians_df = exact_median(df, ["category"], "ppm2", "median")
    median_ppm2, levels_df = run_concurrently(
        spark,
        lambda: overall_median(df, "ppm2"),
        lambda: materialize(medians_df.select("category", ln("median").alias("level"))),
    )
    deviation = ln("ppm2") - col("level")
    inliers_df = broadcast_or_salted_join(df, levels_df, ["category"], "id").filter(
        F.abs(deviation) <= MAX_LOG_DEVIATION
    )

    features = list(property_features().values())
    coefficients = compute_scatter_matrix(
        inliers_df, features, deviation, within=["city", "category"]
    ).solve(ridge=PRIOR_OFFERS)
    property_effect = linear_combination(features, coefficients)

    city_means_df = materialize(
        inliers_df.groupBy("city").agg(avg(deviation - property_effect).alias("usual"))
    )
    label_terms = transform("labels", lambda label: term(label, lit(1)))
    gram = compute_gram_matrix(
        broadcast_or_salted_join(inliers_df, city_means_df, ["city"], "id"),
        label_terms,
        deviation - property_effect - col("usual"),
    )
    feature_effect = property_effect + sum_of_effects(
        spark, col("labels"), gram.solve(PRIOR_OFFERS)
    )

    city_residuals = save_intermediate(
        inliers_df.groupBy("city").agg(
            count("*").alias("offers"),
            avg(deviation - feature_effect).alias("residual"),
        ),
        common=avg("residual"),
    )
    intercept = city_residuals.metrics["common"] or 0.0
    shrinkage_factor = col("offers") / (col("offers") + PRIOR_OFFERS)
    return PriceModel(
        typical_ppm2=median_ppm2 or 1.0,
        category_levels=levels_df,
        city_effects=city_residuals.rows.select(
            "city",
            ((col("residual") - intercept) * shrinkage_factor).alias("city_effect"),
        ),
        common_effect=intercept,
        feature_effect=feature_effect,
    )


def compute_holdout_errors(
    estimates_df: DataFrame, typical_ppm2: float
) -> dict[str, float]:
    """Return the median relative error of the ``model`` and of a ``baseline``.

    The baseline predicts a constant price per square metre.
    """
    predictions_df = estimates_df.filter(col("price") > 0).select(
        "price",
        col("estimate").alias("model"),
        (col("surface") * typical_ppm2).alias("baseline"),
    )
    errors_df = predictions_df.unpivot(
        "price", ["model", "baseline"], "method", "guess"
    ).withColumn("error", F.abs(col("guess") - col("price")) / col("price"))
    return dict(exact_median(errors_df, ["method"], "error", "median").collect())


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for unpriced listings, and for holdout listings to evaluate the model."""
    property_df = load_table(spark, data_dir, "property_table")
    listings_df = materialize(
        get_current_listings(
            property_df, "currency", "price", "surface", *MODEL_INPUTS
        ).filter((col("currency") == MARKET_CURRENCY) & (col("surface") > 0))
    )
    has_price = (col("price") > 0).eqNullSafe(True)
    is_training = has_price & ~is_holdout()
    model = fit_price_model(listings_df.filter(is_training))
    estimates_df = materialize(
        model.estimate(listings_df.filter(~is_training)).select(
            "id", "price", "surface", "estimate"
        )
    )
    log.info(
        "median error on held-out offers: %s",
        compute_holdout_errors(estimates_df, model.typical_ppm2),
    )
    subset = when(has_price, "held_out").otherwise("unpriced")
    return estimates_df.select("id", subset.alias("subset"), "price", "estimate")
