"""Models of asking-price changes after a listing is published, trained on the raw history."""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    lag,
    lit,
    ln,
    row_number,
    unix_date,
    when,
)

from listing_lake.analytics.history import monthly_documents
from listing_lake.models.features import clamp, property_features, is_holdout
from listing_lake.models.valuation import fit_price_model
from listing_lake.operators.regression import linear_combination
from listing_lake.records.documents import (
    build_document_history,
    known,
    get_latest_documents,
)
from listing_lake.sources.dataset import load_table
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import materialize, save_intermediate

log = logging.getLogger(__name__)

# A price that changes by more than this factor is treated as a data entry error.
MAX_PRICE_FACTOR = 2
CUT_HORIZON_DAYS = 60
# Cap on the absolute log ratio of price to estimate; larger values add no signal.
MAX_PREMIUM = 0.3


def property_fields() -> dict[str, Column]:
    """Return the document fields that describe the property, keyed by model input name."""
    return {
        "currency": known("currency"),
        "category": known("category"),
        "surface": known("surface"),
        "rooms": known("rooms"),
        "year_built": known("yearBuilt"),
        "tags": known("tags"),
    }


def is_plausible_price_change(old_price: Column, new_price: Column) -> Column:
    """Check whether two positive prices of a listing are within a factor of two of each other."""
    old_price = old_price.cast("decimal(20,0)")
    new_price = new_price.cast("decimal(20,0)")
    return (new_price * MAX_PRICE_FACTOR >= old_price) & (
        new_price <= old_price * MAX_PRICE_FACTOR
    )


def with_premium(listings_df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``premium``, the clamped log ratio of asking price to estimated price; 0 if unknown."""
    model = fit_price_model(training.filter((col("price") > 0) & (col("surface") > 0)))
    premium = clamp(ln("price") - ln("estimate"), -MAX_PREMIUM, MAX_PREMIUM)
    return model.estimate(listings_df).withColumn("premium", premium).drop("estimate")


def _fit_monthly_index(
    month_pairs: Iterable[Row], months: list[date]
) -> list[float | None]:
    """Fit monthly log price levels by least squares, with the first month fixed at 0.

    Months that no chain of pairs connects to the first month get None.
    """
    month_to_index = {month: i for i, month in enumerate(months)}
    laplacian = np.zeros((len(months), len(months)))
    rhs = np.zeros(len(months))
    for pair in month_pairs:
        indices = [month_to_index[pair.earlier], month_to_index[pair.later]]
        laplacian[np.ix_(indices, indices)] += pair.pairs * np.array([[1, -1], [-1, 1]])
        rhs[indices] += [-pair.movement, pair.movement]

    reachable = np.arange(len(months)) == 0
    while (
        expanded := reachable | (laplacian[reachable] != 0).any(axis=0)
    ).sum() > reachable.sum():
        reachable = expanded
    free_indices = np.flatnonzero(reachable)[1:]
    levels = np.zeros(len(months))
    levels[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        float(level) if is_reachable else None
        for level, is_reachable in zip(levels, reachable, strict=True)
    ]


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index from repeat observations, unaffected by the property mix.

    Spark sums the log price changes for each pair of months. Timestamps cover at most 1,200
    months, so the aggregates are small enough to collect and solve on the driver.
    """
    history_df = build_document_history(
        load_table(spark, data_dir, "raw_documents"), currency=known("currency")
    )
    listing_window = Window.partitionBy("id").orderBy("month_start")
    price_pairs_df = monthly_documents(history_df).select(
        lag("month_start").over(listing_window).alias("earlier"),
        col("month_start").alias("later"),
        lag("price").over(listing_window).alias("earlier_price"),
        "price",
    )
    month_pairs = (
        price_pairs_df.filter(
            is_plausible_price_change(col("earlier_price"), col("price"))
        )
        .groupBy("earlier", "later")
        .agg(
            count("*").alias("pairs"),
            F.sum(ln(col("price") / col("earlier_price"))).alias("movement"),
        )
        .collect()
    )
    pair_counts: dict[date, int] = {}
    for pair in month_pairs:
        for month in (pair.earlier, pair.later):
            pair_counts[month] = pair_counts.get(month, 0) + pair.pairs
    months = sorted(pair_counts)
    index_rows = [
        (
            month,
            None if level is None else 100 * float(np.exp(level)),
            pair_counts[month],
        )
        for month, level in zip(
            months, _fit_monthly_index(month_pairs, months), strict=True
        )
    ]
    return create_local_df(
        spark, index_rows, "month_start date, price_index double, pairs bigint"
    )


def label_price_cuts(history_df: DataFrame) -> DataFrame:
    """Return each listing's first daily record, with its ``was_cut`` label and ``last_seen`` date.

    ``was_cut`` is true if a lower positive price appears within ``CUT_HORIZON_DAYS`` days.
    """
    daily_df = get_latest_documents(history_df, "search_date")
    listing_window = Window.partitionBy("id").orderBy(unix_date("search_date"))
    horizon_window = listing_window.rangeBetween(1, CUT_HORIZON_DAYS)
    min_future_price = F.min(when(col("price") > 0, col("price"))).over(horizon_window)
    labeled_df = daily_df.withColumns(
        {
            "day_no": row_number().over(listing_window),
            "was_cut": (min_future_price < col("price")).eqNullSafe(True),
            "last_seen": F.max("search_date").over(Window.partitionBy("id")),
        }
    )
    return labeled_df.filter("day_no = 1").drop("day_no")


def compute_roc_auc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None if either class is missing.

    Scores from 0 to 1 are split into 1,000 buckets. Pairs within a bucket are compared by score,
    and pairs across buckets are counted from the bucket totals.
    """
    bucket = floor(col(score_col) * 1000).alias("band")
    negatives = col("false_cases")
    score_counts_df = scored_df.groupBy(bucket, score_col).agg(
        count_if(label_col).alias("true_cases"),
        count_if(~col(label_col)).alias("false_cases"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("band").orderBy(score_col))
        - negatives / 2
    )
    concordant_df = score_counts_df.withColumn(
        "wins", col("true_cases") * negatives_below
    )
    bucket_totals = (
        concordant_df.groupBy("band").sum("true_cases", "false_cases", "wins").collect()
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positive_count, negative_count, concordant_in_bucket in sorted(
        bucket_totals
    ):
        concordant_pairs += concordant_in_bucket + positive_count * total_negatives
        total_positives = total_positives + positive_count
        total_negatives = total_negatives + negative_count
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _fit_cut_probability(training: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression on ``was_cut`` and return the probability as a column expression.

    Falls back to the Laplace-smoothed base rate if either class is missing.
    """
    examples = save_intermediate(
        training.select(
            array(*features).alias("values"),
            col("was_cut").cast("double").alias("label"),
        ),
        cuts=count_if(col("label") > 0),
    )
    cut_count = examples.metrics["cuts"]
    if cut_count in (0, examples.count):
        return lit((cut_count + 1) / (examples.count + 2))
    regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    model = regression.fit(
        examples.rows.withColumn("features", array_to_vector(col("values")))
    )
    return 1 / (
        1
        + exp(
            -model.intercept
            - linear_combination(features, model.coefficients.toArray())
        )
    )


def predict_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout listing's probability of a price cut within 60 days, and its label.

    Features come only from a listing's first document. The main predictor is the premium over
    comparable properties.
    """
    history_df = build_document_history(
        load_table(spark, data_dir, "raw_documents"), **property_fields()
    )
    first_records = save_intermediate(
        label_price_cuts(history_df), last_day=F.max("last_seen")
    )
    last_day = first_records.metrics["last_day"]
    cutoff_date = last_day and last_day - timedelta(days=CUT_HORIZON_DAYS)
    eligible_df = first_records.rows.filter(
        (col("price") > 0) & (col("search_date") <= lit(cutoff_date))
    )
    listings_df = with_premium(
        eligible_df, training=first_records.rows.filter(~is_holdout())
    )

    features = [col("premium"), F.abs("premium"), *property_features().values()]
    probability = _fit_cut_probability(listings_df.filter(~is_holdout()), features)
    scored_df = materialize(
        listings_df.filter(is_holdout()).select(
            "id", "was_cut", probability.alias("score")
        )
    )
    log.info(
        "held-out area under the ROC curve: %s",
        compute_roc_auc(scored_df, "score", "was_cut"),
    )
    return scored_df
