"""Rank the property features, locations and trends that explain changes in asking prices."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_list,
    concat,
    date_diff,
    flatten,
    format_string,
    last,
    lit,
    ln,
    row_number,
    struct,
    to_json,
    transform,
    when,
    year,
)

from listing_lake.analytics.spatial import amenity_distances
from listing_lake.functions import json_values as jv
from listing_lake.models.features import clamp, property_features, is_holdout
from listing_lake.models.movements import (
    property_fields,
    is_plausible_price_change,
    with_premium,
)
from listing_lake.operators.sparse_regression import (
    GramMatrix,
    term,
    compute_gram_matrix,
)
from listing_lake.records.documents import (
    detail,
    build_document_history,
    known,
    get_latest_documents,
)
from listing_lake.records.properties import MARKET_CURRENCY, clean_tags, with_town
from listing_lake.sources.dataset import load_table
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.storage import materialize, run_concurrently

log = logging.getLogger(__name__)

# Ridge penalty: shrinks each effect towards zero as if this many extra listings had no price change.
PRIOR_LISTINGS = 5.0
DAYS_PER_MONTH = 30

REPORT_SCHEMA = (
    "rank int, kind string, factor string, term string, effect double, share_explained double, "
    "held_out_share double, listings bigint"
)


def compute_price_movements(raw_documents: DataFrame) -> DataFrame:
    """Return each listing's first priced snapshot with its price ``movement``.

    The movement is ``ln(last_price / price)``, where the last price was observed ``days`` later.
    It is null unless the listing was priced on at least two days and the change is plausible.
    """
    stops = detail("commuteTimes.defaultPois.transportations", jv.as_list)
    distances = transform(stops, lambda stop: jv.as_double(stop, "$.distance"))
    history = build_document_history(
        raw_documents,
        **property_fields(),
        lat=known("address.geo.lat"),
        lon=known("address.geo.lon"),
        stop_m=array_min(F.filter(distances, lambda metres: metres >= 0)),
    )
    daily_snapshots = get_latest_documents(history, "search_date").filter(
        (col("currency") == MARKET_CURRENCY) & (col("price") > 0)
    )
    listing_window = Window.partitionBy("id").orderBy("search_date")
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_last_price = daily_snapshots.withColumns(
        {
            "day_no": row_number().over(listing_window),
            "last_price": last("price").over(unbounded_window),
            "days": date_diff(
                last("search_date").over(unbounded_window), "search_date"
            ),
        }
    )
    is_valid_change = (col("days") > 0) & is_plausible_price_change(
        col("price"), col("last_price")
    )
    movement = when(is_valid_change, ln(col("last_price") / col("price")))
    return with_last_price.filter("day_no = 1").withColumn("movement", movement)


def _with_location_features(
    listings: DataFrame, towns: DataFrame, amenities: DataFrame
) -> DataFrame:
    distances = amenity_distances(listings.select("id", "lat", "lon"), amenities)
    nearest_amenities = distances.groupBy("id").agg(
        collect_list(struct("kind", "distance_m")).alias("amenities")
    )
    return with_town(listings, towns).join(nearest_amenities, "id", "left")


def _factor_term(
    kind: str, factor: str | Column, name: str | Column, value: Column | int = 1
) -> Column:
    """Build a regression term keyed by a JSON array of its kind (feature, location or trend), factor and name."""
    key_parts = array(*map(lit, (kind, factor, name)))
    return when(lit(name).isNotNull(), term(to_json(key_parts), lit(value)))


def _log_distance(metres: Column) -> Column:
    return clamp(ln(metres + 1), 0, 17)


def _build_terms() -> Column:
    """Build a listing's regression terms, with one for each tag, category, region, quarter and amenity kind."""

    def one_hot_term(kind: str, factor: str, prefix: str, label: Column) -> Column:
        return _factor_term(kind, factor, concat(lit(f"{prefix}="), label))

    def amenity_term(amenity: Column) -> Column:
        factor, name = (
            concat(lit(prefix), amenity["kind"])
            for prefix in ("nearest ", "ln_metres_to_")
        )
        return _factor_term(
            "location", factor, name, _log_distance(amenity["distance_m"])
        )

    tax_rate = col("tax_rate")
    quarter = format_string("%dQ%d", year("search_date"), F.quarter("search_date"))
    base_terms = array(
        _factor_term(
            "feature", "first asking price", "premium_over_estimate", col("premium")
        ),
        *(
            _factor_term("feature", "age" if "age" in name else "size", name, value)
            for name, value in property_features().items()
        ),
        one_hot_term("feature", "category", "category", col("category")),
        one_hot_term("location", "region", "region", col("region")),
        _factor_term(
            "location", "tax rate", "tax_rate_per_100", clamp(tax_rate / 100, 0, 10)
        ),
        _factor_term("location", "tax rate", "tax_rate_unknown", tax_rate.isNull()),
        _factor_term(
            "location",
            "public transport",
            "ln_metres_to_stop",
            _log_distance(col("stop_m")),
        ),
        _factor_term(
            "location",
            "public transport",
            "stop_distance_unknown",
            col("stop_m").isNull(),
        ),
        _factor_term(
            "location", "coordinates", "place_unknown", col("amenities").isNull()
        ),
        _factor_term(
            "trend", "time on the market", "months_listed", col("days") / DAYS_PER_MONTH
        ),
        one_hot_term("trend", "quarter of first listing", "quarter", quarter),
    )
    tag_terms = transform(
        clean_tags(col("tags")), lambda tag: one_hot_term("feature", "tags", "tag", tag)
    )
    return array_compact(
        flatten(
            array_compact(
                array(base_terms, tag_terms, transform("amenities", amenity_term))
            )
        )
    )


def _r_squared(gram: GramMatrix, coefficients: dict[str, float]) -> float:
    baseline_error = gram.squared_error({})
    return (
        1 - gram.squared_error(coefficients) / baseline_error
        if baseline_error > 0
        else 0.0
    )


def _rank_factor_importance(training: GramMatrix, holdout: GramMatrix) -> list[tuple]:
    """Rank the factors by the drop in R-squared when the model is refitted without each one."""
    term_keys = {name: tuple(json.loads(name)) for name in training.terms}
    full_fit = training.solve(PRIOR_LISTINGS)
    log.info(
        "the model explains %.3f of the variance in training and %.3f held out",
        _r_squared(training, full_fit),
        _r_squared(holdout, full_fit),
    )
    r2_drops = {}
    for factor in sorted({term_key[:2] for term_key in term_keys.values()}):
        reduced_fit = training.solve(
            PRIOR_LISTINGS,
            without={name for name in term_keys if term_keys[name][:2] == factor},
        )
        r2_drops[factor] = [
            _r_squared(gram, full_fit) - _r_squared(gram, reduced_fit)
            for gram in (training, holdout)
        ]
    ranking = sorted(
        r2_drops, key=lambda factor: [-drop for drop in r2_drops[factor][::-1]]
    )
    return [
        (
            ranking.index(term_key[:2]) + 1,
            *term_key,
            full_fit[name],
            *r2_drops[term_key[:2]],
            training.rows,
        )
        for name, term_key in term_keys.items()
    ]


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drivers of asking price changes: one row per linear model term, grouped into ranked factors.

    ``effect`` is the change in log price per unit of the term. ``share_explained`` is the fraction
    of variance uniquely explained by the factor. ``rank`` is based on ``held_out_share``, the same
    metric on the holdout set, which overfitting cannot inflate.
    """
    first_snapshots = materialize(
        compute_price_movements(load_table(spark, data_dir, "raw_documents"))
    )
    with_movement = first_snapshots.filter(col("movement").isNotNull())
    with_location = _with_location_features(
        with_movement,
        load_table(spark, data_dir, "towns"),
        load_table(spark, data_dir, "amenities"),
    )
    listings = materialize(
        with_premium(with_location, training=first_snapshots.filter(~is_holdout()))
    )
    gram_matrices = run_concurrently(
        spark,
        lambda: compute_gram_matrix(
            listings.filter(~is_holdout()), _build_terms(), col("movement")
        ),
        lambda: compute_gram_matrix(
            listings.filter(is_holdout()), _build_terms(), col("movement")
        ),
    )
    return create_local_df(
        spark, _rank_factor_importance(*gram_matrices), REPORT_SCHEMA
    )
