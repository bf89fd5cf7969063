"""Shared model features and the train/holdout split of listings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    ln,
    transform,
    when,
)

from listing_lake.functions.columns import is_finite
from listing_lake.records.properties import clean_tags

BASE_YEAR = 2024
HOLDOUT_MODULUS = 5


def is_holdout() -> Column:
    """Return whether a listing is excluded from training and reserved for evaluation."""
    return col("id") % HOLDOUT_MODULUS == 0


def age_decades() -> Column:
    """Return the age of the building in decades."""
    return (BASE_YEAR - col("year_built").cast("double")) / 10


def clamp(value: Column, low: float, high: float, default: float = 0.0) -> Column:
    """Clamp a value so that typos cannot dominate a fit. Null or non-finite values become ``default``."""
    number = value.try_cast("double")
    clamped = least(greatest(number, lit(float(low))), lit(float(high)))
    return when(is_finite(number), clamped).otherwise(default)


def property_labels() -> Column:
    """Return a listing's category and cleaned tags as ``category=...`` and ``tag=...`` labels."""
    tags = transform(clean_tags(col("tags")), lambda tag: concat(lit("tag="), tag))
    category = concat(lit("category="), "category")
    return array_compact(array_append(coalesce(tags, array()), category))


def property_features() -> dict[str, Column]:
    """Return the size, room and age features. All are finite for every listing."""
    return {
        "ln_surface": clamp(ln("surface"), 0, 12),
        "surface_unknown": ln("surface").isNull().cast("double"),
        "rooms": clamp(col("rooms"), 0, 20),
        "rooms_unknown": col("rooms").isNull().cast("double"),
        "age_decades": clamp(age_decades(), -1, 30),
        "age_unknown": col("year_built").isNull().cast("double"),
    }
