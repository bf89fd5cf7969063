"""Reconstruct the listing history that upserts overwrite, using the documents in the raw zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.operators.quantiles import exact_median
from listing_lake.records.documents import (
    DOCUMENT_ORDER,
    build_document_history,
    known,
    get_latest_documents,
)
from listing_lake.records.properties import MARKET_CURRENCY
from listing_lake.sources.dataset import (
    load_documents_until,
    load_table,
    create_scratch_lake,
)


def _load_document_history(
    spark: SparkSession, data_dir: str, **fields: Column
) -> DataFrame:
    return build_document_history(
        load_table(spark, data_dir, "raw_documents"), **fields
    )


def monthly_documents(history: DataFrame) -> DataFrame:
    """Return each listing's latest document per month, provided it has a positive price in francs."""
    with_month = history.withColumn("month_start", trunc("search_date", "month"))
    return get_latest_documents(with_month, "month_start").filter(
        (col("currency") == MARKET_CURRENCY) & (col("price") > 0)
    )


def table_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of each listing's latest document and version count as of ``day``."""
    raw_documents = load_documents_until(spark, data_dir, day)
    history = build_document_history(
        raw_documents, currency=known("currency"), surface=known("surface")
    )
    snapshot = get_latest_documents(
        history.filter(col("search_date") <= day), versions=count("*")
    )
    return snapshot.select(
        "id",
        "search_date",
        "city",
        "radius",
        "price",
        "currency",
        "surface",
        "object_name",
        "versions",
    )


def lake_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Upload the raw documents to a scratch lake and run :func:`table_as_of` on it, skipping packs after ``day``.

    In the lake, a file overwrites earlier files with the same base name, so backup copies do not count as
    extra versions.
    """
    lake = create_scratch_lake(spark)
    lake.raw.upload(load_table(spark, data_dir, "raw_documents"))
    return table_as_of(spark, lake.root, day)


def table_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2023, 12, 31),
    later: date = date(2024, 2, 29),
) -> DataFrame:
    """Return the listings that were ``added``, ``repriced`` or only ``refreshed`` between two dates."""

    def state_as_of(day: date) -> Column:
        sort_key = when(col("search_date") <= day, struct(*DOCUMENT_ORDER))
        return max_by(struct("search_date", "price"), sort_key)

    history = build_document_history(
        load_documents_until(spark, data_dir, later)
    ).filter(col("search_date") <= later)
    states = history.groupBy("id").agg(
        state_as_of(earlier).alias("old"), state_as_of(later).alias("new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(is_distinct_from(col("old.price"), col("new.price")), "repriced")
        .otherwise("refreshed")
    )
    return states.filter(col("new.search_date") > earlier).select(
        "id",
        change_type.alias("change"),
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        col("new.search_date").alias("new_date"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's SCD Type 2 price history; ``valid_to`` is exclusive, and null for the current period."""
    daily_documents = get_latest_documents(
        _load_document_history(spark, data_dir), "search_date"
    )
    listing_window = Window.partitionBy("id").orderBy("search_date")
    is_period_start = lag("search_date").over(
        listing_window
    ).isNull() | is_distinct_from(col("price"), col("previous"))
    flagged = daily_documents.withColumn(
        "previous", lag("price").over(listing_window)
    ).withColumn("opens", is_period_start)
    return flagged.filter("opens").select(
        "id",
        row_number().over(listing_window).alias("period_no"),
        "price",
        col("previous").alias("previous_price"),
        col("search_date").alias("valid_from"),
        lead("search_date").over(listing_window).alias("valid_to"),
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per square metre by city and month, and its month-over-month ratio."""
    history = _load_document_history(
        spark, data_dir, currency=known("currency"), surface=known("surface")
    )
    monthly_prices = (
        monthly_documents(history)
        .filter(col("city").isNotNull() & (col("surface") > 0))
        .withColumn("ppm2", col("price") / col("surface"))
    )
    monthly_medians = exact_median(
        monthly_prices, ["city", "month_start"], "ppm2", "median_ppm2", count="listings"
    )
    city_window = Window.partitionBy("city").orderBy("month_start")
    is_consecutive = lag("month_start").over(city_window) == add_months(
        "month_start", -1
    )
    ratio = try_divide("median_ppm2", lag("median_ppm2").over(city_window))
    return monthly_medians.withColumn("ratio_to_previous", when(is_consecutive, ratio))
