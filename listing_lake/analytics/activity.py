"""Listing turnover and price changes, computed from the daily scrape records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    product,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.records.properties import with_town
from listing_lake.records.scrapes import OFFLINE_AFTER_DAYS, PRICE, get_daily_prices
from listing_lake.sources.dataset import load_table

# These give a quantile rank error of 0.1% and a HyperLogLog distinct count error of about 0.8%.
QUANTILE_ACCURACY = 1000
SKETCH_LOG_BUCKETS = 14


def _load_scraped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scraped_listings")


def price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the price changes of each listing with at least one observed price cut."""
    listing_window = Window.partitionBy("id").orderBy("search_date")
    daily_prices = get_daily_prices(_load_scraped_listings(spark, data_dir)).filter(
        col("price") > 0
    )
    with_previous = daily_prices.withColumn(
        "previous", lag("price").over(listing_window)
    )
    is_cut = col("price") < col("previous")
    first_price = min_by("price", "search_date")
    last_price = max_by("price", "search_date")
    price_changes = with_previous.groupBy("id").agg(
        count_if(is_cut).cast("int").alias("cuts"),
        count_if(col("price") > col("previous")).cast("int").alias("raises"),
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        (last_price / first_price).alias("price_ratio"),
        F.max(when(is_cut, col("search_date"))).alias("last_cut_date"),
    )
    return price_changes.filter(col("cuts") > 0)


def daily_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, removed and repriced listings per city and day.

    Changes are relative to the city's previous scrape date. Listings are pre-aggregated by last-seen
    date, so the window that finds that previous date sees only a few rows per city and day.
    """
    daily_prices = (
        _load_scraped_listings(spark, data_dir)
        .groupBy("city", "id", "search_date")
        .agg(max_by(PRICE, struct("scraped_at", "radius")).alias("price"))
    )
    listing_window = Window.partitionBy("city", "id").orderBy("search_date")
    cohorts = (
        daily_prices.select(
            "city",
            "search_date",
            lag("search_date").over(listing_window).alias("last_seen"),
            is_distinct_from(col("price"), lag("price").over(listing_window)).alias(
                "moved"
            ),
        )
        .groupBy("city", "search_date", "last_seen")
        .agg(count("*").alias("listings"), count_if("moved").alias("moved"))
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("search_date"))
    previous_day = F.max("search_date").over(
        city_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = col("last_seen") == col("previous_day")
    daily_counts = (
        cohorts.withColumn("previous_day", previous_day)
        .groupBy("city", "search_date")
        .agg(
            F.sum("listings").alias("active"),
            F.sum(when(is_retained, col("listings")).otherwise(0)).alias("stayed"),
            F.sum(when(is_retained, col("moved")).otherwise(0)).alias("repriced"),
        )
    )
    return daily_counts.select(
        "city",
        "search_date",
        "active",
        (col("active") - col("stayed")).alias("appeared"),
        (lag("active", default=0).over(city_window) - col("stayed")).alias("gone"),
        "repriced",
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of time on market for each city.

    Listings present on the first scrape date have an unknown start and are excluded. Those seen
    in the last week may still be active and are treated as right-censored.
    """
    records = _load_scraped_listings(spark, data_dir)
    first_day, last_day = records.agg(
        F.min("search_date"), F.max("search_date")
    ).first()
    cutoff = last_day and last_day - timedelta(days=OFFLINE_AFTER_DAYS)
    lifetimes = records.groupBy("id").agg(
        F.min("city").alias("city"),
        F.min("search_date").alias("first_seen"),
        F.max("search_date").alias("last_seen"),
    )
    has_ended = col("last_seen") < lit(cutoff)
    durations = (
        lifetimes.filter(col("first_seen") > lit(first_day))
        .groupBy(
            "city", (date_diff("last_seen", "first_seen") + 1).alias("duration_days")
        )
        .agg(count_if(has_ended).alias("ended"), count_if(~has_ended).alias("censored"))
    )
    city_window = Window.partitionBy("city")
    at_risk = F.sum(col("ended") + col("censored")).over(
        city_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        city_window.orderBy("duration_days")
    )
    return durations.withColumn("at_risk", at_risk).select(
        "city",
        "duration_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 asking prices by city, currency and week using mergeable sketches."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(PRICE, list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        _load_scraped_listings(spark, data_dir)
        .filter(col(PRICE).isNotNull())
        .groupBy("city", "currency", trunc("search_date", "week").alias("week_start"))
        .agg(
            count("*").alias("records"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_active_listings(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate the distinct active listings per region over a trailing window of ``days`` days.

    Records are scanned once to build a HyperLogLog sketch per region and day; each window then
    merges only those sketches.
    """
    records = with_town(
        _load_scraped_listings(spark, data_dir), load_table(spark, data_dir, "towns")
    )
    daily_sketches = records.groupBy("region", col("search_date").alias("day")).agg(
        count("*").alias("records"),
        hll_sketch_agg("id", SKETCH_LOG_BUCKETS).alias("sketch"),
    )
    day_offsets = explode(sequence(lit(0), lit(days - 1)))
    return (
        daily_sketches.withColumn("age", day_offsets)
        .groupBy("region", date_add("day", col("age")).alias("search_date"))
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("listings"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
