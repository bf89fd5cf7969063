"""Data quality checks for internal consistency and reconciliation with source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_diff,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    try_subtract,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.functions.dates import date_stamp
from listing_lake.operators.joins import broadcast_or_salted_join, skew_join
from listing_lake.operators.latest import get_max_value, get_latest_records
from listing_lake.operators.profile import profile_columns
from listing_lake.operators.quantiles import exact_quantiles
from listing_lake.records.documents import build_document_history, get_latest_documents
from listing_lake.records.properties import (
    PEER_GROUP_KEYS,
    get_current_listings,
    get_comparable_offers,
)
from listing_lake.records.scrapes import get_daily_prices
from listing_lake.sources.dataset import load_table
from listing_lake.sources.storage import materialize

MIN_OUTLIER_PEERS = 8
# Tukey's outer fences. A large IQR makes the lower fence negative, so also flag values below Q1 / 10 (a missing digit).
FENCE_WIDTH = 3
SLIPPED_DIGIT = 10
RUNS_COMPARED = 7


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty values and value distribution for each property table column."""
    return profile_columns(load_table(spark, data_dir, "property_table"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose price per square metre is a low or high outlier in their peer group."""
    offers = materialize(
        get_comparable_offers(
            load_table(spark, data_dir, "property_table"), *PEER_GROUP_KEYS
        )
    )
    quartiles = exact_quantiles(
        offers, PEER_GROUP_KEYS, "ppm2", "peers", q1=0.25, q3=0.75
    )
    quartiles = materialize(quartiles.filter(col("peers") >= MIN_OUTLIER_PEERS))
    ppm2 = col("ppm2")
    q1 = col("q1")
    q3 = col("q3")
    margin = FENCE_WIDTH * (q3 - q1)
    is_low = (ppm2 < q1 - margin) | (ppm2 < q1 / SLIPPED_DIGIT)
    outlier_side = when(is_low, "low").when(ppm2 > q3 + margin, "high")
    return (
        broadcast_or_salted_join(offers, quartiles, PEER_GROUP_KEYS, spread_by="id")
        .select("id", *PEER_GROUP_KEYS, "ppm2", "q1", "q3", outlier_side.alias("side"))
        .filter(col("side").isNotNull())
    )


def reconcile_table_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored listing with its latest raw document to detect missed merges and edits."""
    stored = get_current_listings(
        load_table(spark, data_dir, "property_table"), "searchdate", "price"
    )
    stored = stored.toDF("id", "stored_date", "stored_price")
    raw = get_latest_documents(
        build_document_history(load_table(spark, data_dir, "raw_documents"))
    ).select(
        "id",
        date_stamp("search_date").alias("raw_date"),
        col("price").alias("raw_price"),
    )
    stored_date = col("stored_date")
    raw_date = col("raw_date")
    status = (
        when(stored_date.isNull(), "not_stored")
        .when(raw_date.isNull(), "not_in_raw")
        .when(stored_date < raw_date, "behind")
        .when(stored_date > raw_date, "ahead")
        .when(is_distinct_from(col("stored_price"), col("raw_price")), "price_differs")
        .otherwise("in_sync")
    )
    return stored.join(raw, "id", "full").select(
        "id", status.alias("status"), stored_date, raw_date, "stored_price", "raw_price"
    )


def page_api_price_gaps(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Return documents whose API price is null or differs from the latest scraped page price.

    The stored price of such a listing never matches the scraped one, so it is re-fetched daily.
    """
    documents = build_document_history(
        load_table(spark, data_dir, "raw_documents")
    ).select("object_name", "id", "search_date", col("price").alias("api_price"))
    age_days = explode(sequence(lit(0), lit(max_age_days)))
    lookback_rows = documents.withColumn("age", age_days).withColumn(
        "seen_date", date_sub("search_date", col("age"))
    )
    # Force a sort-merge join: both sides grow with history, but the optimizer underestimates
    # the size of the parsed documents and would broadcast them.
    page_prices = get_daily_prices(
        load_table(spark, data_dir, "scraped_listings")
    ).hint("merge")
    matches = skew_join(
        lookback_rows,
        page_prices.toDF("id", "seen_date", "page_price"),
        ["id", "seen_date"],
    )
    columns = ["id", "search_date", "seen_date", "page_price", "api_price"]
    api_price = col("api_price")
    page_price = col("page_price")
    return (
        get_latest_records(matches, ["object_name"], ["seen_date"], keep=columns)
        .filter(api_price.isNull() | is_distinct_from(api_price, page_price))
        .withColumn("gap", try_subtract(api_price, page_price))
    )


def incomplete_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a search had no run (``missed``) or under half its expected listings (``dip``).

    Each day from a search's first run to the latest scrape date overall is compared with ``expected``,
    the median listing count of its previous seven runs (the upper median for an even number of runs).
    On flagged days, a scrape failure can make listings appear to have left the market.
    """
    records = load_table(spark, data_dir, "scraped_listings")
    runs = records.groupBy("city", "radius", "search_date").agg(
        count_distinct("id").alias("listings")
    )
    end_date = date_add(lit(get_max_value(records, "search_date")).cast("date"), 1)
    search_window = Window.partitionBy("city", "radius").orderBy("search_date")
    recent_counts = array_sort(
        collect_list("listings").over(search_window.rowsBetween(1 - RUNS_COMPARED, 0))
    )
    runs = runs.withColumn(
        "usual", recent_counts[shiftright(size(recent_counts), 1)]
    ).withColumns(
        {
            "usual_before": lag("usual").over(search_window),
            "days": date_diff(
                coalesce(lead("search_date").over(search_window), end_date),
                "search_date",
            ),
        }
    )
    # Fill date gaps: explode each run into its own date plus any missed dates before the next run.
    is_missed = col("offset") > 0
    daily_counts = runs.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "city",
        "radius",
        date_add("search_date", col("offset")).alias("search_date"),
        when(is_missed, "missed").otherwise("dip").alias("problem"),
        when(is_missed, 0).otherwise(col("listings")).alias("listings"),
        when(is_missed, col("usual")).otherwise(col("usual_before")).alias("expected"),
    )
    return daily_counts.filter(col("listings") * 2 < col("expected"))
