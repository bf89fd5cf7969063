"""Change data capture: detect new and repriced listings to request from the rate-limited API."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    floor,
    lit,
    nullif,
    struct,
    when,
)

from listing_lake.functions.columns import is_distinct_from
from listing_lake.functions.names import detail_url
from listing_lake.functions.portal import fingerprint
from listing_lake.operators.joins import skew_join
from listing_lake.operators.ordered import integer_buckets, with_row_index
from listing_lake.records.properties import KEY_COLUMN, property_col
from listing_lake.records.responses import CALLS_PER_WINDOW, WINDOW_SECONDS
from listing_lake.records.scrapes import PRICE, filter_latest_day, get_latest_snapshot
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import WriteResult, materialize

log = logging.getLogger(__name__)

DETAIL_ENDPOINT = "https://api.portal.example/properties/"
SEARCH = ["city", "radius"]
CHANGE_SCHEMA = f"id bigint, fingerprint string, city string, radius string, {PRICE} bigint, change_type string"


def get_stored_prices(table: DataFrame) -> DataFrame:
    """Return each stored row's ``id`` and ``price``, floored in case the price type was widened."""
    price = floor(property_col("price")).alias("price")
    return table.filter(property_col("id").isNotNull()).select(
        property_col("id").alias("id"), price
    )


def classify_changes(snapshot: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``change_type`` to a snapshot with one row per id; it is null for unchanged listings.

    A listing is ``new`` if it is not stored, ``stored_price_null`` if a stored row has no price,
    and ``price_changed`` if a stored row has a different price. The table is filtered to the
    scraped ids and aggregated to one narrow row per id before the join.
    """
    price_stats = (
        skew_join(get_stored_prices(table), snapshot.select("id"), ["id"], "left_semi")
        .groupBy("id")
        .agg(
            F.min("price").alias("_lowest"),
            F.max("price").alias("_highest"),
            bool_or(col("price").isNull()).alias("_unpriced"),
        )
    )
    is_repriced = is_distinct_from(col("_lowest"), col(PRICE)) | is_distinct_from(
        col("_highest"), col(PRICE)
    )
    change_type = (
        when(col("_unpriced").isNull(), "new")
        .when(col("_unpriced"), "stored_price_null")
        .when(is_repriced, "price_changed")
    )
    joined_df = snapshot.join(price_stats, "id", "left")
    return joined_df.select(*snapshot.columns, change_type.alias("change_type"))


def change_feed(snapshot: DataFrame, table: DataFrame) -> DataFrame:
    """Return the new and repriced listings in a snapshot."""
    changed_df = classify_changes(snapshot, table).filter(
        col("change_type").isNotNull()
    )
    fingerprint_col = fingerprint(col("id"), col(PRICE)).alias("fingerprint")
    return changed_df.select("id", fingerprint_col, *SEARCH, PRICE, "change_type")


def build_request_schedule(
    changes: DataFrame,
    endpoint: str = DETAIL_ENDPOINT,
    batch_size: int = CALLS_PER_WINDOW,
) -> DataFrame:
    """Split each search's changes, ordered by id, into batches that start one minute apart."""
    indexed_df = with_row_index(changes.select("id", *SEARCH), SEARCH, "id", "position")
    batch_no = floor(col("position") / batch_size)
    return indexed_df.select(
        "id",
        *SEARCH,
        batch_no.cast("int").alias("batch_no"),
        (col("position") % batch_size + 1).cast("int").alias("slot"),
        (batch_no * WINDOW_SECONDS).alias("start_second"),
        detail_url(endpoint, col("id")).alias("url"),
    )


def _save_changed_id_chunks(
    classified_df: DataFrame, lake: Lake, run: date | str
) -> WriteResult:
    """Save listing and change counts, and changed ids as ``text``, per search and ``range`` of 65,536 ids."""
    changed_id = when(col("change_type").isNotNull(), col("id"))
    sorted_ids = array_sort(collect_list(changed_id)).cast("array<string>")
    chunks = classified_df.groupBy(
        *SEARCH, integer_buckets(col("id"))[0].alias("range")
    ).agg(
        count("*").alias("listings"),
        count(changed_id).alias("changed"),
        array_join(sorted_ids, ", ").alias("text"),
    )
    result = lake.save(chunks, "changed_ids", run, changed=F.sum("changed"))
    log.info(
        "%d changed ids in %d pieces", result.metrics["changed"] or 0, result.count
    )
    return result


def build_change_report(
    classified_df: DataFrame, lake: Lake, run: date | str
) -> DataFrame:
    """Return the listing count, change count and comma-separated changed ids for each search.

    The ids are first saved to the ``changed_ids`` output in bounded-size chunks, so a very large search
    can be read in ``range`` order. The final aggregation only concatenates the preformatted chunks.
    """
    chunks = collect_list(when(col("changed") > 0, struct("range", "text")))
    return (
        _save_changed_id_chunks(classified_df, lake, run)
        .rows.groupBy(SEARCH)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("changed").alias("changed"),
            nullif(array_join(array_sort(chunks)["text"], ", "), lit("")).alias(
                "changed_ids"
            ),
        )
    )


def save_changes(snapshot: DataFrame, lake: Lake, run: date | str) -> WriteResult:
    """Save the change feed for a saved snapshot, reading only the table's matching key ranges."""
    table = lake.stored_properties(near=snapshot.select(col("id").alias(KEY_COLUMN)))
    result = lake.save(change_feed(snapshot, table), "changes", run)
    log.info("%d new or repriced listings in run %s", result.count, run)
    return result


def save_requests(
    changes: DataFrame, lake: Lake, run: date | str, endpoint: str = DETAIL_ENDPOINT
) -> WriteResult:
    """Save the request schedule for the API client."""
    result = lake.save(build_request_schedule(changes, endpoint), "requests", run)
    log.info("%d detail requests scheduled in run %s", result.count, run)
    return result


def _materialize_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_latest_snapshot(load_table(spark, data_dir, "scraped_listings"))
    )


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for a dataset's latest scrape without saving it."""
    snapshot = _materialize_latest_snapshot(spark, data_dir)
    return change_feed(snapshot, load_table(spark, data_dir, "property_table"))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the new and repriced listings in the latest scrape."""
    snapshot = _materialize_latest_snapshot(spark, data_dir)
    return save_changes(
        snapshot, create_scratch_lake(spark, seeded_from=data_dir), "latest"
    ).rows


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule requests for the latest changes, keeping each search within the rate limit."""
    changes = materialize(latest_changes(spark, data_dir))
    return save_requests(changes, create_scratch_lake(spark), "latest").rows


def _classify_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_changes(
        _materialize_latest_snapshot(spark, data_dir),
        load_table(spark, data_dir, "property_table"),
    )


def changed_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed ids for each search in the latest scrape, including searches with none."""
    return build_change_report(
        _classify_latest_snapshot(spark, data_dir), create_scratch_lake(spark), "latest"
    )


def changed_id_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the changed ids in bounded-size chunks, so no search has to fit in one row."""
    return _save_changed_id_chunks(
        _classify_latest_snapshot(spark, data_dir), create_scratch_lake(spark), "latest"
    ).rows


def stored_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored fingerprints of the listings in the latest scrape.

    A null fingerprint, or more than one, explains why a listing is requested on every run.
    """
    scraped_ids = filter_latest_day(
        load_table(spark, data_dir, "scraped_listings")
    ).select("id")
    prices = get_stored_prices(load_table(spark, data_dir, "property_table")).distinct()
    price = col("price")
    return skew_join(prices, scraped_ids.distinct(), ["id"], "left_semi").select(
        "id",
        when(price.isNotNull(), fingerprint(col("id"), price)).alias("fingerprint"),
    )
