"""Derive price changes, spells (continuous periods on the market) and alerts from streamed scrape records.

A daily scrape touches nearly every listing but few earlier dates. The record aggregates, changes and
spells are therefore partitioned by date, and a batch rewrites only the partitions that it changes.
A late-arriving record triggers recomputation only as far back as its own date.
"""

from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_diff,
    inline,
    lag,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from listing_lake.functions.columns import is_distinct_from
from listing_lake.functions.portal import fingerprint
from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_latest_records
from listing_lake.records.properties import get_current_listings
from listing_lake.records.scrapes import OFFLINE_AFTER_DAYS, PRICE, RECORD_ORDER
from listing_lake.sources.dataset import load_table, create_scratch_lake, stream_table
from listing_lake.sources.storage import cached, materialize, run_concurrently
from listing_lake.sources.versioned import DailyTable, Transformation
from listing_lake.streaming.job import StreamJob, merge_aggregates

LISTING_DAY = ["id", "search_date"]
ALERT_RATIO = Decimal("0.95")

CHANGE_SCHEMA = (
    "id bigint, search_date date, change_type string, old_price bigint, new_price bigint, "
    "fingerprint string"
)
SPELL_SCHEMA = "id bigint, first_seen date, last_seen date, days_seen int, min_price bigint, max_price bigint"
ALERT_SCHEMA = (
    "id bigint, price bigint, stored_price bigint, price_ratio double, first_seen date"
)

# Takes the batch's aggregates, the stored aggregates for its listings from its earliest date onward,
# and that date. Returns the potentially stale result rows and their replacements.
RevisionFn = Callable[[DataFrame, DataFrame, date], tuple[DataFrame, DataFrame]]


def _filter_to_batch_listings(rows: DataFrame, batch_df: DataFrame) -> DataFrame:
    return skew_join(rows, batch_df.select("id"), ["id"], "left_semi")


def _diff_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return the inserted and updated rows, plus the deleted rows flagged as ``withdrawn``."""
    row_struct = struct(*new.columns)
    joined = new.select(*keys, row_struct.alias("new")).join(
        old.select(*keys, row_struct.alias("old")), keys, "full"
    )
    changed = joined.filter(is_distinct_from(col("old"), col("new")))
    return changed.select(
        inline(array(coalesce("new", "old"))), col("new").isNull().alias("withdrawn")
    )


def _maintain_incremental_result(
    records: DataFrame,
    job: StreamJob,
    aggregate_fn: Transformation,
    result_table: DailyTable,
    revision_fn: RevisionFn,
) -> StreamingQuery:
    """Maintain one aggregate per listing and day, and recompute the result for each batch's listings.

    Either table may commit first, so a replay also reads the aggregates as they were before the batch.
    """
    daily_table = job.daily_table("days", ["search_date", "id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(aggregate_fn(batch_df)) as incoming:
            if start_date := incoming.agg(F.min("search_date")).first()[0]:
                stored = _filter_to_batch_listings(
                    daily_table.read_since(start_date, incoming.schema, before=label),
                    incoming,
                )
                changes = _diff_rows(
                    *revision_fn(incoming, stored, start_date), result_table.keys
                )
                run_concurrently(
                    job.lake.spark,
                    lambda: result_table.upsert(changes, label, deletes="withdrawn"),
                    lambda: merge_aggregates(
                        daily_table, incoming, aggregate_fn, label
                    ),
                )

    return job.start(records, process_batch)


def _get_change_feed_table(job: StreamJob) -> DailyTable:
    return job.daily_table("result", ["search_date", "id"])


def _compute_price_changes(days: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("id").orderBy("search_date")
    old_price = lag(PRICE).over(listing_window)
    new_price = col(PRICE)
    change_type = when(lag("search_date").over(listing_window).isNull(), "new").when(
        is_distinct_from(old_price, new_price), "price_changed"
    )
    return days.select(
        *LISTING_DAY,
        change_type.alias("change_type"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        fingerprint(col("id"), new_price).alias("fingerprint"),
    ).filter(col("change_type").isNotNull())


def capture_changes(records: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain a change feed of the dates on which each listing first appeared or changed price."""

    def deduplicate_daily(rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, LISTING_DAY, RECORD_ORDER)

    def recompute_changes(
        incoming: DataFrame, stored: DataFrame, start_date: date
    ) -> tuple[DataFrame, DataFrame]:
        # A listing's earlier changes determine its price on all earlier dates, so those daily aggregates are not read.
        change_feed = _filter_to_batch_listings(captured_changes(job), incoming)
        in_range = col("search_date") >= start_date
        earlier_prices = change_feed.filter(~in_range).select(
            *LISTING_DAY, col("new_price").alias(PRICE)
        )
        recent_prices = deduplicate_daily(incoming.unionByName(stored)).select(
            earlier_prices.columns
        )
        return change_feed.filter(in_range), _compute_price_changes(
            earlier_prices.unionByName(recent_prices)
        ).filter(in_range)

    return _maintain_incremental_result(
        records.select(*LISTING_DAY, *RECORD_ORDER, PRICE),
        job,
        deduplicate_daily,
        _get_change_feed_table(job),
        recompute_changes,
    )


def captured_changes(job: StreamJob) -> DataFrame:
    """Read the change feed written by :func:`capture_changes`."""
    return _get_change_feed_table(job).read(missing=CHANGE_SCHEMA)


def _price_range_aggregates() -> list[Column]:
    return [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def _get_spell_table(job: StreamJob) -> DailyTable:
    return job.daily_table("result", ["last_seen", "id"])


def _merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each listing's spells that overlap or are at most a week apart."""
    listing_window = Window.partitionBy("id").orderBy("first_seen", "last_seen")
    prev_last_seen = F.max("last_seen").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "returned", date_diff("first_seen", prev_last_seen) > OFFLINE_AFTER_DAYS
        )
        .withColumn("spell", count_if("returned").over(listing_window))
        .groupBy("id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("days_seen").cast("int").alias("days_seen"),
            *_price_range_aggregates(),
        )
        .drop("spell")
    )


def track_spells(records: DataFrame, job: StreamJob) -> StreamingQuery:
    """Sessionize each listing's records into spells on the market, split at gaps of more than a week."""
    price = col(PRICE)
    spells_table = _get_spell_table(job)

    def recompute_spells(
        incoming: DataFrame, stored: DataFrame, start_date: date
    ) -> tuple[DataFrame, DataFrame]:
        candidate_spells = _filter_to_batch_listings(
            spells_table.read_since(
                start_date - timedelta(OFFLINE_AFTER_DAYS), SPELL_SCHEMA
            ),
            incoming,
        )
        # Treat each observation as a one-day spell that adds to days_seen only if the date is new for the listing.
        with_days_seen = incoming.join(
            stored.select(*LISTING_DAY, lit(0).alias("days_seen")), LISTING_DAY, "left"
        )
        date_bounds = dict.fromkeys(["first_seen", "last_seen"], col("search_date"))
        one_day_spells = (
            with_days_seen.fillna({"days_seen": 1})
            .withColumns(date_bounds)
            .select(candidate_spells.columns)
        )
        return candidate_spells, _merge_spells(
            candidate_spells.unionByName(one_day_spells)
        )

    price_ranges = records.select(
        *LISTING_DAY, price.alias("min_price"), price.alias("max_price")
    )
    return _maintain_incremental_result(
        price_ranges,
        job,
        lambda rows: rows.groupBy(LISTING_DAY).agg(*_price_range_aggregates()),
        spells_table,
        recompute_spells,
    )


def tracked_spells(job: StreamJob) -> DataFrame:
    """Read the spells written by :func:`track_spells`."""
    return _get_spell_table(job).read(missing=SPELL_SCHEMA)


def emit_price_alerts(
    records: DataFrame,
    table: DataFrame,
    job: StreamJob,
    max_ratio: Decimal = ALERT_RATIO,
) -> StreamingQuery:
    """Emit one alert per listing and price that is at most ``max_ratio`` times the stored price.

    Stored prices are snapshotted when the stream starts. A repeated offer updates its existing alert.
    """
    listings = get_current_listings(table, "currency", "price").withColumnRenamed(
        "price", "stored_price"
    )
    stored_prices = materialize(
        listings.filter("stored_price > 0 AND currency IS NOT NULL")
    )
    price = col("price")
    stored_price = col("stored_price")
    exact_threshold = stored_price.cast("decimal(19,0)") * lit(max_ratio)
    alerts_table = job.table("alerts", ["id", "price"])

    def get_earliest_alerts(rows: DataFrame) -> DataFrame:
        return get_latest_records(
            rows, alerts_table.keys, [-unix_date("first_seen"), "stored_price"]
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        offers = batch_df.groupBy("id", "currency", "price").agg(
            F.min("search_date").alias("first_seen")
        )
        discounted_offers = skew_join(offers, stored_prices, ["id", "currency"]).filter(
            price <= exact_threshold
        )
        batch_alerts = discounted_offers.select(
            "id",
            "price",
            "stored_price",
            (price / stored_price).alias("price_ratio"),
            "first_seen",
        )
        with cached(batch_alerts):
            merge_aggregates(alerts_table, batch_alerts, get_earliest_alerts, label)

    priced_records = records.select(
        *LISTING_DAY, "currency", col(PRICE).alias("price")
    ).filter(price > 0)
    return job.start(priced_records, process_batch)


def raised_alerts(job: StreamJob) -> DataFrame:
    """Read the alerts written by :func:`emit_price_alerts`."""
    return job.table("alerts", ["id", "price"]).read(missing=ALERT_SCHEMA)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scrape records and return the change feed of new and repriced listings."""
    job = StreamJob(create_scratch_lake(spark), "price_changes")
    capture_changes(
        stream_table(spark, data_dir, "scraped_listings"), job
    ).awaitTermination()
    return captured_changes(job)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scrape records and return each listing's spells on the market."""
    job = StreamJob(create_scratch_lake(spark), "listing_spells")
    track_spells(
        stream_table(spark, data_dir, "scraped_listings"), job
    ).awaitTermination()
    return tracked_spells(job)


def stream_offer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scrape records and return the alerts for discounted offers."""
    job = StreamJob(create_scratch_lake(spark), "offer_alerts")
    records = stream_table(spark, data_dir, "scraped_listings")
    emit_price_alerts(
        records, load_table(spark, data_dir, "property_table"), job
    ).awaitTermination()
    return raised_alerts(job)
