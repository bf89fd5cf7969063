"""Streaming ingestion of page and document files."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from listing_lake.functions.portal import DEFAULT_PORTAL, Portal
from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_latest_records
from listing_lake.operators.schemas import align
from listing_lake.plans.flattening import loadable_rows
from listing_lake.records.pages import (
    OBSERVATION_ORDER,
    parse_pages,
    rejected_pages,
    explode_observations,
)
from listing_lake.records.properties import (
    KEY_COLUMN,
    STAGED_ORDER,
    get_current_rows,
    property_col,
)
from listing_lake.sources.files import FileFeed
from listing_lake.sources.lake import Lake
from listing_lake.sources.objects import decode_objects
from listing_lake.sources.pages import create_page_feed, stream_pages
from listing_lake.sources.storage import cached
from listing_lake.streaming.job import StreamJob, merge_aggregates

log = logging.getLogger(__name__)

_OBSERVATION_RECENCY_ORDER = ["search_date", *OBSERVATION_ORDER]
_SIGHTING_COLUMNS = ["id", *_OBSERVATION_RECENCY_ORDER, "price", "currency"]
_PRICE_SCHEMA = (
    "id bigint, search_date date, city string, radius string, price bigint, currency string, "
    "first_seen date, sightings bigint"
)


def _aggregate_sightings(rows: DataFrame) -> DataFrame:
    return get_latest_records(
        rows,
        ["id"],
        _OBSERVATION_RECENCY_ORDER,
        keep=_SIGHTING_COLUMNS,
        first_seen=F.min("first_seen"),
        sightings=F.sum("sightings"),
    )


def track_prices(
    pages: DataFrame, job: StreamJob, portal: Portal = DEFAULT_PORTAL
) -> StreamingQuery:
    """Parse a stream of pages and maintain a table of the latest price per listing.

    Pages are ordered by the search date in their name, so late-arriving pages are sequenced
    correctly. Unpaired pages are quarantined.
    """
    prices_table = job.table("latest_prices", ["id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as parsed_pages:
            observations = explode_observations(parsed_pages).select(
                *_SIGHTING_COLUMNS,
                col("search_date").alias("first_seen"),
                lit(1).cast("bigint").alias("sightings"),
            )
            job.lake.quarantine(
                rejected_pages(parsed_pages).hint("rebalance"), "streamed_pages", label
            )
            merge_aggregates(
                prices_table,
                _aggregate_sightings(observations),
                _aggregate_sightings,
                label,
            )

    return job.start(parse_pages(pages, portal), process_batch)


def track_prices_from_folder(
    folder: str,
    job: StreamJob,
    portal: Portal = DEFAULT_PORTAL,
    files_per_batch: int | None = None,
) -> None:
    """Run :func:`track_prices` on the page files in ``folder``."""
    feed = create_page_feed(
        job.lake.spark, folder, job.arrivals("pages"), files_per_batch
    )
    job.follow([feed], lambda: track_prices(stream_pages(feed), job, portal))


def latest_prices(job: StreamJob) -> DataFrame:
    """Read the latest prices written by :func:`track_prices`."""
    prices = job.table("latest_prices", ["id"]).read(missing=_PRICE_SCHEMA)
    return prices.select(
        "id",
        "search_date",
        "city",
        "radius",
        "price",
        "currency",
        "first_seen",
        "sightings",
    )


def filter_newer_than_stored(documents: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the documents that are at least as recent as every stored row of their listing.

    ``documents`` must be flattened and unique by id. Timestamp ties go to the greater object
    name, and a stored row with a null object name loses the tie.
    """
    stored_df, _ = align(stored_df, documents)
    sort_key = struct(*STAGED_ORDER)
    latest_stored = (
        skew_join(stored_df, documents.select(KEY_COLUMN), [KEY_COLUMN], "left_semi")
        .groupBy(KEY_COLUMN)
        .agg(F.max(sort_key).alias("_stored"))
    )
    joined = documents.join(latest_stored, KEY_COLUMN, "left")
    return joined.filter(col("_stored").isNull() | (sort_key >= col("_stored"))).drop(
        "_stored"
    )


def initialize_property_table(lake: Lake, source_df: DataFrame) -> None:
    """Overwrite the property table with the current rows of ``source_df``, setting ``object_name`` to null."""
    initial_rows = get_current_rows(source_df).withColumn(
        "object_name", lit(None).cast("string")
    )
    lake.properties.overwrite(initial_rows, "start of the stream")


def ingest_documents(objects: DataFrame, job: StreamJob) -> StreamingQuery:
    """Flatten a stream of raw objects and upsert them into the lake's property table.

    Only the envelope has a fixed schema, so new API fields become columns without a restart.
    A late-arriving document never overwrites a newer row. Rows retain their ``object_name``.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with loadable_rows(batch_df, job.lake, label) as flattened, cached(
            get_current_rows(flattened, STAGED_ORDER)
        ) as documents:
            # count() materializes the cache. Otherwise the optimizer underestimates the documents' size and broadcasts their ids.
            log.info("%s has documents of %d listings", label, documents.count())
            updates = filter_newer_than_stored(
                documents, job.lake.stored_properties(near=documents)
            )
            job.lake.properties.upsert(updates, label)

    return job.start(objects, process_batch)


def follow_documents(
    job: StreamJob, folder: str | None = None, files_per_batch: int | None = None
) -> None:
    """Run :func:`ingest_documents` on files arriving in ``folder``, which defaults to the lake's raw zone.

    Empty files are quarantined in the batch in which they arrive. Overwritten files are reprocessed.

    A batch of widely spread ids rewrites the whole table, so processing a backlog in fixed-size batches has
    quadratic cost. All pending files therefore go into one batch unless ``files_per_batch`` is set.
    """
    raw_zone = job.lake.raw
    folders = (
        {"files": folder}
        if folder
        else {"files": raw_zone.folder, "packs": raw_zone.pack_folder}
    )
    batch_options = {
        "files_per_batch": files_per_batch,
        "whole_backlog": not files_per_batch,
    }
    feeds = [
        FileFeed(raw_zone.spark, path, job.arrivals(name), **batch_options)
        for name, path in folders.items()
    ]
    objects = reduce(
        lambda acc, df: acc.unionByName(df),
        (decode_objects(feed.manifest()) for feed in feeds),
    )
    job.follow(feeds, lambda: ingest_documents(objects, job))


def read_ingested_listings(lake: Lake) -> DataFrame:
    """Read the property table's main columns, with ``origin`` marking pre-existing versus ingested rows."""
    return lake.properties.read().select(
        property_col("id").alias("id"),
        property_col("price").alias("price"),
        property_col("surface").cast("double").alias("surface"),
        property_col("searchdate").alias("search_date"),
        property_col("city").alias("city"),
        property_col("radius").alias("radius"),
        when(col("object_name").isNull(), "stored")
        .otherwise("document")
        .alias("origin"),
    )
