"""Convert the API client's response log into detail documents enriched with request metadata."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    length,
    lit,
    map_concat,
    map_filter,
    regexp_extract,
    struct,
    substr,
    to_json,
    to_variant_object,
    translate,
    when,
)

from listing_lake.functions import json_values as jv
from listing_lake.functions.dates import date_stamp
from listing_lake.functions.names import document_name
from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_max_value, get_latest_records
from listing_lake.operators.projection import with_columns_evaluated_once
from listing_lake.plans.changes import change_feed
from listing_lake.records.documents import (
    DETAILS_KEY,
    DETAILS_PATH,
    body_rejection_reason,
    detail,
    known,
    parse_bodies,
    document_root,
)
from listing_lake.records.responses import (
    REQUEST_KEYS,
    is_fetched,
    resolve_request_outcomes,
    is_success,
)
from listing_lake.records.scrapes import get_latest_snapshot
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.objects import OBJECTS_PER_PACK
from listing_lake.sources.storage import save_intermediate, run_concurrently

log = logging.getLogger(__name__)

OUTCOMES = ("ok", "ok_after_retry", "retry_failed", "failed", "pending")

_DETAILS_OPENING = rf'\A\s*\{{\s*"{DETAILS_KEY}"\s*:\s*\{{'


def _request_metadata() -> dict[str, Column]:
    return {
        "propertyId": col("id").cast("string"),
        "searchCity": col("city"),
        "searchRadius": col("radius"),
        "searchDate": date_stamp("search_date"),
    }


def _splice_metadata(metadata: dict[str, Column]) -> Column:
    """Insert metadata into the raw JSON body without reserializing it; return null if that is unsafe."""
    line = translate("body", "\r\n", "  ")
    prefix = regexp_extract(line, _DETAILS_OPENING, 0)
    suffix = substr(line, length(prefix) + 1)
    metadata_json = to_json(
        struct(*(value.alias(name) for name, value in metadata.items()))
    )
    json_members = substr(metadata_json, lit(2), length(metadata_json) - 2)
    separator = when(suffix.rlike(r"\A\s*\}"), "").otherwise(",")
    has_no_metadata = coalesce(*map(detail, metadata)).isNull()
    can_splice = (prefix != "") & has_no_metadata & ~suffix.contains(f'"{DETAILS_KEY}"')
    return when(can_splice, concat(prefix, json_members, separator, suffix))


def _reserialize_with_metadata(metadata: dict[str, Column]) -> Column:
    """Serialize the parsed body to JSON with the metadata fields added or overwritten."""

    def set_fields(variant: Column, updates: dict[str, Column]) -> Column:
        fields = variant.cast("map<string,variant>")
        other_fields = map_filter(fields, lambda name, _: ~name.isin(*updates))
        map_args = (
            arg for name, value in updates.items() for arg in (lit(name), value)
        )
        return to_variant_object(map_concat(other_fields, create_map(*map_args)))

    details = set_fields(
        jv.member(col("document"), DETAILS_PATH),
        {name: value.cast("variant") for name, value in metadata.items()},
    )
    # Use a double: the decimal 7.0 would serialize as the integer 7 and be accepted as a valid id.
    double_id = detail("id", jv.as_double).cast("variant")
    details = when(
        known("id").isNull() & double_id.isNotNull(),
        set_fields(details, {"id": double_id}),
    ).otherwise(details)
    return to_json(set_fields(document_root(), {DETAILS_KEY: details}))


def add_request_metadata(requests: DataFrame) -> DataFrame:
    """Add enriched single-line JSON (``stamped``) or a rejection reason (``defect``) to successful requests.

    The metadata records the requested listing id, the search and its date. No schema is applied,
    so new API fields are preserved. ``body`` is retained only when it fails validation.
    """
    parsed_df = parse_bodies(
        requests.withColumn("body", when(is_fetched(), col("body")))
    )
    validated_df = with_columns_evaluated_once(
        parsed_df, defect=when(is_fetched(), body_rejection_reason())
    )
    is_valid = is_fetched() & col("defect").isNull()
    metadata = _request_metadata()
    return validated_df.withColumns(
        {
            "stamped": when(
                is_valid,
                coalesce(
                    _splice_metadata(metadata), _reserialize_with_metadata(metadata)
                ),
            ),
            "body": when(~is_valid, col("body")),
        }
    ).drop("document")


def read_cached_documents(lake: Lake, run: date | str) -> DataFrame:
    """Read a run's cached documents as ``object_name``, ``modified_at``, ``body`` and ``document``."""
    lines = lake.spark.read.text(lake.output_path("documents", run)).select(
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("body"),
    )
    metadata_cols = map(
        known, ("propertyId", "searchDate", "searchCity", "searchRadius")
    )
    return parse_bodies(lines).withColumn("object_name", document_name(*metadata_cols))


def cache_documents(
    responses: DataFrame, lake: Lake, run: date | str
) -> dict[str, int]:
    """Save the valid response documents as gzipped JSON Lines and return the counts.

    Successful responses with an invalid body are quarantined, and failed requests are saved
    with their status.
    """
    result = save_intermediate(
        add_request_metadata(resolve_request_outcomes(responses, "body")),
        documents=count("stamped"),
        failed_requests=count_if(~is_fetched()),
        rejected_bodies=count("defect"),
    )
    requests_df = result.rows
    writer = requests_df.filter(col("stamped").isNotNull()).select("stamped").write
    writer = writer.mode("overwrite").option("maxRecordsPerFile", OBJECTS_PER_PACK)
    rejected_df = requests_df.filter(col("defect").isNotNull()).drop("stamped")
    failed_df = requests_df.filter(~is_fetched()).select(
        *REQUEST_KEYS, "outcome", "response_id", "status_code"
    )
    run_concurrently(
        lake.spark,
        lambda: writer.text(lake.output_path("documents", run), compression="gzip"),
        lambda: lake.quarantine(rejected_df, "responses", run),
        lambda: lake.save(failed_df, "failed_requests", run),
    )
    counts = {"requests": result.count, **result.metrics}
    log.info("saved %(documents)d documents out of %(requests)d requests", counts)
    if counts["failed_requests"]:
        failed_path = lake.output_path("failed_requests", run)
        log.warning(
            "%d requests failed; see %s", counts["failed_requests"], failed_path
        )
    return counts


def attach_responses(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each change to its best request outcome and flag whether it still needs fetching.

    Successful requests take precedence over failures, then the latest request is used. The price
    is extracted first to avoid shuffling response bodies.
    """
    masked_df = responses.withColumn(
        "body", when(is_success(col("status_code")), col("body"))
    )
    with_price_df = parse_bodies(masked_df).withColumn(
        "api_price", known("normalizedPrice")
    )
    best_outcomes = get_latest_records(
        resolve_request_outcomes(with_price_df, "api_price"),
        ["id"],
        [is_fetched(), "search_date", "city", "radius"],
        keep=["outcome", "response_id", "api_price"],
    )
    outcome = coalesce("outcome", lit("pending"))
    return changes.join(best_outcomes, "id", "left").select(
        "id",
        "change_type",
        outcome.alias("outcome"),
        "response_id",
        "api_price",
        outcome.isin("pending", "retry_failed").alias("to_fetch"),
    )


def save_pending_requests(
    changes: DataFrame, responses: DataFrame, lake: Lake, run: date | str
) -> DataFrame:
    """Save the fetch status of ``changes`` and the ids to request on restart."""
    progress_result = lake.save(
        attach_responses(changes, responses),
        "fetch_progress",
        run,
        **{outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES},
    )
    pending_result = lake.save(
        progress_result.rows.filter("to_fetch").select("id"), "open_requests", run
    )
    log.info(
        "%d ids still to fetch; outcomes so far: %s",
        pending_result.count,
        progress_result.metrics,
    )
    return progress_result.rows


def filter_responses_for_changes(
    responses: DataFrame, changes: DataFrame, run_date: date
) -> DataFrame:
    """Return the responses for ``run_date`` that match a changed listing."""
    daily_responses = responses.filter(col("search_date") == run_date)
    return skew_join(daily_responses, changes.select("id"), ["id"], "left_semi")


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per detail request, with the response that determined it."""
    return resolve_request_outcomes(load_table(spark, data_dir, "api_responses"))


def cache_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the enriched documents for the full response log and read them back."""
    lake = create_scratch_lake(spark)
    cache_documents(load_table(spark, data_dir, "api_responses"), lake, "all")
    return read_cached_documents(lake, "all").select(
        known("propertyId").alias("property_id"),
        known("searchDate").alias("search_date"),
        known("searchCity").alias("search_city"),
        known("searchRadius").alias("search_radius"),
        "object_name",
        known("id").alias("api_id"),
        known("normalizedPrice").alias("price"),
        col("body").alias("document"),
    )


def resume_detail_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status of the latest changes, using responses from the scrape date onward."""
    scraped_listings = load_table(spark, data_dir, "scraped_listings")
    scrape_date = get_max_value(scraped_listings, "search_date")
    changes = change_feed(
        get_latest_snapshot(scraped_listings, scrape_date),
        load_table(spark, data_dir, "property_table"),
    )
    responses = load_table(spark, data_dir, "api_responses")
    recent_responses = responses.filter(col("search_date") >= lit(scrape_date))
    return save_pending_requests(
        changes, recent_responses, create_scratch_lake(spark), "latest"
    )
