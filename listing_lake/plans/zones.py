"""Ingestion, validation and compaction for the raw and staging zones."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    octet_length,
    when,
)

from listing_lake.functions import json_values as jv
from listing_lake.functions.dates import date_stamp, in_utc_date_range, utc_date
from listing_lake.functions.names import (
    base_name,
    document_name,
    parse_document_date,
    parse_document_name,
)
from listing_lake.operators.latest import get_latest_records
from listing_lake.operators.projection import with_columns_evaluated_once
from listing_lake.plans.fetching import add_request_metadata
from listing_lake.records.documents import (
    detail,
    judge_documents,
    known,
    parse_bodies,
    rejected,
)
from listing_lake.records.responses import resolve_request_outcomes
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.objects import write_packs
from listing_lake.sources.storage import materialize, run_concurrently

log = logging.getLogger(__name__)

VERDICTS = (
    "ok",
    "not_gz",
    "bad_gzip",
    "not_json",
    "too_large",
    "no_details",
    "no_id",
    "bad_date",
)


def upload_files(files: DataFrame, lake: Lake, day: date | None = None) -> int:
    """Upload the cached files saved on ``day`` to the raw zone and return the number of new files.

    If ``day`` is omitted, all dates are uploaded in a single write, with the same result as
    uploading them sequentially.
    """
    if day is not None:
        files = files.filter(in_utc_date_range(col("modified_at"), day))
    uploaded_count = lake.raw.upload(files)
    log.info("landed %d files in the raw zone", uploaded_count)
    return uploaded_count


def filter_by_name_date(objects: DataFrame, day: date) -> DataFrame:
    """Return the objects whose file name date equals ``day``, regardless of prefix."""
    return objects.filter(parse_document_date(base_name("object_name")) == day)


def stage(objects: DataFrame, lake: Lake) -> int:
    """Overwrite the staging zone with ``objects``, one file per object, and return the count."""
    staged_count = lake.staging.replace_with(objects)
    log.info("staging holds %d objects", staged_count)
    return staged_count


def validate_objects(objects: DataFrame, lake: Lake, run_id: date | str) -> DataFrame:
    """Save a validation result for each object and quarantine the invalid ones.

    ``id_matches`` is false if the API returned a different listing than the one requested.
    """
    is_valid = col("verdict") == "ok"
    result_columns = {
        "id": col("id"),
        "search_date": col("search_date"),
        "has_price": detail("normalizedPrice", jv.is_number),
        "id_matches": detail("propertyId", jv.as_string).eqNullSafe(
            col("id").cast("string")
        ),
    }
    results = lake.save(
        judge_documents(objects).select(
            "object_name",
            "verdict",
            *(
                when(is_valid, column).alias(name)
                for name, column in result_columns.items()
            ),
            when(~is_valid, col("body")).alias("body"),
        ),
        "verdicts",
        run_id,
        **{verdict: count_if(col("verdict") == verdict) for verdict in VERDICTS},
    )
    lake.quarantine(rejected(results.rows), "objects", run_id)
    log.info("verdicts on %d objects: %s", results.count, results.metrics)
    return results.rows.drop("body")


def compact(objects: DataFrame, lake: Lake, day: date | None = None) -> None:
    """Compact the valid documents of one search date, or of all dates, into a few pack files per date.

    Other dates and the source are left unchanged. Invalid objects are quarantined. Each body is
    parsed once; if ``day`` is given, bodies that cannot match that date are filtered out first.
    """
    if day is not None:
        # Any digit could be JSON-escaped, and a body that failed to decompress has no date to filter on.
        may_contain_date = col("body").contains(f"{day:%y%m%d}") | col("body").contains(
            "\\u003"
        )
        objects = objects.filter(
            may_contain_date
            | col("body").isNull()
            | (parse_document_date(base_name("object_name")) == day)
        )
    validated = materialize(
        judge_documents(objects).select(
            "object_name", "modified_at", "body", "search_date", "verdict"
        )
    )
    documents = validated.filter(col("verdict") == "ok").drop("verdict")
    if day is not None:
        documents = documents.filter(col("search_date") == day)
    written_count, quarantined = run_concurrently(
        lake.spark,
        lambda: write_packs(documents, lake.output_path("compacted"), "search_date"),
        lambda: lake.quarantine(
            rejected(validated), "objects", f"compaction-{day}" if day else "compaction"
        ),
    )
    log.info(
        "compacted %d documents and set %d objects aside",
        written_count,
        quarantined.count,
    )


def stage_files(responses: DataFrame, lake: Lake, day: date) -> dict[str, int]:
    """Write each fetched document to its own raw file, then stage the files for one search date.

    Documents are deduplicated by name, keeping the latest response. Staging is copied from the raw
    zone, so it also includes files that earlier runs wrote for that date.
    """
    enriched = add_request_metadata(resolve_request_outcomes(responses, "body")).filter(
        col("stamped").isNotNull()
    )
    name = document_name(
        col("id").cast("string"),
        date_stamp(col("search_date")),
        col("city"),
        col("radius"),
    )
    documents = enriched.select(
        name.alias("object_name"),
        "response_id",
        "search_date",
        col("stamped").alias("body"),
    )
    write_result = lake.raw.add_documents(
        get_latest_records(documents, ["object_name"], ["response_id"])
    )
    counts = {
        "landed": write_result.files,
        "staged": stage(lake.raw.objects(day, to_copy=True), lake),
    }
    log.info("saved %(landed)d document files and staged %(staged)d", counts)
    return counts


def stage_document_files(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 25)
) -> DataFrame:
    """Write the fetched documents, stage ``day``, and read back every file in the raw and staging zones."""
    lake = create_scratch_lake(spark)
    stage_files(load_table(spark, data_dir, "api_responses"), lake, day)
    raw = lake.raw.files.objects().withColumn("zone", lit("raw"))
    staging = lake.staging.objects().withColumn("zone", lit("staging"))
    return parse_bodies(raw.unionByName(staging)).select(
        "zone",
        "object_name",
        known("propertyId").alias("property_id"),
        known("searchDate").alias("search_date"),
        known("searchCity").alias("search_city"),
        known("searchRadius").alias("search_radius"),
        known("id").alias("api_id"),
        known("normalizedPrice").alias("price"),
        col("body").alias("document"),
    )


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the cached files for every save date and return the raw zone, one row per object key."""
    lake = create_scratch_lake(spark)
    upload_files(load_table(spark, data_dir, "raw_documents"), lake)
    return lake.raw.objects().select(
        "object_key",
        col("object_name").alias("source_name"),
        "upload_date",
        "source_files",
        "body",
    )


def coverage(lake: Lake) -> DataFrame:
    """Summarize the raw zone's packed objects by file name date, reading only the index.

    ``objects`` is the total, ``current_objects`` excludes superseded objects, and ``rewritten`` counts
    additional distinct contents uploaded under the same keys. ``undated`` counts bodies with no valid
    search date, and ``misnamed`` those whose search date differs from the file name date.
    ``first_date`` and ``last_date`` are the minimum and maximum search dates in the bodies.
    """
    search_date = col("search_date")
    key = base_name("object_name")
    return (
        lake.raw.index()
        .groupBy("name_date")
        .agg(
            count("*").alias("objects"),
            count_distinct(key).alias("current_objects"),
            (count_distinct(key, "digest") - count_distinct(key)).alias("rewritten"),
            count_if(search_date.isNull()).alias("undated"),
            count_if(search_date != col("name_date")).alias("misnamed"),
            F.min(search_date).alias("first_date"),
            F.max(search_date).alias("last_date"),
            F.max(utc_date("modified_at")).alias("last_upload"),
        )
    )


def raw_zone_coverage(
    spark: SparkSession, data_dir: str, first_until: date = date(2024, 1, 31)
) -> DataFrame:
    """Return the :func:`coverage` after uploading the cached files saved up to ``first_until``, then all files."""
    lake = create_scratch_lake(spark)
    files = load_table(spark, data_dir, "raw_documents")
    upload_files(files.filter(utc_date("modified_at") <= first_until), lake)
    upload_files(files, lake)
    return coverage(lake)


def refresh_staging(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (date(2024, 1, 31), date(2024, 2, 1)),
) -> DataFrame:
    """Refresh the staging zone for each of ``run_dates`` in order and return its final contents."""
    lake = create_scratch_lake(spark)
    objects = load_table(spark, data_dir, "raw_documents")
    for run_date in run_dates:
        stage(filter_by_name_date(objects, run_date), lake)
    return lake.staging.objects().select("object_name", "body")


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw object's validation result: ``ok`` or the first failed check."""
    return validate_objects(
        load_table(spark, data_dir, "raw_documents"), create_scratch_lake(spark), "all"
    )


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone, read the output back and return control totals per search date."""
    lake = create_scratch_lake(spark)
    compact(load_table(spark, data_dir, "raw_documents"), lake)
    documents = parse_bodies(lake.compacted()).select(
        "search_date",
        "object_name",
        known("id").alias("id"),
        known("normalizedPrice").cast("decimal(38,0)").alias("price"),
    )
    return documents.groupBy("search_date").agg(
        count("*").alias("documents"),
        count_distinct("id").alias("listings"),
        coalesce(F.sum("price"), lit(0)).alias("price_sum"),
        F.min("object_name").alias("first_object"),
    )


def list_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw object with its uncompressed size, parsed file name fields and arrival lag in days."""
    objects = load_table(spark, data_dir, "raw_documents")
    parsed = with_columns_evaluated_once(
        objects, named=parse_document_name(base_name("object_name"))
    )
    return parsed.select(
        "object_name",
        base_name("object_name").alias("base_name"),
        octet_length("body").cast("bigint").alias("size_bytes"),
        "named.*",
        date_diff(utc_date("modified_at"), "named.search_date").alias("days_late"),
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving pages and documents per day: those saved after the date in their file name.

    A job that reads only the current day's files misses these; the streaming jobs pick them up.
    """
    pages = load_table(spark, data_dir, "search_pages").select(
        lit("page").alias("kind"), col("search_date").alias("name_date"), "modified_at"
    )
    documents = with_columns_evaluated_once(
        load_table(spark, data_dir, "raw_documents"),
        name_date=parse_document_date(base_name("object_name")),
    ).select(lit("document").alias("kind"), "name_date", "modified_at")
    lag_days = date_diff(utc_date("modified_at"), "name_date")
    return (
        pages.unionByName(documents.filter(col("name_date").isNotNull()))
        .groupBy("kind", "name_date")
        .agg(
            count("*").alias("files"),
            count_if(lag_days > 0).alias("late"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
