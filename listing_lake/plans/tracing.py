"""Trace each scraped listing through a daily run, using the run's outputs in the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from listing_lake.plans.changes import classify_changes
from listing_lake.plans.daily import DailyRun
from listing_lake.records.documents import known, parse_bodies
from listing_lake.records.properties import KEY_COLUMN, property_col
from listing_lake.records.responses import is_fetched, resolve_request_outcomes
from listing_lake.records.scrapes import PRICE
from listing_lake.sources.dataset import load_table, create_scratch_lake

_EVIDENCE = (
    "requests",
    "answers",
    "raw_files",
    "staged_files",
    "with_api_id",
    "rows",
    "own_rows",
)


def _evidence(rows: DataFrame, listing: Column, /, **flags: Column | bool) -> DataFrame:
    """Return each row's scraped ``id`` and a 0/1 indicator column for each evidence type."""
    indicators = (
        lit(flags.get(name, False)).cast("bigint").alias(name) for name in _EVIDENCE
    )
    return rows.select(listing.try_cast("bigint").alias("id"), *indicators)


def trace(run: DailyRun, responses: DataFrame) -> DataFrame:
    """Return the raw and staged file counts and the outcome of each listing scraped by a finished run.

    ``outcome`` is the first match among ``unchanged``, ``not_requested``, ``request_failed``,
    ``bad_body``, ``no_api_id`` and ``superseded`` (another document with the same API id was merged
    instead). Otherwise it is ``merged``, or ``merged_as_other`` if the API returned a different id.
    ``request_again`` is true if the listing differs from the table version this run committed.
    Staging holds only one day, so ``staged_files`` is 0 after a later run.
    """
    lake, commit = run.lake, run.recorded("commit")
    if commit is None:
        raise LookupError(f"run {run.name} has not finished")
    requests = resolve_request_outcomes(
        responses.filter(col("search_date") == run.run_date)
    )
    raw = parse_bodies(lake.raw.objects(run.run_date))
    staged = parse_bodies(lake.staging.objects())
    merged = run.merged_table().filter(col("action") != "kept")
    requested_id = property_col("propertyid")
    evidence = (
        _evidence(requests, col("id"), requests=True, answers=is_fetched())
        .unionByName(
            _evidence(
                raw,
                known("propertyId"),
                raw_files=True,
                with_api_id=known("id").isNotNull(),
            )
        )
        .unionByName(_evidence(staged, known("propertyId"), staged_files=True))
        .unionByName(
            _evidence(
                merged,
                requested_id,
                rows=True,
                own_rows=requested_id == property_col("id").cast("string"),
            )
        )
    )
    totals = evidence.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in _EVIDENCE)
    )

    snapshot = lake.snapshots([run.run_date]).select("id", PRICE)
    table = lake.properties.read(
        commit["table_version"], near=snapshot.select(col("id").alias(KEY_COLUMN))
    )
    next_changes = classify_changes(snapshot, table).withColumnRenamed(
        "change_type", "next_change"
    )
    listings = next_changes.join(
        run.change_feed().select("id", "change_type"), "id", "left"
    ).join(totals, "id", "left")
    outcome = (
        when(col("change_type").isNull(), "unchanged")
        .when(col("requests") == 0, "not_requested")
        .when(col("answers") == 0, "request_failed")
        .when(col("raw_files") == 0, "bad_body")
        .when(col("with_api_id") == 0, "no_api_id")
        .when(col("rows") == 0, "superseded")
        .when(col("own_rows") > 0, "merged")
        .otherwise("merged_as_other")
    )
    return listings.fillna(0, _EVIDENCE).select(
        "id",
        col(PRICE).alias("page_price"),
        "change_type",
        "raw_files",
        "staged_files",
        outcome.alias("outcome"),
        col("next_change").isNotNull().alias("request_again"),
    )


def trace_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 25)
) -> DataFrame:
    """Run the daily pipeline for ``run_date``, starting from empty zones, and :func:`trace` its listings."""
    run = DailyRun(create_scratch_lake(spark, seeded_from=data_dir), run_date)
    responses = load_table(spark, data_dir, "api_responses")
    run.run(load_table(spark, data_dir, "search_pages"), responses)
    return trace(run, responses)
