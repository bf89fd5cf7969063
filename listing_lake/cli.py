"""Command-line interface. Run with ``python -m listing_lake <command>`` or through spark-submit."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from listing_lake.analytics import (
    activity,
    catchments,
    crawling,
    duplicates,
    field_changes,
    history,
    market,
    quality,
    spatial,
    transit,
)
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal
from listing_lake.models import influences, movements, segments, shortlist, valuation
from listing_lake.plans import (
    auditing,
    changes,
    daily,
    downloads,
    flattening,
    loading,
    maintenance,
    recovery,
    scraping,
    serving,
    tracing,
    zones,
)
from listing_lake.session import build_session
from listing_lake.sources.dataset import load_table, stream_table
from listing_lake.sources.files import list_files
from listing_lake.sources.lake import Lake
from listing_lake.sources.objects import read_objects
from listing_lake.sources.pages import build_page_inventory, read_pages
from listing_lake.sources.publishing import write_to_database
from listing_lake.sources.storage import materialize, require_path
from listing_lake.streaming import api, ingest, listings
from listing_lake.streaming.job import StreamJob, await_all

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Query] = {
    query.__name__: query
    for query in (
        market.best_value,
        market.location_summary,
        market.market_rollup,
        market.undervalued_listings,
        market.tag_premiums,
        market.price_correlations,
        market.tax_and_price,
        transit.transit_proximity,
        transit.pareto_offers,
        spatial.comparable_listings,
        spatial.nearest_amenities,
        spatial.approx_similar_listings,
        spatial.price_map,
        spatial.price_hotspots,
        catchments.market_within_radius,
        history.table_as_of,
        history.table_diff,
        history.price_history,
        field_changes.field_change_log,
        history.monthly_price_trend,
        activity.price_cuts,
        activity.daily_market_flow,
        activity.listing_survival,
        activity.approx_price_quantiles,
        activity.approx_active_listings,
        crawling.request_savings,
        crawling.rate_limit_audit,
        crawling.wasted_calls,
        crawling.search_overlap,
        crawling.minimal_search_set,
        quality.profile_table,
        quality.price_outliers,
        quality.reconcile_table_with_raw,
        quality.page_api_price_gaps,
        quality.incomplete_scrapes,
        duplicates.same_property_groups,
        duplicates.relisted_properties,
        valuation.hedonic_price_model,
        valuation.estimate_prices,
        movements.repeat_price_index,
        movements.predict_price_cuts,
        segments.market_segments,
        influences.price_drivers,
        shortlist.attractive_offers,
        scraping.audit_pages,
        downloads.last_pages,
        changes.changed_id_lists,
        changes.changed_id_pieces,
        changes.stored_fingerprints,
        zones.list_raw_objects,
        zones.late_files,
        zones.validate_documents,
        flattening.explode_arrays,
        flattening.evolve_schema,
        flattening.schema_drift_report,
    )
}

OPTIONS = {
    "lake": {"required": True, "help": "root folder of the lake"},
    "date": {"type": date.fromisoformat, "help": "run date, by default today in UTC"},
    "day": {"type": date.fromisoformat, "help": "only this day"},
    "attempt": {
        "type": int,
        "default": 1,
        "help": "raise it to go over a finished day again",
    },
    "pages": {
        "required": True,
        "help": "folder of saved result pages; {day} in it stands for a date",
    },
    "listing-prefix": {
        "default": DEFAULT_PORTAL.listing_prefix,
        "help": "how a listing's link begins",
    },
    "id-pattern": {
        "default": DEFAULT_PORTAL.id_pattern,
        "help": "regex whose group is a link's id",
    },
    "currencies": {
        "default": DEFAULT_PORTAL.currencies,
        "nargs": "+",
        "help": "codes that mark a price",
    },
    "searches": {
        "required": True,
        "help": "Parquet table of base_url, city and radius",
    },
    "responses": {"required": True, "help": "Parquet log of API responses"},
    "endpoint": {
        "default": changes.DETAIL_ENDPOINT,
        "help": "URL to which an id is appended",
    },
    "files": {"required": True, "help": "folder of gzipped JSON documents"},
    "raw": {"help": "folder of gzipped JSON documents, by default the lake's raw zone"},
    "data": {
        "required": True,
        "help": "dataset folder of <table>.parquet entries, or a lake",
    },
    "towns": {"required": True, "help": "Parquet table of city, region and tax_rate"},
    "table": {"required": True, "help": "catalog name, as namespace.table"},
    "version": {
        "required": True,
        "type": int,
        "help": "number of a version of the property table",
    },
    "jdbc-url": {"help": "also replace the rows of a table in this database"},
    "jdbc-table": {"default": "listings", "help": "name of that table"},
    "currency": {"required": True, "nargs": 2, "metavar": ("OLD", "NEW")},
    "rate": {
        "required": True,
        "type": Decimal,
        "help": "units of the new currency per old one",
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "files-per-batch": {"type": int, "help": "most files that one micro-batch takes"},
    "output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
}
PAGE_OPTIONS = ("pages", "listing-prefix", "id-pattern", "currencies")
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], object], tuple[str, ...]]
] = {}


def command(*options: str):
    """Register the decorated function as a subcommand that accepts the given options."""

    def register(handler):
        COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, options
        return handler

    return register


def _run_date(args: Arguments) -> date:
    return args.date or datetime.now(UTC).date()


def _portal(args: Arguments) -> Portal:
    return Portal(
        args.listing_prefix, args.id_pattern, currencies=tuple(args.currencies)
    )


def _write_or_show(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


@command("lake", "searches", "pages", "date")
def _plan_downloads(spark: SparkSession, args: Arguments) -> None:
    """List the result pages to download on the run date."""
    searches = spark.read.parquet(args.searches)
    pages = read_pages(spark, args.pages)
    downloads.write_download_list(
        searches, pages, Lake(spark, args.lake), _run_date(args)
    )


@command("lake", "searches", "pages")
def _missing_pages(spark: SparkSession, args: Arguments) -> None:
    """List the pages still missing after interrupted downloads."""
    searches = spark.read.parquet(args.searches)
    pages = read_pages(spark, args.pages)
    downloads.write_missing_pages(searches, pages, Lake(spark, args.lake))


@command("lake", *PAGE_OPTIONS, "date", "attempt", "endpoint")
def _plan_requests(spark: SparkSession, args: Arguments) -> dict:
    """Scrape the day's pages and list the API requests for new and repriced listings."""
    run = daily.DailyRun(
        Lake(spark, args.lake), _run_date(args), args.attempt, _portal(args)
    )
    return run.plan_requests(
        read_pages(spark, args.pages, day=run.run_date), args.endpoint
    )


@command("lake", "responses", "date", "attempt")
def _open_requests(spark: SparkSession, args: Arguments) -> None:
    """List the planned requests that are still pending, so a restarted API client can resume."""
    run = daily.DailyRun(Lake(spark, args.lake), _run_date(args), args.attempt)
    run.fetch_progress(daily.read_responses(spark, args.responses))


@command("lake", *PAGE_OPTIONS, "responses", "date", "attempt")
def _run(spark: SparkSession, args: Arguments) -> dict:
    """Run or resume the daily job through the merge into the property table."""
    paths = args.pages, args.responses, args.lake
    return daily.run_daily(spark, _run_date(args), *paths, args.attempt, _portal(args))


@command("lake", "responses", "date", "attempt", "output")
def _trace(spark: SparkSession, args: Arguments) -> None:
    """Show the stage each listing reached in a completed run, and whether it will be requested again."""
    run = daily.DailyRun(Lake(spark, args.lake), _run_date(args), args.attempt)
    _write_or_show(
        tracing.trace(run, daily.read_responses(spark, args.responses)), args
    )


@command("lake", *PAGE_OPTIONS, "responses")
def _backfill(spark: SparkSession, args: Arguments) -> dict:
    """Run the daily job for every incomplete day that has pages, in date order."""
    pages = read_pages(spark, args.pages)
    responses = daily.read_responses(spark, args.responses)
    counts_by_day = daily.backfill(
        pages, responses, Lake(spark, args.lake), _portal(args)
    )
    return {str(day): counts for day, counts in counts_by_day.items()}


@command("lake", "files", "day")
def _upload(spark: SparkSession, args: Arguments) -> dict:
    """Upload a directory of cached documents to the raw zone."""
    files = materialize(read_objects(spark, args.files, saved_on=args.day))
    return {"landed": zones.upload_files(files, Lake(spark, args.lake))}


@command("lake", "date")
def _stage(spark: SparkSession, args: Arguments) -> dict:
    """Overwrite the staging zone with the raw objects for the run date."""
    lake = Lake(spark, args.lake)
    return {
        "staged": zones.stage(lake.raw.objects(_run_date(args), to_copy=True), lake)
    }


@command("lake", "responses", "date")
def _stage_files(spark: SparkSession, args: Arguments) -> dict:
    """Write each fetched document to its own gzip file, and stage the files for the run date."""
    responses = daily.read_responses(spark, args.responses)
    return zones.stage_files(responses, Lake(spark, args.lake), _run_date(args))


@command("lake", "date")
def _merge(spark: SparkSession, args: Arguments) -> dict:
    """Upsert the staging zone into the property table."""
    lake = Lake(spark, args.lake)
    run_id = f"merge-{_run_date(args)}"
    with flattening.loadable_rows(lake.staging.objects(), lake, run_id) as flattened:
        return loading.merge(flattened, lake, run_id)


@command("lake", "table", "date")
def _full_load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the property table from the staging zone, and register it in the catalog."""
    lake = Lake(spark, args.lake)
    run_id = f"load-{_run_date(args)}"
    with flattening.loadable_rows(lake.staging.objects(), lake, run_id) as flattened:
        loading.full_load(flattened, lake, *args.table.split(".", 1), run_id)


@command("lake")
def _undo_full_load(spark: SparkSession, args: Arguments) -> dict:
    """Roll back the last full load, and merge its rows into the restored table instead."""
    return {"version": recovery.merge_instead(Lake(spark, args.lake)).number}


@command("lake", "version")
def _restore(spark: SparkSession, args: Arguments) -> dict:
    """Restore an earlier version of the property table as a new commit."""
    return {"version": Lake(spark, args.lake).properties.restore(args.version).number}


@command("lake")
def _fix_path(spark: SparkSession, args: Arguments) -> dict:
    """Expose the latest property rows at a stable path from now on, even if each commit must copy them."""
    return {"path": Lake(spark, args.lake).properties.show_at_path()}


@command("lake", "raw")
def _rebuild(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild the property table from raw documents."""
    return {"version": loading.rebuild(Lake(spark, args.lake), args.raw).number}


@command("lake", "files", "day")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact single-document files into a few pack files per search date."""
    zones.compact(read_objects(spark, args.files), Lake(spark, args.lake), args.day)


@command("lake", "day")
def _pack(spark: SparkSession, args: Arguments) -> dict:
    """Copy the raw zone's single-document files into indexed pack files, which reports then read instead."""
    return {"packed": Lake(spark, args.lake).raw.pack(args.day)}


@command("files", "output")
def _list(spark: SparkSession, args: Arguments) -> None:
    """List the files under a directory with their size and modification time."""
    _write_or_show(list_files(spark, require_path(spark, args.files)).entries, args)


@command("pages", "output")
def _inventory(spark: SparkSession, args: Arguments) -> None:
    """Report the page count, empty page count and total bytes by directory and day."""
    _write_or_show(build_page_inventory(spark, args.pages), args)


@command("lake", "output")
def _coverage(spark: SparkSession, args: Arguments) -> None:
    """Summarize the raw zone's packed objects by day, using its index."""
    _write_or_show(zones.coverage(Lake(spark, args.lake)), args)


@command("lake")
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the property table to one row per listing."""
    maintenance.repair_duplicates(Lake(spark, args.lake))


@command("lake", "data")
def _delete_delisted(spark: SparkSession, args: Arguments) -> dict:
    """Delete the listings that no longer appear in the dataset's scrapes."""
    records = load_table(spark, args.data, "scraped_listings")
    return {"deleted": maintenance.remove_delisted(Lake(spark, args.lake), records)}


@command("lake", "currency", "rate")
def _restate(spark: SparkSession, args: Arguments) -> None:
    """Convert stored prices from one currency to another."""
    maintenance.convert_prices(Lake(spark, args.lake), *args.currency, args.rate)


@command("lake", "output")
def _versions(spark: SparkSession, args: Arguments) -> None:
    """Report control totals for every version of the property table."""
    _write_or_show(loading.summarize_versions(Lake(spark, args.lake).properties), args)


@command("lake", "version", "output")
def _changes(spark: SparkSession, args: Arguments) -> None:
    """List the listings inserted, updated or deleted in a version of the property table."""
    _write_or_show(
        auditing.diff_versions(
            Lake(spark, args.lake).properties, args.version - 1, args.version
        ),
        args,
    )


@command("lake", "towns", "jdbc-url", "jdbc-table")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the serving table."""
    serving_df = serving.publish(Lake(spark, args.lake), spark.read.parquet(args.towns))
    if args.jdbc_url:
        write_to_database(serving_df, args.jdbc_url, args.jdbc_table)


def _build_stream_job(spark: SparkSession, args: Arguments, name: str) -> StreamJob:
    return StreamJob(Lake(spark, args.lake), name, args.every)


@command("lake", "raw", "every", "files-per-batch")
def _stream_documents(spark: SparkSession, args: Arguments) -> None:
    """Upsert documents into the property table as they arrive."""
    ingest.follow_documents(
        _build_stream_job(spark, args, "documents"), args.raw, args.files_per_batch
    )


@command("lake", *PAGE_OPTIONS, "every", "files-per-batch")
def _stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Track each listing's latest price as pages are saved."""
    ingest.track_prices_from_folder(
        args.pages,
        _build_stream_job(spark, args, "pages"),
        _portal(args),
        args.files_per_batch,
    )


@command("lake", "data", "every", "files-per-batch")
def _stream_records(spark: SparkSession, args: Arguments) -> None:
    """Capture price changes, track listing active periods and emit alerts as scrape records arrive."""
    records = stream_table(spark, args.data, "scraped_listings", args.files_per_batch)
    properties = Lake(spark, args.lake).properties.read()
    await_all(
        listings.capture_changes(
            records, _build_stream_job(spark, args, "price_changes")
        ),
        listings.track_spells(
            records, _build_stream_job(spark, args, "listing_spells")
        ),
        listings.emit_price_alerts(
            records, properties, _build_stream_job(spark, args, "offer_alerts")
        ),
    )


@command("lake", "data", "every", "files-per-batch")
def _stream_responses(spark: SparkSession, args: Arguments) -> None:
    """Update API health metrics and match retries as responses are logged."""
    responses = stream_table(spark, args.data, "api_responses", args.files_per_batch)
    await_all(
        api.watch_health(responses, _build_stream_job(spark, args, "api_health")),
        api.match_retries(responses, _build_stream_job(spark, args, "retries")),
    )


@command("data", "output")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or model over a dataset or lake."""
    _write_or_show(REPORTS[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="listing-lake", description="Property listing jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    report_parser = subparsers.choices["report"]
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, if any, as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listing_lake").setLevel(logging.INFO)
    result = COMMANDS[args.command][0](build_session(args.master), args)
    if result is not None:
        print(json.dumps(result))
