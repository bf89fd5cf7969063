"""Build manifests for the page downloader, which runs outside Spark at the portal's rate limit."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from listing_lake.functions.names import page_name, page_url, search_url
from listing_lake.functions.portal import DEFAULT_PORTAL, Portal
from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_latest_records
from listing_lake.operators.projection import with_columns_evaluated_once, explode_range
from listing_lake.records.pages import last_linked_page
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import materialize

log = logging.getLogger(__name__)

SEARCH = ["city", "radius"]
DOWNLOAD = ["search_date", *SEARCH]


def get_search_page_counts(
    searches: DataFrame, pages: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return each distinct search with the ``last_page`` linked from its latest first page.

    Defaults to one page if there is no first page or pagination link. ``first_page_date`` shows
    when the page count was observed.
    """
    first_pages = with_columns_evaluated_once(
        pages.filter(col("page_no") == 1), linked=last_linked_page(col("html"), portal)
    )
    order_by = ["search_date", "modified_at", "file_path"]
    latest_df = get_latest_records(
        first_pages, SEARCH, order_by, keep=["search_date", "linked"]
    )
    return (
        searches.select("base_url", *SEARCH)
        .distinct()
        .join(latest_df, SEARCH, "left")
        .select(
            "base_url",
            *SEARCH,
            col("search_date").alias("first_page_date"),
            greatest("linked", lit(1)).alias("last_page"),
        )
    )


def build_page_manifest(page_counts: DataFrame, run_date: date) -> DataFrame:
    """Return one row per page of each search, with its URL and target file name."""
    return explode_range(page_counts, "last_page", "page_no").select(
        "base_url",
        *SEARCH,
        "page_no",
        "last_page",
        page_url("base_url", "city", "radius", "page_no").alias("url"),
        page_name(lit(run_date), "city", "radius", "page_no").alias("file_name"),
    )


def missing_pages(
    searches: DataFrame, pages: DataFrame, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return the pages of each started download that are missing or were only saved as empty files."""
    saved_pages = materialize(
        with_columns_evaluated_once(pages, linked=last_linked_page(col("html"), portal))
        .groupBy(*DOWNLOAD, "page_no")
        .agg(
            F.max("linked").alias("linked"),
            bool_or(col("html") != "").alias("has_content"),
        )
    )
    page_counts = saved_pages.groupBy(DOWNLOAD).agg(
        greatest(F.max("page_no"), F.max("linked"), lit(1)).alias("last_page")
    )
    base_urls = searches.groupBy(SEARCH).agg(F.min("base_url").alias("base_url"))
    expected_pages = explode_range(
        page_counts.join(base_urls, SEARCH, "left"), "last_page", "page_no"
    )
    return (
        skew_join(expected_pages, saved_pages, [*DOWNLOAD, "page_no"], "left")
        .filter(~col("has_content").eqNullSafe(True))
        .select(
            *DOWNLOAD,
            "page_no",
            "last_page",
            when(col("has_content").isNull(), "missing")
            .otherwise("empty")
            .alias("reason"),
            page_url("base_url", "city", "radius", "page_no").alias("url"),
        )
    )


def write_download_list(
    searches: DataFrame, pages: DataFrame, lake: Lake, run_date: date
) -> DataFrame:
    """Save the manifest of pages to download on ``run_date``."""
    manifest = build_page_manifest(get_search_page_counts(searches, pages), run_date)
    result = lake.save(manifest, "downloads", run_date)
    log.info("%d pages to download on %s", result.count, run_date)
    return result.rows


def write_missing_pages(searches: DataFrame, pages: DataFrame, lake: Lake) -> DataFrame:
    """Save the list of pages needed to complete interrupted downloads."""
    result = lake.save(missing_pages(searches, pages), "missing_pages")
    log.info("%d pages still to download", result.count)
    return result.rows


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "searches"), load_table(
        spark, data_dir, "search_pages"
    )


def last_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's page count and the URL from which to refresh it."""
    page_counts = get_search_page_counts(*_load_inputs(spark, data_dir))
    return page_counts.withColumn("url", search_url("base_url", "city", "radius"))


def plan_page_downloads(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 30)
) -> DataFrame:
    """Save and return the manifest for ``run_date``, covering every page of every configured search."""
    return write_download_list(
        *_load_inputs(spark, data_dir), create_scratch_lake(spark), run_date
    )


def resume_page_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the list of pages needed to complete all started downloads."""
    return write_missing_pages(
        *_load_inputs(spark, data_dir), create_scratch_lake(spark)
    )
