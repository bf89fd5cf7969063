"""Readers for the folder of saved result pages.

The downloader saves one HTML file per page, in any subfolder. Listing millions of small files is
slow, so two optimizations are supported. The path may contain ``{day}``, as in ``/pages/{day}``, with
each day's files saved under that date, so a daily job lists only its own day. The ``bundles``
subfolder may also store pages as Parquet rows. Files and bundles are read as a single table.
"""

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    regexp_replace,
)
from pyspark.sql.streaming import DataStreamReader

from listing_lake.functions.dates import in_utc_date_range, utc_date
from listing_lake.functions.names import PAGE_NAME_GLOB, base_name, parse_page_name
from listing_lake.sources.files import (
    FileFeed,
    FileManifest,
    list_files,
    file_stream_reader,
)
from listing_lake.sources.storage import exists, require_path

DAY_PLACEHOLDER = "{day}"
BUNDLES_FOLDER = "bundles"
PAGE_SCHEMA = (
    "file_path string, search_date date, city string, radius string, page_no int, "
    "modified_at timestamp, html string"
)


def _root_folder(folder: str) -> str:
    """Return the root folder that contains the pages for all days."""
    prefix, placeholder, _ = folder.partition(DAY_PLACEHOLDER)
    return prefix.rpartition("/")[0] if placeholder else folder


def _read_bundles(
    spark: SparkSession, root: str, reader: DataFrameReader | DataStreamReader
) -> DataFrame | None:
    bundles_path = f"{root.rstrip('/')}/{BUNDLES_FOLDER}"
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
    return (
        reader.load(bundles_path, "parquet", PAGE_SCHEMA, **options)
        if exists(spark, bundles_path)
        else None
    )


def _build_pages(
    manifest: FileManifest, root: str, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    pages_df = (
        manifest.read()
        .withColumn("named", parse_page_name(base_name("path")))
        .select(
            col("path").alias("file_path"),
            "named.*",
            "modified_at",
            col("content").cast("string").alias("html"),
        )
    )
    bundled_df = _read_bundles(pages_df.sparkSession, root, reader)
    return pages_df if bundled_df is None else pages_df.unionByName(bundled_df)


def read_pages(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Read all pages under a folder, or only those saved on a UTC ``day`` without opening other page files.

    The search parameters and page number are parsed from the file name. An empty file yields a page without HTML.
    """
    root = (
        _root_folder(folder)
        if DAY_PLACEHOLDER in folder
        else require_path(spark, folder)
    )
    subfolder = (
        folder.removeprefix(root).replace(DAY_PLACEHOLDER, str(day)) if day else ""
    )
    date_filter = in_utc_date_range(col("modified_at"), day) if day else lit(True)
    return _build_pages(
        list_files(spark, root, PAGE_NAME_GLOB, subfolder, date_filter),
        root,
        spark.read,
    ).filter(date_filter)


def build_page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ``pages``, ``empty_pages`` and total ``bytes`` by subfolder and UTC save date.

    No page file is opened, so this can be used to monitor a running download.
    """
    root = require_path(spark, _root_folder(folder))
    entries_df = list_files(spark, root, PAGE_NAME_GLOB).entries
    if (bundled_df := _read_bundles(spark, root, spark.read)) is not None:
        entries_df = entries_df.union(
            bundled_df.select("file_path", "modified_at", octet_length("html"))
        )
    group_keys = regexp_replace("path", r"/?[^/]*\z", "").alias("folder"), utc_date(
        "modified_at"
    ).alias("saved_on")
    return entries_df.groupBy(*group_keys).agg(
        count("*").alias("pages"),
        count_if(col("length") == 0).alias("empty_pages"),
        F.sum("length").alias("bytes"),
    )


def create_page_feed(
    spark: SparkSession, folder: str, log: str, files_per_batch: int | None = None
) -> FileFeed:
    """Create a feed of incoming page files. An overwritten page is emitted again only if it was previously empty."""
    return FileFeed(
        spark,
        _root_folder(folder),
        log,
        PAGE_NAME_GLOB,
        ("path", "length > 0"),
        files_per_batch,
    )


def stream_pages(feed: FileFeed) -> DataFrame:
    """Stream the pages from a feed and from the bundles in its folder."""
    return _build_pages(
        feed.manifest(),
        feed.folder,
        file_stream_reader(feed.spark, feed.files_per_batch),
    )
