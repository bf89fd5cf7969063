"""Access to datasets, the folders of tables that queries run against.

Each table is a Parquet file or folder named ``<name>.parquet``. If the dataset is a lake root,
the tables maintained by the jobs are read in place and need no Parquet export.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listing_lake.records.documents import is_definitely_after, parse_nested_documents
from listing_lake.session import configure_session
from listing_lake.sources.files import file_stream_reader
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import exists, is_folder, materialize, new_temp_path


def _read_scrape_records(lake: Lake) -> DataFrame:
    snapshots = (
        lake.snapshots()
        .withColumnRenamed("run_date", "search_date")
        .drop("fingerprint")
    )
    return snapshots.withColumn("scraped_at", col("search_date").cast("timestamp"))


LAKE_TABLES: dict[str, Callable[[Lake], DataFrame]] = {
    "property_table": Lake.stored_properties,
    "raw_documents": Lake.documents,
    "staged_documents": lambda lake: parse_nested_documents(
        materialize(lake.staging.objects().drop("content"))
    ),
    "scraped_listings": _read_scrape_records,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def _resolve_lake(spark: SparkSession, data_dir: str, name: str) -> Lake | None:
    """Return the dataset as a lake if the table must be read from the lake, otherwise None."""
    lake = Lake(configure_session(spark), data_dir)
    return (
        lake
        if name in LAKE_TABLES
        and not exists(spark, table_path(data_dir, name))
        and lake.exists()
        else None
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the job settings to the session and read one table from the dataset."""
    lake = _resolve_lake(spark, data_dir, name)
    return (
        LAKE_TABLES[name](lake)
        if lake
        else spark.read.parquet(table_path(data_dir, name))
    )


def load_documents_until(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Load all raw documents with a search date up to ``day``.

    The filter does not parse documents, so a few others may remain. In a lake, later packs and files are pruned.
    """
    lake = _resolve_lake(spark, data_dir, "raw_documents")
    objects = (
        lake.documents(day) if lake else load_table(spark, data_dir, "raw_documents")
    )
    return objects.filter(~is_definitely_after(day))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream that processes each file once."""
    path = table_path(data_dir, name)
    reader = file_stream_reader(configure_session(spark), files_per_batch).schema(
        spark.read.parquet(path).schema
    )
    # A file stream requires a folder or a glob, so wrap a single file's name in a brace glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )


def create_scratch_lake(spark: SparkSession, seeded_from: str | None = None) -> Lake:
    """Create a lake in the shared temp folder so that a job can run without modifying its input.

    The property table is initialized from the dataset ``seeded_from``, if it has one. No rows
    are copied.
    """
    lake = Lake(configure_session(spark), new_temp_path(spark, "lake"))
    if seeded_from is not None:
        if exists(spark, export_path := table_path(seeded_from, "property_table")):
            lake.properties.adopt(export_path)
        elif version := Lake(spark, seeded_from).properties.latest():
            lake.properties.start_from(version)
    return lake
