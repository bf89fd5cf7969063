"""The raw zone, which retains every ingested object."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    format_string,
    lit,
    regexp_extract,
    struct,
    substring_index,
    trunc,
    xxhash64,
)

from listing_lake.functions.dates import utc_date
from listing_lake.functions.names import base_name, parse_document_date
from listing_lake.operators.joins import broadcast_or_salted_join, skew_join
from listing_lake.records.documents import judge_documents
from listing_lake.sources.document_files import (
    DocumentFileStore,
    WriteStats,
    with_content,
)
from listing_lake.sources.files import FileManifest
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import OBJECT_SCHEMA, pack_reader, write_packs
from listing_lake.sources.storage import (
    list_day_partitions,
    escape_glob,
    exists,
    materialize,
)

INDEX_SCHEMA = (
    "object_name string, modified_at timestamp, digest bigint, search_date date, uploaded_at timestamp, "
    "path string, serial bigint, name_date date"
)
_DAY_PARTITION_PREFIX = "search_date="
_MONTH_COLUMN = "name_month"
_LOCATION_COLUMNS = ["path", "serial"]
# Among objects with the same key, the one that sorts last by these columns is the latest version.
_VERSION_ORDER = ["modified_at", "object_name", "uploaded_at", *_LOCATION_COLUMNS]
_COLUMNS = ["object_key", "object_name", "modified_at", "upload_date", "source_files"]


def _name_date() -> Column:
    return parse_document_date(base_name("object_name")).alias("name_date")


@dataclass(frozen=True)
class RawZone:
    """A store of raw objects keyed by base name, where newer versions supersede older ones.

    The daily job writes each document to ``folder`` as a separate gzip file, partitioned by search date.
    Bulk uploads and compacted days are stored in ``pack_folder`` as pack files, partitioned by the date
    in the object name. A Parquet index alongside them records each object's name, digest, search date
    and location, so new objects, latest versions and relevant packs can be identified without
    decompressing anything. A pack is only visible once indexed, so an interrupted upload is safe to retry.

    The index is partitioned by month and its files are sorted by day. A multi-year upload therefore
    produces few files, while a single-day lookup can still skip the other days' row groups.
    """

    spark: SparkSession
    folder: str
    pack_folder: str

    @property
    def files(self) -> DocumentFileStore:
        """The store for documents saved as individual files."""
        return DocumentFileStore(self.spark, self.folder)

    def add_documents(self, documents_df: DataFrame) -> WriteStats:
        """Write each ``body`` under its unique ``object_name``. ``search_date`` must match the document's timestamp."""
        return self.files.add(
            documents_df,
            format_string(
                f"{_DAY_PARTITION_PREFIX}%s/", col("search_date").cast("string")
            ),
        )

    def upload(self, objects_df: DataFrame) -> int:
        """Write objects not yet in the index to new packs and return their count. Existing packs are not read."""
        new_df = objects_df.select("object_name", "modified_at", "body", _name_date())
        if exists(self.spark, self._index_folder):
            # Safe to collect: there is at most one value per calendar day.
            days = [day for (day,) in new_df.select("name_date").distinct().collect()]
            join_keys = ["object_name", "modified_at", "digest"]
            hashed_df = new_df.withColumn("digest", xxhash64("body"))
            new_df = skew_join(
                hashed_df, self.index(days).select(join_keys), join_keys, "left_anti"
            ).drop("digest")
        folder = f"{self.pack_folder}/{uuid.uuid4().hex}"
        if count := write_packs(new_df, folder, "name_date", "serial"):
            self._add_to_index(self._read_packs([folder]))
        return count

    def pack(self, day: date | None = None) -> int:
        """Compact the files for one day, or all days, into packs. The originals are kept but no longer read."""
        return self.upload(
            materialize(self.files.objects(self._unpacked(day)).drop("content"))
        )

    def index(self, days: list[date | None] | None = None) -> DataFrame:
        """Return one row per packed object, optionally filtered to those whose ``name_date`` is in ``days``."""
        months = None if days is None else {day and day.replace(day=1) for day in days}
        if not (
            folders := list_day_partitions(
                self.spark, self._index_folder, _MONTH_COLUMN, months
            )
        ):
            return create_local_df(self.spark, [], INDEX_SCHEMA)
        entries_df = self.spark.read.schema(INDEX_SCHEMA).parquet(
            *map(escape_glob, folders), recursiveFileLookup=True
        )
        if days is None:
            return entries_df
        name_date = col("name_date")
        return entries_df.filter(
            name_date.isin([day for day in days if day])
            | (name_date.isNull() & lit(None in days))
        )

    def packs(self, day: date | None = None) -> DataFrame:
        """Return each pack's ``path``, its ``objects`` count, and the min and max search date of its documents."""
        date_bounds = F.min("search_date").alias("first_date"), F.max(
            "search_date"
        ).alias("last_date")
        return (
            self.index(day and [day])
            .groupBy("path")
            .agg(F.count("*").alias("objects"), *date_bounds)
        )

    def uploads(self) -> DataFrame:
        """Count the packed ``files`` per ``upload_date``, the UTC date on which they were saved."""
        return (
            self.index()
            .groupBy(utc_date("modified_at").alias("upload_date"))
            .agg(F.count("*").alias("files"))
        )

    def objects(
        self,
        day: date | None = None,
        until: date | None = None,
        beside: DataFrame | None = None,
        to_copy: bool = False,
    ) -> DataFrame:
        """Return the latest object for each key, with the number of ingested versions in ``source_files``.

        Each pack and file is read once. With ``day``, only objects with that date in their name are listed
        and read. With ``until``, packs and files with no document dated on or before it are skipped, so
        some later objects are omitted. External objects in ``beside`` are included unless the zone already
        has an object with the same name. Set ``to_copy`` when copying to another zone: ``body`` is omitted,
        and individual files have a ``file_location`` instead of ``content``, so they are not read until copied.
        """
        manifest = self._unpacked(day)
        entries_df = (
            self.index(day and [day])
            .select(_VERSION_ORDER)
            .unionByName(manifest.entries.select(_VERSION_ORDER))
        )
        if until is not None:
            partition_date = regexp_extract(
                "path", f"^{_DAY_PARTITION_PREFIX}([^/]*)/", 1
            ).try_cast("date")
            manifest = manifest.transform(
                lambda df: df.filter(coalesce(partition_date <= until, lit(True)))
            )
        latest_df = manifest.located() if to_copy else self.files.objects(manifest)
        latest_df = latest_df.withColumn("source_files", lit(1).cast("bigint"))
        # Spark's reader needs the paths on the driver. The list is small: a pack holds a day's upload or 200,000 objects.
        if packs := self.packs(day).select("path", "first_date").collect():
            pack_paths = (
                path
                for path, min_date in packs
                if until is None or (min_date is not None and min_date <= until)
            )
            packed_df = self._read_packs(
                [f"{self.pack_folder}/{path}" for path in pack_paths]
            )
            objects_df = with_content(packed_df).unionByName(
                latest_df.drop("source_files"), allowMissingColumns=True
            )
            latest_df = self._without_replaced(objects_df, entries_df)
        if beside is not None:
            external_df = with_content(
                beside.join(
                    entries_df.select("object_name"), "object_name", "left_anti"
                )
            )
            latest_df = latest_df.unionByName(external_df, allowMissingColumns=True)
        derived_columns = {
            "object_key": base_name("object_name"),
            "upload_date": utc_date("modified_at"),
        }
        return latest_df.withColumns(derived_columns).select(
            *_COLUMNS, "file_location" if to_copy else "body", "content"
        )

    @property
    def _index_folder(self) -> str:
        return f"{self.pack_folder}/_index/objects"

    def _read_packs(self, paths: list[str]) -> DataFrame:
        """Read objects from pack files or folders, adding each pack's ``path`` relative to the pack folder."""
        schema = f"{OBJECT_SCHEMA}, serial bigint"
        if not paths:
            return create_local_df(self.spark, [], f"{schema}, path string")
        packed_df = pack_reader(self.spark, schema).load(
            [*map(escape_glob, paths)], recursiveFileLookup=True
        )
        return packed_df.withColumn(
            "path", substring_index("_metadata.file_path", "/", -3)
        )

    def _add_to_index(self, packed_df: DataFrame) -> None:
        entries_df = judge_documents(packed_df).select(
            "object_name",
            "modified_at",
            xxhash64("body").alias("digest"),
            "search_date",
            current_timestamp().alias("uploaded_at"),
            *_LOCATION_COLUMNS,
            _name_date(),
        )
        monthly_df = entries_df.withColumn(
            _MONTH_COLUMN, trunc("name_date", "month")
        ).hint("rebalance", _MONTH_COLUMN)
        monthly_df.sortWithinPartitions(_MONTH_COLUMN, "name_date").write.parquet(
            self._index_folder, "append", _MONTH_COLUMN
        )

    def _unpacked(self, day: date | None) -> FileManifest:
        """Return a manifest of the files that have not been compacted into a pack."""

        def filter_unpacked(files_df: DataFrame) -> DataFrame:
            join_keys = ["object_name", "modified_at"]
            unpacked_df = skew_join(
                files_df,
                self.index(day and [day]).select(join_keys),
                join_keys,
                "left_anti",
            )
            return unpacked_df.withColumns(
                {"uploaded_at": col("modified_at"), "serial": lit(0).cast("bigint")}
            )

        return self.files.listing(
            f"{_DAY_PARTITION_PREFIX}{day}" if day else ""
        ).transform(filter_unpacked)

    @staticmethod
    def _without_replaced(objects_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        """Deduplicate objects by key, keeping the latest version.

        Duplicate keys are rare and are resolved from the metadata entries, which avoids grouping the bodies.
        """
        key = base_name("object_name").alias("object_key")
        versions_df = entries_df.groupBy(key).agg(
            F.count("*").alias("source_files"),
            F.max(struct(*_VERSION_ORDER)).alias("winner"),
        )
        duplicates_df = materialize(versions_df.filter(col("source_files") > 1))
        joined_df = broadcast_or_salted_join(
            objects_df.select("*", key), duplicates_df, ["object_key"], "serial", "left"
        )
        is_latest = (col("winner.path") == col("path")) & (
            col("winner.serial") == col("serial")
        )
        return (
            joined_df.filter(col("winner").isNull() | is_latest)
            .drop("winner")
            .fillna({"source_files": 1})
        )
