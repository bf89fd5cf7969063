"""Storage layout for the jobs' zones, tables and outputs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from listing_lake.records.properties import KEY_COLUMN, COLUMN_PREFIX
from listing_lake.records.scrapes import SNAPSHOT_SCHEMA
from listing_lake.sources.document_files import DocumentFileStore
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.objects import read_packs
from listing_lake.sources.raw_zone import RawZone
from listing_lake.sources.storage import WriteResult, list_day_partitions, exists, save
from listing_lake.sources.versioned import VersionedTable

# The columns required for change detection, used as the schema until the property table exists.
MINIMAL_PROPERTY_SCHEMA = f"{KEY_COLUMN} bigint, {COLUMN_PREFIX}normalizedprice bigint"


@dataclass(frozen=True)
class Lake:
    """The fixed folder layout of a lake. Jobs only write under its root.

    ::

        raw/                documents ingested by the daily job, one gzip file each
        packs/              the raw zone's uploads and packed days, and their index
        staging/            copies of one day's raw documents
        property/           the versioned property table; the latest rows are in property/current
        outputs/<name>/     snapshots, change feeds, request lists, serving tables
        quarantine/<name>/  rejected input, with the rejection reason
        runs/<run>/         the completed steps of each daily run
        streams/<name>/     each stream's checkpoint and tables
    """

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether a job has written to this root."""
        return any(
            exists(self.spark, f"{self.root}/{subfolder}")
            for subfolder in ("raw", "packs", "property", "outputs")
        )

    @property
    def raw(self) -> RawZone:
        """The raw zone."""
        return RawZone(self.spark, f"{self.root}/raw", f"{self.root}/packs")

    def compacted(self, day: date | None = None) -> DataFrame:
        """Read the documents compacted from individual files, for one search date or all dates."""
        return read_packs(
            self.spark, self.output_path("compacted"), "search_date", day and [day]
        )

    def documents(self, until: date | None = None) -> DataFrame:
        """Read the history needed to rebuild the property table: the raw zone and the compacted documents.

        If ``until`` is set, files that contain no documents with a search date up to that day are pruned.
        """
        compacted = (
            self.compacted()
            if until is None
            else self.compacted().filter(col("search_date") <= until)
        )
        return self.raw.objects(until=until, beside=compacted).select(
            "object_name", "modified_at", "body"
        )

    @property
    def staging(self) -> DocumentFileStore:
        """The staging zone."""
        return DocumentFileStore(self.spark, f"{self.root}/staging")

    @property
    def properties(self) -> VersionedTable:
        """The property table: the current state of every listing ever loaded."""
        return VersionedTable(
            self.spark, f"{self.root}/property", [KEY_COLUMN], has_path=True
        )

    def stored_properties(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest property table (empty if missing), optionally only the key ranges covering ``near``."""
        return self.properties.read(missing=MINIMAL_PROPERTY_SCHEMA, near=near)

    def snapshots(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the scraped listings for the given days, or for all days."""
        path = self.output_path("snapshots")
        schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
        if not (
            partition_paths := list_day_partitions(self.spark, path, "run_date", days)
        ):
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*partition_paths)
            .select(schema.names)
        )

    def output_path(self, name: str, run: date | str | None = None) -> str:
        """Return the path of a named output, or of its subfolder for one run."""
        return f"{self.root}/outputs/{name}" + (f"/{run}" if run else "")

    def save(
        self, rows: DataFrame, name: str, run: date | str | None = None, **metrics
    ) -> WriteResult:
        """Overwrite a named output, or its subfolder for one run."""
        return save(rows, self.output_path(name, run), **metrics)

    def read(self, name: str, run: date | str, schema: str) -> DataFrame:
        """Read a named output for one run."""
        return self.spark.read.schema(schema).parquet(self.output_path(name, run))

    def quarantine_path(self, name: str, run: date | str | None = None) -> str:
        """Return the path for one kind of rejected record, or its subfolder for one run."""
        return f"{self.root}/quarantine/{name}" + (f"/{run}" if run else "")

    def quarantine(
        self, rows: DataFrame, name: str, run: date | str, **metrics
    ) -> WriteResult:
        """Write a run's rejected records to quarantine. A rerun overwrites them."""
        return save(rows, self.quarantine_path(name, run), **metrics)
