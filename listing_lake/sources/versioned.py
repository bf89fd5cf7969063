"""Versioned, copy-on-write Parquet tables that are range-partitioned by key."""

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from pathlib import PurePosixPath
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from listing_lake.functions.columns import column
from listing_lake.operators.joins import skew_join
from listing_lake.operators.mutations import upsert
from listing_lake.operators.schemas import merge_schemas, is_same_type
from listing_lake.sources import storage
from listing_lake.sources.literals import create_local_df
from listing_lake.sources.publishing import CatalogPublisher, PathPublisher

# About 1 GB of property rows. A range approaching this size is split into half-full ranges.
ROWS_PER_RANGE = 2_000_000
# Number of keys sampled by hash from each full range to choose split points.
DRAWN_KEYS_PER_RANGE = 128
_LEAST_KEY = -(2**63)
_RANGE = "key_range"

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyRange:
    """A partition of keys from ``start`` up to the next range's start, stored in one Parquet folder unless empty."""

    start: int
    path: str | None = None
    rows: int = 0


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its data folders and the catalog ``name`` it is published under."""

    number: int
    label: str | None
    schema: dict
    ranges: tuple[KeyRange, ...]
    name: str | None = None

    @property
    def columns(self) -> StructType:
        """The version's schema as a ``StructType``."""
        return StructType.fromJson(self.schema)

    @property
    def rows(self) -> int:
        """The version's total row count."""
        return sum(key_range.rows for key_range in self.ranges)

    @property
    def paths(self) -> list[str]:
        """The version's data folders."""
        return [key_range.path for key_range in self.ranges if key_range.path]

    @property
    def location(self) -> str:
        """A glob matching all data folders. Any Parquet reader can load the table from it with ``mergeSchema``."""
        if len(self.paths) == 1:
            return storage.escape_glob(self.paths[0])
        root = os.path.commonprefix(self.paths).rpartition("/")[0]
        relative_paths = ",".join(
            storage.escape_glob(path[len(root) + 1 :]) for path in self.paths
        )
        return f"{storage.escape_glob(root)}/{{{relative_paths}}}"


def _range_starts(ranges: Sequence[KeyRange]) -> list[int]:
    return sorted({key_range.start for key_range in ranges})


class VersionedTable:
    """A table with upserts by ``keys``, schema evolution and time travel.

    Rows are range-partitioned by the first key, an integer or timestamp, and each file is sorted by it.
    A write plans its ranges from the keys alone, writes each affected range once, and then commits a
    small manifest listing the version's folders. Uncommitted writes are invisible, and older versions
    stay readable. Only one writer is supported at a time; a concurrent writer fails with a version
    number conflict. With ``has_path``, commits also keep :attr:`path` up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        has_path: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._has_path = has_path
        self._fixed_path = PathPublisher(spark, folder)
        self._version_count = 0

    @property
    def path(self) -> str:
        """The stable path that exposes the latest version to any Parquet reader; see :class:`PathPublisher`."""
        return self._fixed_path.path

    def catalog_name(self, name: str) -> CatalogPublisher:
        """Return a publisher for this table under the catalog name ``namespace.table``."""
        return CatalogPublisher(
            self.spark,
            *name.split(".", 1),
            storage.qualify_path(self.spark, self.folder),
        )

    def version(self, version_number: int) -> Version:
        """Load the manifest of a committed version."""
        state = storage.read_state(self.spark, self._version_path(version_number))
        if state is None:
            raise LookupError(f"{self.folder} has no version {version_number}")
        return Version(
            **state
            | {"ranges": tuple(KeyRange(**fields) for fields in state["ranges"])}
        )

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table does not exist yet."""
        stride = 1
        while stride:
            if storage.exists(
                self.spark, self._version_path(self._version_count + stride - 1)
            ):
                self._version_count += stride
                stride *= 2
            else:
                stride //= 2
        return self.version(self._version_count - 1) if self._version_count else None

    def history(self) -> Iterator[Version]:
        """Yield all versions, newest first."""
        if latest := self.latest():
            yield from map(self.version, range(latest.number, -1, -1))

    def read(
        self,
        version_number: int | None = None,
        missing: StructType | str | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a version of the table, defaulting to the latest.

        If the table does not exist, return an empty DataFrame with the schema ``missing``. Pass a
        DataFrame with the first key column as ``near`` to prune the scan to the ranges containing those keys.
        """
        version = (
            self.latest() if version_number is None else self.version(version_number)
        )
        if version is not None:
            should_prune = near is not None and len(version.paths) > 1
            return self._scan(
                (
                    [*self._tally(version.ranges, near)]
                    if should_prune
                    else version.ranges
                ),
                version.columns,
            )
        if missing is None:
            raise LookupError(f"{self.folder} holds no table")
        return create_local_df(self.spark, [], missing)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Semi-join the latest version with ``keys`` on all its columns, which must include the first key."""
        return skew_join(self.read(near=keys), keys, keys.columns, "left_semi")

    def read_differing(self, from_version: int, to_version: int) -> list[DataFrame]:
        """Read two versions, skipping the folders they share. A key's rows are either all included or all skipped."""
        versions = self.version(from_version), self.version(to_version)
        shared_paths = set(versions[0].paths) & set(versions[1].paths)
        return [
            self._scan(
                [
                    key_range
                    for key_range in version.ranges
                    if key_range.path not in shared_paths
                ],
                version.columns,
            )
            for version in versions
        ]

    def adopt(self, path: str) -> Version:
        """Register existing Parquet data as the next version, without moving or modifying it."""
        df = self.spark.read.parquet(path)
        full_range = KeyRange(
            _LEAST_KEY, storage.qualify_path(self.spark, path), df.count()
        )
        return self._commit(self.latest(), "adopt", df.schema, [full_range])

    def start_from(self, version: Version) -> Version:
        """Shallow-clone a version of another table as the next version of this one, sharing its data files."""
        return self._commit(self.latest(), "copy", version.columns, version.ranges)

    def restore(self, version_number: int) -> Version:
        """Restore an earlier version's data and schema as a new commit, without writing any rows."""
        target = self.version(version_number)
        if not all(storage.exists(self.spark, path) for path in target.paths):
            raise LookupError(
                f"the data of version {version_number} of {self.folder} is gone"
            )
        return self._commit(
            self.latest(), f"restore {version_number}", target.columns, target.ranges
        )

    def overwrite(
        self, rows: DataFrame, label: str | None = None, name: str | None = None
    ) -> Version:
        """Replace the table's contents with ``rows``, which may be derived from this table.

        If a catalog ``name`` is given as ``namespace.table``, this and all later versions are published
        under it, replacing any existing table or view with that name.
        """
        previous = self.latest()
        if name:
            self.catalog_name(name).check_replaceable(self._needed_paths())
        written_ranges = self._write(rows, self._cut([_LEAST_KEY], rows))
        return self._commit(previous, label, rows.schema, written_ranges, name)

    def upsert(
        self, rows: DataFrame, label: str | None = None, deletes: str | None = None
    ) -> Version:
        """Upsert ``rows``, replacing all stored rows with matching keys and widening the schema as needed.

        Only ranges containing those keys are rewritten, unless a column changes type. Keys must not
        be null. Rows where the ``deletes`` column is true are tombstones that only delete their keys.
        If the latest version has the same ``label``, the call is treated as a replay and commits nothing.
        """
        previous = self.latest()
        if previous and label is not None and previous.label == label:
            return self._show(previous)
        source_schema = (rows.drop(deletes) if deletes else rows).schema
        target_schema, ranges = (
            (previous.columns, previous.ranges)
            if previous
            else (source_schema, (KeyRange(_LEAST_KEY),))
        )
        schema = merge_schemas(target_schema, source_schema)
        has_type_change = not all(
            is_same_type(old.dataType, new.dataType)
            for old, new in zip(target_schema, schema, strict=False)
        )
        with storage.cached(rows):
            source_counts = dict.fromkeys(
                ranges if has_type_change else (), 0
            ) | self._tally(ranges, rows)
            if not source_counts and (
                previous is None or len(schema) > len(target_schema)
            ):
                source_counts = {min(ranges, key=lambda key_range: key_range.rows): 0}
            merged_df, starts = upsert(
                self._scan([*source_counts], target_schema), rows, self.keys, deletes
            ), _range_starts([*source_counts])
            if any(
                key_range.rows + count > ROWS_PER_RANGE
                for key_range, count in source_counts.items()
            ):
                starts = self._cut(starts, merged_df)
            written_ranges = self._write(merged_df, starts)
        return self._commit(previous, label, schema, [*ranges, *written_ranges])

    def ranges_with(self, wanted: Transformation) -> list[KeyRange]:
        """Return the ranges containing at least one row that passes the filter ``wanted``.

        The scan reads only the filter's columns, and simple predicates are pushed down.
        """
        version = self.latest()
        file_column = f"file_{uuid.uuid4().hex}"
        df = self.read(version and version.number).withColumn(
            file_column, col("_metadata.file_path")
        )
        ranges_by_path = {
            PurePosixPath(key_range.path): key_range
            for key_range in version.ranges
            if key_range.path
        }
        matched_ranges = set()
        for (uri,) in wanted(df).select(file_column).distinct().collect():
            path = PurePosixPath(unquote(uri))
            if not (range_paths := ranges_by_path.keys() & {path, *path.parents}):
                raise LookupError(f"{uri} lies in no folder of {self.folder}")
            matched_ranges.update(map(ranges_by_path.get, range_paths))
        return [
            key_range for key_range in version.ranges if key_range in matched_ranges
        ]

    def read_ranges(self, ranges: Sequence[KeyRange]) -> DataFrame:
        """Read the given ranges of the latest version."""
        return self._scan(ranges, self.latest().columns)

    def rewrite(
        self,
        ranges: Sequence[KeyRange],
        change: Transformation,
        label: str,
        rekeys: bool = False,
    ) -> Version:
        """Apply ``change`` to the given ranges and commit the result. It must be a no-op on all other ranges.

        If ``ranges`` is empty, no data is written. Set ``rekeys`` if the change updates keys, so that the
        destination ranges are rewritten too. A schema change rewrites every range.
        """
        previous = self.latest()
        if not set(ranges) <= set(previous.ranges):
            raise FileExistsError(f"{self.folder} was changed by another job")
        current_schema = previous.columns
        df = change(self._scan(ranges, current_schema))
        if not is_same_type(df.schema, current_schema):
            ranges, df = previous.ranges, change(
                self._scan(previous.ranges, current_schema)
            )
        starts = _range_starts(ranges)
        if rekeys:
            target_ranges = [*self._tally(previous.ranges, df).keys() - set(ranges)]
            df = df.unionByName(self._scan(target_ranges, df.schema))
            starts = _range_starts([*ranges, *target_ranges])
        if rekeys or any(key_range.rows > ROWS_PER_RANGE for key_range in ranges):
            starts = self._cut(starts, df)
        return self._commit(
            previous, label, df.schema, [*previous.ranges, *self._write(df, starts)]
        )

    def show_at_path(self) -> str:
        """Publish the latest version at :attr:`path`. Without symlink support, every later commit then copies the table."""
        version = self.latest()
        df = self.read(version and version.number)
        self._fixed_path.point_at(version.number, version.paths, df)
        return self.path

    def expired_paths(self, keep_versions: int) -> list[str]:
        """List the folders owned by this table that only versions older than the last ``keep_versions`` reference.

        Nothing is deleted here. The folders can be removed once time travel to those versions is no longer needed.
        """
        table_root = storage.qualify_path(self.spark, self.folder)
        versions = [*self.history()]
        retained = versions[: max(keep_versions, 1)]
        expired = versions[max(keep_versions, 1) :]
        retained_paths = {path for version in retained for path in version.paths}
        data_paths = {
            path
            for version in expired
            for path in version.paths
            if path.startswith(f"{table_root}/data/")
        }
        staging_dirs = (f"{table_root}/shown/{version.number}" for version in expired)
        return sorted(
            [
                *data_paths - retained_paths,
                *(path for path in staging_dirs if storage.exists(self.spark, path)),
            ]
        )

    def _needed_paths(self) -> Iterator[str]:
        yield storage.qualify_path(self.spark, self.folder)
        for version in self.history():
            yield from version.paths

    def _key(self) -> Column:
        return coalesce(column(self.keys[0]).try_cast("bigint"), lit(_LEAST_KEY))

    def _range_start(self, starts: Sequence[int]) -> Column:
        """Find the greatest range start less than or equal to the key, using binary search."""
        if len(starts) == 1:
            return lit(starts[0]).cast("bigint")
        starts_array = from_json(lit(json.dumps(starts)), "array<bigint>")
        steps = lit([1 << power for power in reversed(range(len(starts).bit_length()))])

        def advance(low: Column, step: Column) -> Column:
            return when(
                get(starts_array, low + step) <= self._key(), low + step
            ).otherwise(low)

        return get(starts_array, aggregate(steps, lit(0), advance))

    def _tally(
        self, ranges: Sequence[KeyRange], keys: DataFrame
    ) -> dict[KeyRange, int]:
        """Count the rows of ``keys`` per range, omitting ranges with no matches."""
        ranges_by_start = {key_range.start: key_range for key_range in ranges}
        counts_df = (
            keys.select(self._range_start(_range_starts(ranges)).alias(_RANGE))
            .groupBy(_RANGE)
            .count()
        )
        return {
            ranges_by_start.get(start, KeyRange(start)): count
            for start, count in sorted(counts_df.collect())
        }

    def _cut(self, starts: Sequence[int], rows: DataFrame) -> list[int]:
        """Return ``starts`` plus split points for any range that ``rows`` would fill beyond 75% of capacity.

        Only the key column is read. Rows with the same key stay in one range, which several tasks may write.
        """
        sample_interval = max(ROWS_PER_RANGE // DRAWN_KEYS_PER_RANGE, 1)
        sampled_df = rows.select(self._key().alias("key")).filter(
            xxhash64("key") % sample_interval == 0
        )
        key_counts = sampled_df.groupBy("key").count().toArrow().sort_by("key")
        keys = key_counts["key"].to_numpy()
        fill_ratios = np.minimum(
            key_counts["count"].to_numpy() * sample_interval / ROWS_PER_RANGE, 1
        )
        split_points = set(starts)
        bounds = np.searchsorted(keys, np.array(starts[1:], np.int64))
        for range_keys, range_ratios in zip(
            np.split(keys, bounds), np.split(fill_ratios, bounds), strict=True
        ):
            if range_ratios.sum() > 3 / 4:
                bucket_ids = (2 * (np.cumsum(range_ratios) - range_ratios)).astype(
                    np.int64
                )
                split_points.update(range_keys[1:][np.diff(bucket_ids) > 0].tolist())
        return sorted(split_points)

    def _scan(self, ranges: Sequence[KeyRange], schema: StructType) -> DataFrame:
        paths = [
            storage.escape_glob(key_range.path)
            for key_range in ranges
            if key_range.path
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _write(self, rows: DataFrame, starts: Sequence[int]) -> list[KeyRange]:
        """Write the ranges that begin at ``starts``. If all are empty, an empty file is written for the first."""
        if not starts:
            return []
        folder = storage.qualify_path(
            self.spark, f"{self.folder}/data/{uuid.uuid4().hex}"
        )
        key = column(self.keys[0])
        if len(starts) == 1:
            return [
                KeyRange(
                    starts[0],
                    folder,
                    storage.save(rows.sortWithinPartitions(key), folder).count,
                )
            ]
        partitioned_df = rows.withColumn(_RANGE, self._range_start(starts)).hint(
            "rebalance", _RANGE
        )
        partitioned_df.sortWithinPartitions(_RANGE, key).write.partitionBy(
            _RANGE
        ).parquet(folder)
        written_df = self.spark.read.schema(partitioned_df.schema).parquet(
            storage.escape_glob(folder)
        )
        if not (counts := dict(written_df.groupBy(_RANGE).count().collect())):
            return [*self._write(rows.limit(0), starts[:1]), *map(KeyRange, starts[1:])]
        return [
            (
                KeyRange(start, f"{folder}/{_RANGE}={start}", counts[start])
                if start in counts
                else KeyRange(start)
            )
            for start in starts
        ]

    def _commit(
        self,
        previous: Version | None,
        label: str | None,
        schema: StructType,
        ranges: Sequence[KeyRange],
        new_name: str | None = None,
    ) -> Version:
        """Commit and publish the next version. If several ranges share a start, the last one is used."""
        ranges_by_start = {key_range.start: key_range for key_range in ranges}
        version_number, name = (
            (previous.number + 1, new_name or previous.name)
            if previous
            else (0, new_name)
        )
        sorted_ranges = tuple(
            ranges_by_start[start] for start in sorted(ranges_by_start)
        )
        version = Version(
            version_number, label, schema.toNullable().jsonValue(), sorted_ranges, name
        )
        storage.create_state(
            self.spark, self._version_path(version_number), asdict(version)
        )
        return self._show(version, takes_name=new_name is not None)

    def _show(self, version: Version, takes_name: bool = False) -> Version:
        if self._has_path and self._fixed_path.is_kept():
            self._fixed_path.point_at(
                version.number,
                version.paths,
                self._scan(version.ranges, version.columns),
            )
        if version.name:
            self.catalog_name(version.name).point_at(
                version.location, version.columns, takes_name
            )
        return version

    def _version_path(self, version_number: int) -> str:
        return f"{self.folder}/versions/{version_number:010d}.json"


class DailyTable(VersionedTable):
    """A versioned table whose first key is a date. Each day is a range, so a write only rewrites the affected days."""

    def read_since(
        self, day: date, missing: StructType | str, before: str | None = None
    ) -> DataFrame:
        """Read the latest version from ``day`` onward, without listing earlier partitions.

        If that version has the label ``before``, as in a replay, the preceding version is read instead.
        """
        version = next(
            (
                version
                for version in self.history()
                if not before or version.label != before
            ),
            None,
        )
        if version is None:
            return create_local_df(self.spark, [], missing)
        epoch_day = (day - date(1970, 1, 1)).days
        return self._scan(
            [key_range for key_range in version.ranges if key_range.start >= epoch_day],
            version.columns,
        )

    def _key(self) -> Column:
        return coalesce(unix_date(column(self.keys[0])).cast("bigint"), lit(_LEAST_KEY))

    def _range_start(self, starts: Sequence[int]) -> Column:
        return self._key()

    def _cut(self, starts: Sequence[int], rows: DataFrame) -> list[int]:
        return sorted({*starts, *_range_starts([*self._tally([], rows)])})
