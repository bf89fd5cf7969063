"""Recover from a full load that should have been a merge and left only one day's listings in the table."""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listing_lake.functions.columns import quoted
from listing_lake.plans.flattening import flat_staged
from listing_lake.plans.loading import FULL_LOAD, full_load
from listing_lake.records.properties import COLUMN_PREFIX, property_col
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import materialize
from listing_lake.sources.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

_IDENTITY = ("id", "propertyid", "searchdate", "searchcity", "searchradius")


def _find_last_full_load(table: VersionedTable) -> tuple[Version, int]:
    """Return the last full load's version and the number of recovery steps already committed.

    Raises ``ValueError`` if any other change was committed after the load, since recovery would discard it.
    """
    later_labels = []
    for version in table.history():
        if version.label == FULL_LOAD and version.number > 0:
            if (
                later_labels
                != [f"restore {version.number - 1}", f"merge of {version.number}"][
                    : len(later_labels)
                ]
            ):
                raise ValueError(
                    f"the table was changed after its full load, version {version.number}: {later_labels}"
                )
            return version, len(later_labels)
        later_labels.insert(0, version.label)
    raise LookupError(f"no full load has replaced a version of {table.folder}")


def restore_before_load(lake: Lake) -> Version:
    """Restore the version preceding the last full load, unless already restored, and return the load's version."""
    load_version, completed_steps = _find_last_full_load(lake.properties)
    if not completed_steps:
        restored_version = lake.properties.restore(load_version.number - 1)
        log.info(
            "version %d has the %d rows from before the full load",
            restored_version.number,
            restored_version.rows,
        )
    return load_version


def merge_instead(lake: Lake) -> Version:
    """Roll back the last full load and upsert its rows into the restored table.

    Both inputs come from the table history, so the current staging contents do not matter. Each step commits
    a new version. Idempotent: a rerun completes an interrupted recovery and is otherwise a no-op.
    """
    table = lake.properties
    load_version = restore_before_load(lake)
    merged_version = table.upsert(
        table.read(load_version.number), f"merge of {load_version.number}"
    )
    log.info(
        "merged the %d rows of the full load into a table of now %d",
        load_version.rows,
        merged_version.rows,
    )
    return merged_version


def _snapshot_by_path(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Materialize a SQL read of ``path``: selected columns, the column count and the type of ``floor``."""
    df = spark.sql(f"SELECT * FROM parquet.{quoted(path)}")
    dtypes = dict(df.dtypes)
    energy_label = (
        property_col("energy_label")
        if f"{COLUMN_PREFIX}energy_label" in dtypes
        else lit(None)
    )
    return materialize(
        df.select(
            lit(version).alias("version"),
            *(
                property_col(name).alias(name)
                for name in (*_IDENTITY, "normalizedprice")
            ),
            property_col("surface").cast("double").alias("surface"),
            property_col("floor").cast("string").alias("floor"),
            energy_label.cast("string").alias("energy_label"),
            lit(len(dtypes)).alias("column_count"),
            lit(dtypes[f"{COLUMN_PREFIX}floor"]).alias("floor_type"),
        )
    )


def undo_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows read from a fixed path at each step of an accidental full load and its recovery.

    Version 0 is the seeded table, with a managed copy registered under the catalog name. Version 1 is the
    full load of the staged documents, version 2 restores version 0, and version 3 merges the documents into it.
    """
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    namespace = f"listing_lake_{uuid.uuid4().hex}"
    catalog_name = lake.properties.catalog_name(f"{namespace}.property")
    path = lake.properties.show_at_path()
    catalog_name.create_namespace()
    lake.properties.read().write.saveAsTable(catalog_name.sql, "parquet")
    snapshots = [_snapshot_by_path(spark, path, 0)]
    full_load(
        flat_staged(load_table(spark, data_dir, "staged_documents")),
        lake,
        namespace,
        catalog_name.table,
        "staged",
    )
    snapshots.append(_snapshot_by_path(spark, path, 1))
    restore_before_load(lake)
    snapshots.append(_snapshot_by_path(spark, path, 2))
    merge_instead(lake)
    return reduce(
        DataFrame.unionByName, [*snapshots, _snapshot_by_path(spark, path, 3)]
    )
