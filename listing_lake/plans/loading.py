"""Load flattened documents into the property table by upsert, full load, or rebuild from the raw zone."""

import logging
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from listing_lake.functions.columns import quoted
from listing_lake.operators.joins import skew_join
from listing_lake.operators.schemas import align
from listing_lake.plans.flattening import flat_staged, loadable_rows
from listing_lake.plans.maintenance import delete
from listing_lake.records.properties import (
    KEY_COLUMN,
    COLUMN_PREFIX,
    STAGED_ORDER,
    get_current_rows,
    property_col,
)
from listing_lake.records.scrapes import PRICE, get_latest_snapshot
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.objects import read_objects
from listing_lake.sources.storage import WriteResult, materialize, run_concurrently
from listing_lake.sources.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

FULL_LOAD = "full load"
ACTION_SCHEMA = f"{KEY_COLUMN} bigint, action string"


def deduplicate_listings(flat_df: DataFrame) -> DataFrame:
    """Deduplicate flattened documents by id, since two searches can stage the same listing."""
    return get_current_rows(flat_df, STAGED_ORDER).drop("object_name")


def quarantine_null_keys(flat_df: DataFrame, lake: Lake, run_id: date | str) -> int:
    """Quarantine rows with a null merge key and return their count."""
    quarantined = lake.quarantine(
        flat_df.filter(col(KEY_COLUMN).isNull()), "rows_without_id", run_id
    )
    log.info("quarantined %d rows without an id", quarantined.count)
    return quarantined.count


def plan_merge(
    source: DataFrame, lake: Lake, run_id: date | str
) -> tuple[WriteResult, dict[str, int]]:
    """Save the source rows and the merge action for each one (``inserted`` or ``replaced``)."""
    saved_source = lake.save(source, "merge_rows", run_id)
    ids = saved_source.rows.select(KEY_COLUMN)
    existing_ids = skew_join(
        lake.stored_properties(near=ids).select(KEY_COLUMN),
        ids,
        [KEY_COLUMN],
        "left_semi",
    ).distinct()
    actions = ids.join(
        existing_ids.withColumn("action", lit("replaced")), KEY_COLUMN, "left"
    )
    actions = lake.save(
        actions.fillna({"action": "inserted"}),
        "merge_actions",
        run_id,
        **{
            action: count_if(col("action") == action)
            for action in ("inserted", "replaced")
        },
    )
    counts = {"merge_rows": saved_source.count, **actions.metrics}
    log.info(
        "merging %(merge_rows)d rows: %(inserted)d inserted, %(replaced)d replaced",
        counts,
    )
    return saved_source, counts


def merge(flat_df: DataFrame, lake: Lake, run_id: date | str) -> dict[str, int]:
    """Upsert flattened documents into the property table and count inserted and replaced listings."""
    (source, counts), null_key_count = run_concurrently(
        lake.spark,
        lambda: plan_merge(deduplicate_listings(flat_df), lake, run_id),
        lambda: quarantine_null_keys(flat_df, lake, run_id),
    )
    lake.properties.upsert(source.rows)
    return {**counts, "rows_without_id": null_key_count}


def full_load(
    flat_df: DataFrame, lake: Lake, namespace: str, name: str, run_id: date | str
) -> DataFrame:
    """Overwrite the property table, preserving its existing columns, and register it in the catalog.

    The catalog table reflects this load and all later merges. Any existing table with the same name is
    dropped, regardless of its type. Other tables are unaffected.
    """
    _, source = align(lake.stored_properties(), deduplicate_listings(flat_df))
    quarantine_null_keys(flat_df, lake, run_id)
    version = lake.properties.overwrite(source, FULL_LOAD, f"{namespace}.{name}")
    log.info("%s.%s holds %d rows", namespace, name, version.rows)
    return lake.spark.table(f"{quoted(namespace)}.{quoted(name)}")


def rebuild(lake: Lake, raw_folder: str | None = None) -> Version:
    """Rebuild the property table from the latest document for each listing.

    Reads the lake's raw zone, including compacted documents, or all prefixes under ``raw_folder``
    if it is given.
    """
    objects = (
        lake.documents() if raw_folder is None else read_objects(lake.spark, raw_folder)
    )
    with loadable_rows(objects, lake, "rebuild") as flat_df:
        version = lake.properties.overwrite(deduplicate_listings(flat_df), "rebuild")
    log.info("rebuilt the property table with %d listings", version.rows)
    return version


def summarize_versions(table: VersionedTable) -> DataFrame:
    """Compute control totals for every version of a property table, reading each by version number."""

    def summarize_version(version_number: int) -> DataFrame:
        df = table.read(version_number)
        return df.agg(
            lit(version_number).alias("version"),
            count("*").alias("table_rows"),
            count_distinct(KEY_COLUMN).alias("distinct_ids"),
            coalesce(F.sum(property_col("price").cast("decimal(38,0)")), lit(0)).alias(
                "price_sum"
            ),
            lit(len(df.columns)).alias("column_count"),
        )

    return reduce(
        DataFrame.unionByName, map(summarize_version, range(table.latest().number + 1))
    )


def _load_flat_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_staged(load_table(spark, data_dir, "staged_documents"))


def merge_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged documents and return the resulting property table."""
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    merge(_load_flat_batch(spark, data_dir), lake, "staged")
    return lake.properties.read()


def full_load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the property table with the staged documents and return it."""
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    return full_load(
        _load_flat_batch(spark, data_dir),
        lake,
        "listing_lake_scratch",
        "property",
        "staged",
    )


def query_city_totals(
    spark: SparkSession, source: str, snapshot: DataFrame
) -> DataFrame:
    """Query per-city totals from the property table at ``source``, a SQL table name or path."""
    label_column = f"{COLUMN_PREFIX}energy_label"
    columns = spark.sql(f"SELECT * FROM {source}").columns
    return spark.sql(
        f"""
        WITH listings AS (
            SELECT {COLUMN_PREFIX}searchcity AS city, {KEY_COLUMN} AS id, {COLUMN_PREFIX}normalizedprice AS price,
                count(*) AS copies, count({label_column if label_column in columns else "NULL"}) AS labelled
            FROM {source} GROUP BY ALL)
        SELECT l.city, sum(copies) AS table_rows, count(DISTINCT l.id) AS listings,
            CAST(coalesce(sum(CAST(price AS DECIMAL(19, 0)) * CAST(copies AS DECIMAL(18, 0))), 0) AS DECIMAL(38, 0))
                AS price_sum,
            sum(labelled) AS labelled, count(DISTINCT s.id) AS scraped, count_if(price = {PRICE}) AS price_matches
        FROM listings l LEFT JOIN {{snapshot}} s ON l.id = s.id GROUP BY l.city
        """,
        snapshot=snapshot,
    )


def query_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-city totals before and after a merge, queried both by catalog name and by path."""
    lake = create_scratch_lake(spark)
    snapshot = materialize(
        get_latest_snapshot(load_table(spark, data_dir, "scraped_listings")).select(
            "id", PRICE
        )
    )
    table_name = f"listing_lake_scratch.property_{uuid.uuid4().hex}"

    def snapshot_totals(stage: str) -> DataFrame:
        by_name, by_path = (
            query_city_totals(spark, source, snapshot).select(
                lit(stage).alias("stage"), lit(read_by).alias("read_by"), "*"
            )
            for read_by, source in (
                ("name", table_name),
                ("path", f"parquet.{quoted(lake.properties.path)}"),
            )
        )
        return materialize(by_name.unionByName(by_path))

    lake.properties.overwrite(
        load_table(spark, data_dir, "property_table"), FULL_LOAD, table_name
    )
    totals_before = snapshot_totals("before")
    merge(_load_flat_batch(spark, data_dir), lake, "staged")
    return totals_before.unionByName(snapshot_totals("after"))


def table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return property table totals as seeded, after a merge, and after deleting rows with a null price."""
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    lake.properties.upsert(
        deduplicate_listings(_load_flat_batch(spark, data_dir)), "merge"
    )
    delete(lake, property_col("price").isNull())
    return summarize_versions(lake.properties)
