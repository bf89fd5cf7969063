"""Maintenance operations on the property table: updates, deletes and deduplication.

Each operation finds the affected files with a column-pruned scan, rewrites only their key ranges, and
commits a new version. The previous version remains readable.
"""

import logging
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, struct

from listing_lake.functions.columns import quoted
from listing_lake.operators.joins import broadcast_or_salted_join, skew_join
from listing_lake.operators.latest import get_max_value, get_latest_records
from listing_lake.operators.mutations import delete_where, update_where
from listing_lake.records.properties import (
    KEY_COLUMN,
    COLUMN_PREFIX,
    ROW_ORDER,
    select_short_names,
    property_col,
)
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.lake import Lake
from listing_lake.sources.storage import materialize
from listing_lake.sources.versioned import Transformation

log = logging.getLogger(__name__)

FRANCS_PER_EURO = Decimal("0.95")
DELISTED_AFTER_DAYS = 14

_IDENTITY = ("id", "propertyid", "searchdate", "searchcity")


def update(lake: Lake, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Update rows matching ``condition``. The updated rows are also saved separately and returned."""
    table = lake.properties
    ranges = table.ranges_with(lambda df: df.filter(condition))
    updated_df = update_where(
        table.read_ranges(ranges).filter(condition), condition, assignments
    )
    saved_updates = lake.save(
        updated_df, "updated_rows", f"version-{table.latest().number + 1}"
    )
    updates_key = KEY_COLUMN in map(str.lower, assignments)
    version = table.rewrite(
        ranges,
        lambda df: update_where(df, condition, assignments),
        "update",
        updates_key,
    )
    log.info(
        "updated %d of %d rows, in %d key ranges",
        saved_updates.count,
        version.rows,
        len(ranges),
    )
    return saved_updates.rows


def _delete_and_count(
    lake: Lake, to_delete: Transformation, staying: Transformation
) -> int:
    """Delete the rows selected by ``to_delete`` and return their count. ``staying`` must select the rest."""
    table = lake.properties
    ranges = table.ranges_with(to_delete)
    count_before = table.latest().rows
    deleted_count = count_before - table.rewrite(ranges, staying, "delete").rows
    log.info(
        "deleted %d of %d rows, in %d key ranges",
        deleted_count,
        count_before,
        len(ranges),
    )
    return deleted_count


def delete(lake: Lake, condition: Column) -> int:
    """Delete rows matching ``condition`` and return their count."""
    return _delete_and_count(
        lake, lambda df: df.filter(condition), lambda df: delete_where(df, condition)
    )


def convert_prices(lake: Lake, old: str, new: str, rate: Decimal) -> DataFrame:
    """Convert positive prices from currency ``old`` to ``new`` with decimal arithmetic, flooring to whole units."""
    converted_price = floor(
        property_col("price").cast("decimal(19,0)") * lit(rate)
    ).cast("bigint")
    return update(
        lake,
        (property_col("currency") == old) & (property_col("price") > 0),
        {
            f"{COLUMN_PREFIX}normalizedprice": converted_price,
            f"{COLUMN_PREFIX}currency": lit(new),
        },
    )


def remove_delisted(
    lake: Lake, scraped_df: DataFrame, days: int = DELISTED_AFTER_DAYS
) -> int:
    """Delete listings that have not appeared in any search in the last ``days`` days of scraping.

    A row is retained if its own search did not run in that window, since it may still be listed. Delisted
    keys are computed from three columns, so the wide rows are only joined against the keys to delete.
    """
    last_day = get_max_value(scraped_df, "search_date")
    first_day = last_day and last_day - timedelta(days=days - 1)
    search_columns = [f"{COLUMN_PREFIX}searchcity", f"{COLUMN_PREFIX}searchradius"]
    recent_df = scraped_df.filter(col("search_date") >= lit(first_day)).select(
        "id", "city", "radius"
    )
    recent_df = materialize(recent_df.toDF(KEY_COLUMN, *search_columns).distinct())

    table_df = lake.properties.read()
    stored_keys = (
        table_df.filter(col(KEY_COLUMN).isNotNull())
        .select(KEY_COLUMN, *search_columns)
        .distinct()
    )
    unmatched_keys = skew_join(
        stored_keys, recent_df.select(KEY_COLUMN), [KEY_COLUMN], "left_anti"
    )
    recent_searches = materialize(recent_df.select(search_columns).distinct())
    delisted_keys = materialize(
        broadcast_or_salted_join(
            unmatched_keys,
            recent_searches,
            search_columns,
            spread_by=KEY_COLUMN,
            how="left_semi",
        )
    )
    return _delete_and_count(
        lake,
        lambda df: skew_join(
            df, delisted_keys, [KEY_COLUMN, *search_columns], "left_semi"
        ),
        lambda df: skew_join(
            df, delisted_keys, [KEY_COLUMN, *search_columns], "left_anti"
        ),
    )


def repair_duplicates(lake: Lake) -> DataFrame:
    """Deduplicate the property table, keeping each listing's current row and quarantining the rest.

    Identical rows are quarantined as a single row with their count in ``copies``. Returns the repaired
    table with each id's original row count (``copies``) and whether those rows differed in price
    (``price_conflict``). Only rows with duplicate ids are shuffled.
    """
    table_df = lake.properties.read()
    run_id = f"version-{lake.properties.latest().number}"
    columns = [quoted(name) for name in table_df.columns]
    invalid_keys = (
        table_df.groupBy(KEY_COLUMN)
        .count()
        .filter((col("count") > 1) | col(KEY_COLUMN).isNull())
    )
    invalid_keys = materialize(invalid_keys.select(KEY_COLUMN))
    ranges = lake.properties.ranges_with(
        lambda df: skew_join(df, invalid_keys, [KEY_COLUMN], "left_semi")
    )
    duplicates_df = skew_join(
        lake.properties.read_ranges(ranges), invalid_keys, [KEY_COLUMN], "left_semi"
    )
    distinct_df = materialize(
        duplicates_df.groupBy(columns).agg(count("*").alias("copies"))
    )
    price = struct(property_col("price"))
    latest_df = get_latest_records(
        distinct_df.filter(col(KEY_COLUMN).isNotNull()),
        [KEY_COLUMN],
        ROW_ORDER,
        keep=table_df.columns,
        copies=F.sum("copies"),
        price_conflict=F.min(price) != F.max(price),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return skew_join(df, invalid_keys, [KEY_COLUMN], "left_anti").unionByName(
            latest_df.select(columns)
        )

    join_keys = [KEY_COLUMN, *ROW_ORDER]
    flagged_df = skew_join(
        distinct_df,
        latest_df.select(*join_keys, lit(1).alias("_kept")),
        join_keys,
        "left",
    )
    removed_df = flagged_df.withColumn(
        "copies", col("copies") - coalesce("_kept", lit(0))
    ).drop("_kept")
    quarantined = lake.quarantine(
        removed_df.filter("copies > 0"), "duplicates", run_id, removed=F.sum("copies")
    )
    lake.properties.rewrite(ranges, deduplicate, "repair")
    log.info(
        "removed %d repeated rows and rows without an id",
        quarantined.metrics["removed"] or 0,
    )
    repaired_df = skew_join(
        lake.properties.read(),
        latest_df.select(KEY_COLUMN, "copies", "price_conflict"),
        [KEY_COLUMN],
        "left",
    )
    return repaired_df.fillna({"copies": 1, "price_conflict": False})


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert EUR prices to CHF and return all stored rows with an ``updated`` flag."""
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    updated_df = convert_prices(lake, "EUR", "CHF", FRANCS_PER_EURO)
    updated_df, table_df = (
        select_short_names(df, *_IDENTITY, "normalizedprice", "currency")
        for df in (updated_df, lake.properties.read())
    )
    unchanged_df = table_df.exceptAll(updated_df).withColumn("updated", lit(False))
    return unchanged_df.unionByName(updated_df.withColumn("updated", lit(True)))


def delete_delisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete delisted listings and return the remaining rows."""
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    remove_delisted(lake, load_table(spark, data_dir, "scraped_listings"))
    return select_short_names(
        lake.properties.read(), *_IDENTITY, "searchradius", "normalizedprice"
    )


def repair_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row retained for each id after deduplication, with ``copies`` and ``price_conflict``."""
    repaired_df = repair_duplicates(create_scratch_lake(spark, seeded_from=data_dir))
    return select_short_names(
        repaired_df,
        *_IDENTITY,
        "searchradius",
        "normalizedprice",
        also=["copies", "price_conflict"],
    )
