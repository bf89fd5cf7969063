"""Change data feed for the property table, derived from the ranges that each commit rewrote."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from listing_lake.functions.columns import quoted
from listing_lake.operators.schemas import align
from listing_lake.plans.flattening import flat_staged
from listing_lake.plans.loading import deduplicate_listings
from listing_lake.plans.maintenance import FRANCS_PER_EURO, delete, convert_prices
from listing_lake.records.properties import property_col
from listing_lake.sources.dataset import load_table, create_scratch_lake
from listing_lake.sources.objects import PACK_OPTIONS
from listing_lake.sources.versioned import VersionedTable


def diff_versions(
    table: VersionedTable, from_version: int, to_version: int
) -> DataFrame:
    """Return the listings that were ``inserted``, ``deleted`` or ``updated`` between two versions.

    Each result has the listing's row count and maximum price before and after. Rows are compared on
    all columns of the merged schema, so adding or widening a column does not by itself count as a change.
    Rows with a null id are treated as one listing. Ranges shared by both versions are not read.
    """
    before_df, after_df = align(*table.read_differing(from_version, to_version))
    row_hash = md5(to_json(struct(*map(quoted, before_df.columns)), PACK_OPTIONS))
    hashed_dfs = (
        df.select(
            property_col("id").alias("id"),
            property_col("price").alias("price"),
            row_hash.alias("digest"),
            is_new,
        )
        for df, is_new in (
            (before_df, lit(False).alias("is_new")),
            (after_df, lit(True).alias("is_new")),
        )
    )
    grouped_by_hash = DataFrame.unionByName(*hashed_dfs).groupBy(
        "id", "digest", "price"
    )
    counts_df = grouped_by_hash.agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    listings_df = counts_df.groupBy("id").agg(
        bool_or(col("old") != col("new")).alias("differs"),
        *(F.sum(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(
            F.max(when(col(side) > 0, col("price"))).alias(f"{side}_price")
            for side in ("old", "new")
        ),
    )
    change_type = (
        when(col("old_rows") == 0, "inserted")
        .when(col("new_rows") == 0, "deleted")
        .otherwise("updated")
    )
    return listings_df.filter("differs").select(
        "id", change_type.alias("change"), *listings_df.columns[2:]
    )


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three commits and return the listings each one changed, based on the version history.

    Version 1 upserts the staged documents, 2 converts euro prices to francs, and 3 deletes rows with a null price.
    """
    lake = create_scratch_lake(spark, seeded_from=data_dir)
    lake.properties.upsert(
        deduplicate_listings(
            flat_staged(load_table(spark, data_dir, "staged_documents"))
        ),
        "merge",
    )
    convert_prices(lake, "EUR", "CHF", FRANCS_PER_EURO)
    delete(lake, property_col("price").isNull())
    change_dfs = (
        diff_versions(lake.properties, version - 1, version).select(
            lit(version).alias("version"), "*"
        )
        for version in range(1, lake.properties.latest().number + 1)
    )
    return reduce(DataFrame.unionByName, change_dfs)
