"""Running aggregates and ranks within groups that are too large for one task.

A plain window sorts a whole group in one task. Here the sort key is split into range buckets that
are sorted independently, and each bucket is seeded with the aggregate of the preceding buckets.
Buckets are a deterministic function of the value, so no sampling is needed and task retries are safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lit,
    log1p,
    nanvl,
    shiftright,
    signum,
)

BUCKETS_PER_LOG_UNIT = 1024


def magnitude_bucket(col: Column) -> Column:
    """Return an order-preserving log-scale bucket about 0.1% wide, for prices, areas and ratios."""
    value = nanvl(col.cast("double"), lit(float("inf")))
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def integer_buckets(col: Column) -> list[Column]:
    """Return two bucket levels for 64-bit integers, limiting each sort to 2^24 distinct values."""
    return [shiftright(col, 16), shiftright(col, 40)]


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    buckets: Sequence[Column],
    aggregate: Callable[[Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``aggregate(value)`` over the preceding rows of each group (null for the first row).

    ``aggregate`` is ``sum``, ``min`` or ``max``. ``buckets`` go from fine to coarse and must be
    non-decreasing in ``order``. ``df`` is scanned twice, so pass aggregated or materialized data.
    """
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    if not buckets:
        window = preceding_rows.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, aggregate(value).over(window))

    bucket_cols = [f"_bucket_{len(buckets)}_{level}" for level in range(len(buckets))]
    fine_bucket = bucket_cols[0]
    coarser_buckets = [F.col(col_name) for col_name in bucket_cols[1:]]
    bucketed_df = df.withColumns(
        {**dict(zip(bucket_cols, buckets, strict=True)), "_value": value}
    )
    totals_df = bucketed_df.groupBy(*keys, *bucket_cols).agg(
        aggregate(F.col("_value")).alias("_total")
    )
    offsets_df = with_preceding_aggregate(
        totals_df,
        keys,
        [fine_bucket],
        coarser_buckets,
        aggregate,
        F.col("_total"),
        "_carried",
    )
    # Prepend the aggregate of the preceding buckets to each bucket as a seed row to avoid a join.
    seed_df = offsets_df.select(*keys, fine_bucket, F.col("_carried").alias("_value"))
    combined_df = bucketed_df.withColumn("_given", lit(True)).unionByName(
        seed_df, allowMissingColumns=True
    )
    window = preceding_rows.partitionBy(*keys, fine_bucket).orderBy("_given", *order)
    running_df = combined_df.withColumn(name, aggregate(F.col("_value")).over(window))
    return running_df.filter("_given").select(*df.columns, name)


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add a zero-based row index per group, ordered by an integer column unique within the group."""
    one = lit(1).cast("bigint")
    indexed_df = with_preceding_aggregate(
        df, keys, [order_col], integer_buckets(F.col(order_col)), F.sum, one, name
    )
    return indexed_df.withColumn(name, coalesce(name, lit(0)))


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the one-based rank of each distinct value per group; ties get their average rank."""
    value_counts_df = df.groupBy(*keys, value).agg(count("*").alias("_ties"))
    buckets = [magnitude_bucket(F.col(value))]
    cumulative_df = with_preceding_aggregate(
        value_counts_df, keys, [value], buckets, F.sum, F.col("_ties"), "_below"
    )
    rank = coalesce("_below", lit(0)) + (F.col("_ties") + 1) / 2
    return cumulative_df.select(*keys, value, rank.alias(name))
