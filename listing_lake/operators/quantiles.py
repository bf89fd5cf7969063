"""Exact quantiles per group, for groups of any size."""

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from listing_lake.operators.joins import skew_join
from listing_lake.operators.ordered import magnitude_bucket


def _count_values(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    return (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).alias("_value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
        .withColumn("_bucket", magnitude_bucket(col("_value")))
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    weight: str | None = None,
    **fractions: float
) -> DataFrame:
    """Return the ``count`` and named quantiles of non-null ``value`` for each group that has any.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly.
    ``weight`` names an optional frequency column; without it, each row counts once.

    Spark's ``percentile`` holds a group's values in the memory of one task. Here duplicate values
    are pre-aggregated map-side, a fine-grained histogram locates the buckets that contain the
    target positions, and only those buckets are sorted.
    """
    value_counts_df = _count_values(rows, keys, value, weight)
    row_count = col("_rows")
    positions = {
        name: (col(count) - 1) * fraction for name, fraction in fractions.items()
    }

    def contains_position(position: Column) -> Column:
        return (col("_start") <= position) & (position < col("_start") + row_count)

    group_window = Window.partitionBy(*keys)
    histogram_df = (
        value_counts_df.groupBy(*keys, "_bucket")
        .agg(F.sum(row_count).alias("_rows"))
        .withColumns(
            {
                "_start": F.sum(row_count).over(group_window.orderBy("_bucket"))
                - row_count,
                count: F.sum(row_count).over(group_window),
            }
        )
    )
    is_target_bucket = reduce(
        or_,
        (
            contains_position(floor(p)) | contains_position(ceil(p))
            for p in positions.values()
        ),
    )
    target_buckets_df = histogram_df.filter(is_target_bucket).drop("_rows")

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    ranked_df = skew_join(
        value_counts_df, target_buckets_df, [*keys, "_bucket"]
    ).withColumn(
        "_start", col("_start") + F.sum(row_count).over(bucket_window) - row_count
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_position(index), col("_value").cast("double")))
            for index in (floor(position), ceil(position))
        )
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    return ranked_df.groupBy(*keys, count).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    count: str = "_count",
    weight: str | None = None,
) -> DataFrame:
    """Return the median of ``value`` per group, plus the number of values if ``count`` is given."""
    return exact_quantiles(rows, keys, value, count, weight, **{output_col: 0.5}).drop(
        "_count"
    )


def overall_median(rows: DataFrame, value: str) -> float | None:
    """Return a column's exact median, or None if it has no non-null values. Scans ``rows`` twice.

    Only the histogram is collected to the driver; it has about 2,400 buckets per order of magnitude.
    """
    value_counts_df = _count_values(rows, [], value)
    histogram = sorted(value_counts_df.groupBy("_bucket").sum("_rows").collect())
    if not histogram:
        return None
    cumulative_counts = list(accumulate(row_count for _, row_count in histogram))
    middle_positions = (cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2
    lower_idx, upper_idx = (
        bisect_right(cumulative_counts, position) for position in middle_positions
    )

    # The two middle values lie in one bucket, or at the end of one and the start of the next.
    offset = when(
        col("_bucket") == histogram[lower_idx][0],
        cumulative_counts[lower_idx] - histogram[lower_idx][1],
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_value")
    ranked_df = value_counts_df.filter(
        col("_bucket").isin(histogram[lower_idx][0], histogram[upper_idx][0])
    ).withColumn(
        "_end",
        offset.otherwise(cumulative_counts[lower_idx])
        + F.sum("_rows").over(bucket_window),
    )
    lower, upper = ranked_df.agg(
        *(
            F.min(when(col("_end") > position, col("_value").cast("double")))
            for position in middle_positions
        )
    ).first()
    return lower if lower == upper else lower + (upper - lower) / 2
