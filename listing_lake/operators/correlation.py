"""Pearson and Spearman correlation per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from listing_lake.operators.joins import skew_join
from listing_lake.operators.ordered import compute_average_ranks


def _pearson(x: str, y: str) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance, greatest(lit(-1.0), least(correlation, lit(1.0))))


def compute_correlations(
    df: DataFrame, keys: Sequence[str], x: str, y: str, y_order: str | None = None
) -> DataFrame:
    """Compute the number of ``pairs`` and the ``pearson`` and ``spearman`` correlations per group.

    Correlations are null if either column is constant. If ``y`` is an increasing function of another
    column, pass that column as ``y_order`` so that distinct values that round to the same double
    keep distinct ranks. ``df`` is read several times.
    """
    ranked_df = df
    for value_col, rank_col in ((x, "_x_rank"), (y_order or y, "_y_rank")):
        ranked_df = skew_join(
            ranked_df,
            compute_average_ranks(df, keys, value_col, rank_col),
            [*keys, value_col],
        )
    return ranked_df.groupBy(*keys).agg(
        count("*").alias("pairs"),
        _pearson(x, y).alias("pearson"),
        _pearson("_x_rank", "_y_rank").alias("spearman"),
    )
