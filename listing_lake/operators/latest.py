"""Latest-record and top-N selection that avoids shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from listing_lake.functions.columns import quoted


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    /,
    keep: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's row with the greatest ``order`` (nulls lowest), plus any extra aggregates.

    Partial aggregation means each task shuffles one row per key, however many it read. The result
    includes the columns in ``keep``, or all columns by default.
    """
    value_cols = [quoted(name) for name in keep or rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest_df.select(*keys, "_newest.*", *aggregates)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order``, numbered from 1 in ``rank_col``.

    For limits below 1,000 Spark applies the limit before the shuffle, so a hot key shuffles
    only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def get_max_value(rows: DataFrame, col_name: str):
    """Return a column's maximum, or None. Filtering on it as a literal enables data skipping."""
    return rows.agg(F.max(col_name)).first()[0]
