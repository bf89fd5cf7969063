"""Projection helpers for expensive expressions and large explodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

RANGE_BLOCK_SIZE = 10_000


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse a
    page or a document several times. A generator acts as an optimization barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to the positive integer in ``end_col``.

    Long ranges are split into blocks and spread over a fixed number of partitions. A block is only
    a few bytes before it is exploded, so Spark would otherwise put them all in one task.
    """
    end = col(end_col).cast("bigint")
    blocks_df = df.withColumn(
        "_start", explode(sequence(lit(1), end, lit(RANGE_BLOCK_SIZE)))
    )
    block_range = sequence("_start", least(col("_start") + (RANGE_BLOCK_SIZE - 1), end))
    repartitioned_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn(
        output_col, explode(block_range.cast("array<int>"))
    ).drop("_start")
