"""The Pareto front (skyline) over three criteria, computed without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    getbit,
    greatest,
    lit,
    sequence,
    when,
)

from listing_lake.operators.joins import skew_join
from listing_lake.operators.latest import get_max_value
from listing_lake.operators.ordered import magnitude_bucket, with_preceding_aggregate
from listing_lake.sources.storage import materialize


def pareto_front(
    df: DataFrame, keys: Sequence[str], cost: str, steps: str, gain: str
) -> DataFrame:
    """Return the rows that are not Pareto-dominated by another row in their group.

    ``cost`` and ``steps`` (a non-negative integer) are minimized and ``gain`` is maximized.
    None of them may be null. Rows that tie on all three are kept or dropped together.

    For two criteria, a running maximum of gain ordered by cost is enough. ``steps`` is handled
    bitwise: of two different values, the smaller has a 0 at the most significant differing bit.
    One running maximum per bit and common prefix therefore covers every potential dominator.
    """
    df = materialize(df)
    point_cols = [*keys, cost, steps, gain]
    points_df = df.groupBy(*keys, cost, steps).agg(F.max(gain).alias(gain))

    num_bits = int(get_max_value(df, steps) or 0).bit_length()
    # Bit position -1 is a sentinel for comparing rows with equal ``steps``.
    per_bit_df = points_df.withColumn(
        "_digit", explode(sequence(lit(-1), lit(num_bits - 1)))
    )
    is_exact_match = col("_digit") < 0
    is_bit_set = getbit(steps, greatest("_digit", lit(0))) == 1
    comparisons_df = per_bit_df.withColumns(
        {
            "_prefix": call_function("shiftright", col(steps), col("_digit") + 1),
            "_rival": is_exact_match | ~is_bit_set,
            "_challenged": is_exact_match | is_bit_set,
        }
    )
    running_max_df = with_preceding_aggregate(
        comparisons_df,
        keys=[*keys, "_digit", "_prefix"],
        order=[cost, steps],
        buckets=[magnitude_bucket(col(cost))],
        aggregate=F.max,
        value=when(col("_rival"), col(gain)),
        name="_best",
    )
    best_gain_df = (
        running_max_df.filter("_challenged")
        .groupBy(point_cols)
        .agg(F.max("_best").alias("_best"))
    )
    front_df = best_gain_df.filter(col("_best").isNull() | (col("_best") < col(gain)))
    return skew_join(df, front_df.select(point_cols), point_cols, "left_semi")
