"""Joins between a large and a small DataFrame on potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

# A row of group aggregates takes roughly 100 bytes, so this limits a broadcast to about 50 MB.
MAX_BROADCAST_GROUPS = 500_000
SALTS = 16


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join whose skewed partitions can be split.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of a side just aggregated by the join key. The null-safe comparison
    forces a separate shuffle on each side, so skew handling still applies. Spark can still
    broadcast ``other`` if it is small enough.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Apply :func:`skew_join` to a materialized table of coarse groups, such as cities.

    ``groups_df`` is counted and broadcast if it is small. Otherwise the join is salted. The salt is
    a hash of ``spread_by`` rather than random, so a retried task partitions its rows the same way.
    """
    if groups_df.count() <= MAX_BROADCAST_GROUPS:
        return skew_join(rows, broadcast(groups_df), keys, how)
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALTS)))
    salted_groups_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALTS - 1)))
    )
    # Force a sort-merge join: the optimizer underestimates the exploded side and might broadcast it.
    return skew_join(
        salted_df, salted_groups_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
