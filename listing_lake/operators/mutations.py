"""Upsert, update and delete operations that return the resulting table as a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from listing_lake.functions.columns import column
from listing_lake.operators.joins import skew_join
from listing_lake.operators.schemas import align, align_to_schema


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    deletes: str | None = None,
) -> DataFrame:
    """Upsert source rows into the target, replacing all rows with matching keys and merging schemas.

    Rows are replaced in full, including nulls. Source keys must not be null. Source rows where the
    ``deletes`` column is true are tombstones: they delete matching rows and are not inserted.
    """
    target_df, upserts_df = align(
        target_df,
        (
            delete_where(source_df, column(deletes)).drop(deletes)
            if deletes
            else source_df
        ),
    )
    source_keys_df = align_to_schema(
        source_df.select(*keys), target_df.select(*keys).schema
    )
    return skew_join(target_df, source_keys_df, keys, "left_anti").unionByName(
        upserts_df
    )


def update_where(
    df: DataFrame,
    condition: Column,
    values: dict[str, Column],
    flag_col: str | None = None,
) -> DataFrame:
    """Assign ``values`` where the condition is true, evaluating each against the original row.

    If ``flag_col`` is given, add a boolean column of that name marking the updated rows.
    """
    is_match = condition.eqNullSafe(True)
    assignments = {
        name: when(is_match, value).otherwise(column(name))
        for name, value in values.items()
    }
    return df.withColumns(assignments | ({flag_col: is_match} if flag_col else {}))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))
