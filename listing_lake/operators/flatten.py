"""Flatten nested DataFrames with arbitrary schemas."""

from collections import Counter, deque
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.types import StructType

from listing_lake.functions.columns import column, quoted


class ColumnNameCollisionError(ValueError):
    """Raised when two fields would flatten to the same column name."""


def get_leaf_paths(
    schema: StructType, drop: Collection[str] = ()
) -> dict[str, tuple[str, ...]]:
    """Map the flattened name of each non-struct field to its path, in breadth-first order.

    Names in ``drop`` are excluded. Names are case-insensitive, as in Spark and most databases.
    """
    dropped_names = {name.lower() for name in drop}
    queue = deque(((field.name,), field.dataType) for field in schema)
    leaf_paths = []
    while queue:
        path, data_type = queue.popleft()
        if isinstance(data_type, StructType):
            queue.extend(((*path, field.name), field.dataType) for field in data_type)
        elif "_".join(path).lower() not in dropped_names:
            leaf_paths.append(path)

    name_counts = Counter("_".join(path).lower() for path in leaf_paths)
    if collisions := [
        ".".join(path) for path in leaf_paths if name_counts["_".join(path).lower()] > 1
    ]:
        raise ColumnNameCollisionError(
            f"these fields share a flat name: {', '.join(sorted(collisions))}"
        )
    return {"_".join(path): path for path in leaf_paths}


def flatten_structs(df: DataFrame, drop: Collection[str] = ()) -> DataFrame:
    """Flatten every struct into ``parent_child`` columns. The row count and arrays are unchanged.

    The result is a single projection, so dropped fields are pruned from Parquet scans.
    """
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for name, path in get_leaf_paths(df.schema, drop).items()
        )
    )


def explode_columns(df: DataFrame, element_names: dict[str, str]) -> DataFrame:
    """Explode the given array columns into one row per element, then flatten the structs.

    ``element_names`` maps each array column to its element column; ``<element>_pos`` is 1-based.
    A null or empty array yields one row with null elements. Multiple arrays yield their cross product.
    """
    for array_col, element_col in element_names.items():
        position_col = f"{element_col}_pos"
        df = df.select(
            "*", posexplode_outer(column(array_col)).alias(position_col, element_col)
        )
        df = df.withColumn(position_col, column(position_col) + 1).drop(
            column(array_col)
        )
    return flatten_structs(df)
