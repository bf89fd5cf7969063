"""Exact column statistics for a table of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from listing_lake.functions.columns import quoted


def _is_empty(col_name: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col(col_name) == ""
    return size(col_name) == 0 if isinstance(data_type, ArrayType) else lit(False)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null, empty and distinct counts, and its top value's frequency.

    All columns are counted in one scan and one shuffle. The table is unpivoted into one value
    column per data type, so values are compared in their native type rather than as strings.
    """
    types = {field.dataType.simpleString(): field.dataType for field in df.schema}
    value_cols = {type_name: f"slot_{index}" for index, type_name in enumerate(types)}

    def build_struct_expr(index: int, col_name: str, type_name: str) -> str:
        value_exprs = (
            f"{quoted(col_name) if value_type == type_name else 'NULL'} AS {value_col}"
            for value_type, value_col in value_cols.items()
        )
        return f"struct({index} AS number, {', '.join(value_exprs)})"

    struct_exprs = ", ".join(
        build_struct_expr(index, field.name, field.dataType.simpleString())
        for index, field in enumerate(df.schema)
    )
    value_counts_df = (
        df.selectExpr(f"inline(array({struct_exprs}))")
        .groupBy("number", *value_cols.values())
        .agg(count("*").alias("copies"))
    )
    is_not_null = array_contains(
        array(*(isnotnull(value_col) for value_col in value_cols.values())), True
    )
    is_empty = array_contains(
        array(*(_is_empty(value_cols[n], t) for n, t in types.items())), True
    )
    flagged_df = value_counts_df.select(
        "number", "copies", is_not_null.alias("present"), is_empty.alias("empty")
    )
    # Add a zero-count row per column so that an empty table still reports all its columns.
    placeholder_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS number", "0L AS copies", "false AS present", "false AS empty"
    )

    def frequency_if(condition: Column) -> Column:
        return when(condition, col("copies")).otherwise(0)

    col_names = lit([name.lower() for name in df.columns])
    return (
        flagged_df.unionByName(placeholder_df)
        .groupBy(get(col_names, "number").alias("column_name"))
        .agg(
            F.sum("copies").alias("table_rows"),
            F.sum(frequency_if(~col("present"))).alias("null_values"),
            F.sum(frequency_if(col("empty"))).alias("empties"),
            count_if("present").alias("distinct_values"),
            F.max(frequency_if(col("present"))).alias("top_count"),
        )
    )
