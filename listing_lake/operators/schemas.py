"""Schema evolution: aligning tables with added, removed or retyped columns to a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from listing_lake.functions.columns import column


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return a schema's fields keyed by lowercase name."""
    return {field.name.lower(): field for field in schema}


def is_same_type(left: DataType, right: DataType) -> bool:
    """Check whether two types are equal, ignoring nullability."""
    return left.simpleString() == right.simpleString()


def merged_type(stored: DataType, source: DataType) -> DataType:
    """Return a common type: numeric types are widened and other conflicts fall back to string.

    Two arrays or two structs are merged recursively.
    """
    if isinstance(stored, ArrayType) and isinstance(source, ArrayType):
        return ArrayType(merged_type(stored.elementType, source.elementType))
    if isinstance(stored, StructType) and isinstance(source, StructType):
        return merge_schemas(stored, source)
    if is_same_type(stored, source) or isinstance(source, NullType):
        return stored
    if isinstance(stored, NullType):
        return source
    if isinstance(stored, IntegralType) and isinstance(source, IntegralType):
        return LongType()
    if isinstance(stored, NumericType) and isinstance(source, NumericType):
        return DoubleType()
    return StringType()


def merge_schemas(stored: StructType, source: StructType) -> StructType:
    """Merge two schemas, preserving stored column order and casing and appending new source columns."""
    source_fields = fields_by_name(source)
    merged_fields = [
        StructField(
            field.name,
            merged_type(field.dataType, source_fields.pop(name, field).dataType),
        )
        for name, field in fields_by_name(stored).items()
    ]
    return StructType(
        merged_fields
        + [StructField(field.name, field.dataType) for field in source_fields.values()]
    )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if is_same_type(source_type, target_type):
        return value
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_value(
                element, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return when(
            value.isNotNull(),
            struct(*_align_fields(value.getField, source_type, target_type)),
        )
    if isinstance(source_type, ArrayType | MapType | StructType):
        return to_json(value, {"ignoreNullFields": "false"})
    return value.cast(target_type)


def _align_fields(
    get_field, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    source_fields = fields_by_name(source_schema)
    return [
        (
            _cast_value(
                get_field(source_fields[name].name),
                source_fields[name].dataType,
                field.dataType,
            )
            if name in source_fields
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for name, field in fields_by_name(target_schema).items()
    ]


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a schema that was merged from its own. No existing value becomes null."""
    if is_same_type(df.schema, schema):
        return df
    return df.select(_align_fields(column, df.schema, schema))


def align(stored_df: DataFrame, source_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames cast to their merged schema."""
    schema = merge_schemas(stored_df.schema, source_df.schema)
    return align_to_schema(stored_df, schema), align_to_schema(source_df, schema)
