"""Strictly typed accessors for JSON of unknown schema, stored as variants.

Spark's built-in casts are lenient: they coerce ``"12"`` to a number and ``12.7`` to an integer.
These accessors return null unless the value has the requested JSON type. Each takes a variant and
a JSON path, because extracting the nested value first would copy it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_subtract,
    try_variant_get,
    when,
)

# JSON path of the parsed value in the result of ``parse_wrapped_json``.
WRAPPED_VALUE_PATH = "$[0]"
# Spark's parser rejects strings and keys with more characters than this.
MAX_STRING_LENGTH = 20_000_000
_END_SENTINEL = " end of input"


def parse_wrapped_json(text: Column) -> Column:
    """Parse a string as the first element of a JSON array, followed by an end sentinel.

    Spark stops parsing after the first value and would accept ``{...} junk``. The sentinel is the
    second element only if the input is exactly one JSON value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_single_json_object(wrapped: Column) -> Column:
    """Check whether the input to :func:`parse_wrapped_json` was exactly one JSON object."""
    return as_text(wrapped, "$[1]").eqNullSafe(_END_SENTINEL) & is_object(
        wrapped, WRAPPED_VALUE_PATH
    )


def member(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if the path does not exist."""
    return value if path == "$" else try_variant_get(value, path, "variant")


def _type_name(value: Column, path: str) -> Column:
    return schema_of_variant(member(value, path))


def is_object(value: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object. Never returns null."""
    return try_variant_get(value, path, "struct<>").isNotNull()


def is_number(value: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON number. Never returns null."""
    base_type = substring_index(_type_name(value, path), "(", 1)
    return base_type.isin("BIGINT", "DECIMAL", "DOUBLE").eqNullSafe(True)


def _get_if_type(value: Column, path: str, type_name: str) -> Column:
    return when(
        _type_name(value, path) == type_name, try_variant_get(value, path, type_name)
    )


def as_integer(value: Column, path: str = "$") -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _get_if_type(value, path, "BIGINT")


def as_string(value: Column, path: str = "$") -> Column:
    """Extract a JSON string."""
    return _get_if_type(value, path, "STRING")


def as_boolean(value: Column, path: str = "$") -> Column:
    """Extract a JSON boolean."""
    return _get_if_type(value, path, "BOOLEAN")


def as_double(value: Column, path: str = "$") -> Column:
    """Extract any JSON number as a double."""
    return when(is_number(value, path), try_variant_get(value, path, "double"))


def as_floor(value: Column, path: str = "$") -> Column:
    """Extract any JSON number rounded down to an integer, or null on 64-bit overflow."""
    truncated, double_value = (
        try_variant_get(value, path, data_type) for data_type in ("bigint", "double")
    )
    was_rounded_up = (double_value < 0) & (double_value < truncated)
    return when(
        is_number(value, path), try_subtract(truncated, was_rounded_up.cast("bigint"))
    )


def as_text(value: Column, path: str = "$") -> Column:
    """Extract a string unchanged, or any other value serialized as JSON."""
    return try_variant_get(value, path, "string")


def as_text_list(value: Column, path: str = "$") -> Column:
    """Extract an array with each element cast to string, preserving nulls."""
    return try_variant_get(value, path, "array<string>")


def as_list(value: Column, path: str = "$") -> Column:
    """Extract an array of variants."""
    return try_variant_get(value, path, "array<variant>")
