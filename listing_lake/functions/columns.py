"""Helpers for referencing and comparing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality: two nulls are equal, and null differs from any non-null value."""
    return ~left.eqNullSafe(right)


def is_finite(number: Column) -> Column:
    """Check whether a number is neither infinite nor NaN."""
    return F.abs(number.cast("double")) < float("inf")
