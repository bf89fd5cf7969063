"""Helpers for dates and ``yyMMdd`` date stamps, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def in_utc_date_range(
    timestamp: Column, day: date, last_day: date | None = None
) -> Column:
    """Check whether a timestamp is in a UTC day or inclusive date range, allowing predicate pushdown."""
    start = datetime.combine(day, time(), UTC)
    end = datetime.combine(last_day or day, time(), UTC) + timedelta(days=1)
    return (timestamp >= start) & (timestamp < end)


def date_stamp(day: Column | str) -> Column:
    """Format a date as a ``yyMMdd`` string."""
    return date_format(day, "yyMMdd")


def stamp_date(stamp: Column) -> Column:
    """Parse a ``yyMMdd`` stamp as a date in 2000-2099, or return null if it is invalid."""
    iso_date = concat_ws(
        "-",
        concat(lit("20"), stamp.substr(1, 2)),
        stamp.substr(3, 2),
        stamp.substr(5, 2),
    )
    return when(stamp.rlike(r"\A[0-9]{6}\z"), iso_date.try_cast("date"))
