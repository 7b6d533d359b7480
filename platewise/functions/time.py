"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    second,
    timestamp_add,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    year,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def time_slot(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``timestamp``."""
    return floor(
        floor(seconds_between(_epoch(), timestamp)).cast("long") / window_seconds
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def from_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a timezone-aware timestamp. Inverse of ``to_utc_ntz``."""
    return timestamp_seconds(seconds_between(_epoch(), timestamp))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to the calendar date in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), timestamp).cast("date")


def date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a date or timestamp."""
    date = to_date(timestamp)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(date) * 12 + month(date)
