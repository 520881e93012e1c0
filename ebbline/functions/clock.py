"""Helpers for timezone-naive timestamps.

Cutoffs, audit timestamps and validity bounds are ``timestamp_ntz``. Several Spark functions (``date_trunc``,
``date_format``, ``timestampdiff``, ``lit`` of a datetime) convert through the session time zone and
shift values around daylight saving transitions. The expressions in this module avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    rpad,
    when,
    year,
)

# Sentinel end timestamp for the current version of a history record.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)

# Options that make Spark's JSON functions preserve microsecond precision.
MICROSECOND_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def timestamp_ntz_sql(timestamp: datetime) -> str:
    """Return the SQL text of a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {timestamp.isoformat()}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal column."""
    return expr(timestamp_ntz_sql(timestamp))


def null_timestamp_ntz() -> Column:
    """Return a null column of type ``timestamp_ntz``."""
    return expr("CAST(NULL AS TIMESTAMP_NTZ)")


def subtract_days(timestamp: datetime, days: int) -> datetime:
    """Subtract whole 24-hour days, preserving the time of day. The result is clamped to ``datetime.min``."""
    if days > (timestamp - datetime.min).days:
        return datetime.min
    return timestamp - timedelta(days=days)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return micros_between(start, end) / 3.6e9


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        lit(0),
        lit(0),
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, for consumers whose timestamp type cannot represent year 9999."""
    text = timestamp.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )
