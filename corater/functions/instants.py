"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_seconds,
    unix_micros,
)

from corater.functions.arithmetic import floor_divide


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_divide(unix_micros(timestamp), to_micros(length))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_seconds(lit(int(datetime.combine(day, time(), UTC).timestamp())))
