"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.functions.numbers import floor_divide

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_datetime(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0
) -> datetime:
    """Create a timezone-aware datetime in UTC."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def interval_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the fixed-width interval containing a timestamp."""
    return floor_divide(F.unix_micros(timestamp), to_micros(width))


def interval_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-width interval."""
    return F.timestamp_micros(interval_index(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))
