"""Date and timestamp arithmetic in UTC.

Calculations use Unix epoch values, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def month_index(day: Column | str) -> Column:
    """Return an index that increments by one for each calendar month."""
    return F.year(day) * 12 + F.month(day)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add an integer number of hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(hours).cast("long") * MICROS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR
