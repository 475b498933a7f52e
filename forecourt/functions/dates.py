"""Truncate timestamps to UTC hours, days and weeks, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its period, such as the hour or day."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")
