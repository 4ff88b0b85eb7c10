"""Date and timestamp arithmetic based on epoch time, independent of the session time zone."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its UTC ``day``, ``week`` (Monday), ``month`` or ``quarter``."""
    return utc_day(timestamp) if grain == "day" else F.trunc(utc_day(timestamp), grain)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def local_time_to_timestamp(
    day: Column | str, local_time: time, time_zone: str = "UTC"
) -> Column:
    """Return the timestamp for ``local_time`` on ``day`` in ``time_zone``."""
    time_parts = map(
        F.lit, (local_time.hour, local_time.minute, local_time.second, time_zone)
    )
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), *time_parts)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if either is null or start > end."""
    return F.explode(F.when(F.datediff(end, start) >= 0, F.sequence(start, end)))
