"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
FIRST_MONDAY = timedelta(days=4)
"""Offset from the Unix epoch to the first Monday."""


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the period containing `ts`. Periods are aligned to Monday at midnight UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros - F.pmod(micros - to_micros(FIRST_MONDAY), F.lit(to_micros(duration)))
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * to_micros(DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
