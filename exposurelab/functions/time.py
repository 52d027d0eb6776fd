"""Time expressions: truncation, day/hour offsets and ISO text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units a histogram can bucket by, with their length in seconds.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def to_second(col) -> Column:
    """Truncate a timestamp to its whole second (event times are compared at second precision)."""
    return F.date_trunc("second", col)


def bucket(col, unit: str) -> Column:
    """Clock-aligned bucket start of a timestamp (UTC): 'second', 'minute', 'hour' or 'day'."""
    if unit not in UNIT_SECONDS:
        raise ValueError(f"unknown time unit {unit!r}")
    return F.date_trunc(unit, col)


def plus_days(col, days) -> Column:
    """Timestamp plus a whole number of days (exact 24-hour steps in UTC)."""
    return col + F.make_dt_interval(days=F.lit(days) if isinstance(days, int) else days)


def plus_seconds(col, seconds) -> Column:
    return col + F.make_dt_interval(secs=F.lit(seconds) if isinstance(seconds, (int, float)) else seconds)


def plus_unit(col, unit: str) -> Column:
    """Timestamp plus one clock unit."""
    return plus_seconds(col, UNIT_SECONDS[unit])


def iso_text(col) -> Column:
    """Whole-second ISO 8601 text, 'yyyy-MM-ddTHH:mm:ss'."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")


def seconds_between(later, earlier) -> Column:
    """Whole seconds from `earlier` to `later` (both already truncated to seconds)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def lit_ts(value: dt.datetime) -> Column:
    """A timestamp literal that keeps microseconds and is independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def whole_second(value: dt.datetime) -> dt.datetime:
    return value.replace(microsecond=0)
