"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format``, ``timestamp_diff`` and ``timestamp_millis`` all convert
through the session time zone, which shifts timestamps that fall in a daylight saving time gap.
These expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
_MICROSECOND = timedelta(microseconds=1)
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _timestamp_ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    return F.call_function("div", _to_column(end) - _to_column(start), F.lit(unit))


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null outside years 1 to 9999."""
    valid_millis = F.when(
        _to_column(millis).between(*_MILLIS_RANGE), _to_column(millis)
    )
    return F.timestamp_add(
        "MILLISECOND", valid_millis, _timestamp_ntz_literal("1970-01-01")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return _units_between(start, end, _MICROSECOND)


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(_timestamp_ntz_literal("1970-01-01"), timestamp)


def time_bucket_index(timestamp: Column | str, width: timedelta = HOUR) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return _units_between(_timestamp_ntz_literal("0001-01-01"), timestamp, width)


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(day_of(timestamp), "month")


def add_hours(day: Column, hours: Column | str) -> Column:
    """Return the timestamp ``hours`` hours after the start of ``day``."""
    return F.timestamp_add("HOUR", hours, day.cast("timestamp_ntz"))


def hour_start(timestamp: Column | str) -> Column:
    return add_hours(day_of(timestamp), F.hour(timestamp))


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, but ``year`` is not ISO."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }


def is_on_dates(timestamp: Column | str, dates: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of ``dates``. A ``None`` entry matches nulls."""
    matches_date = day_of(timestamp).isin(
        [day.isoformat() for day in dates if day is not None]
    )
    return (
        matches_date | _to_column(timestamp).isNull() if None in dates else matches_date
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a string with exactly six fractional digits."""
    text = _to_column(timestamp).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
