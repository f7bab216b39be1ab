"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert these values through the session time
zone, which gives wrong results around daylight-saving transitions. These helpers avoid that
conversion, so job results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def seconds_to_minutes(seconds: Column | str) -> Column:
    """Convert seconds to fractional minutes."""
    return as_column(seconds).cast("double") / 60


def seconds_to_hours(seconds: Column | str) -> Column:
    """Convert seconds to fractional hours."""
    return as_column(seconds).cast("double") / 3600


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return signed fractional minutes from ``start`` to ``end``."""
    return seconds_to_minutes(seconds_between(start, end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return signed fractional hours from ``start`` to ``end``."""
    return seconds_to_hours(seconds_between(start, end))


def interval_literal(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECOND")


def start_of_day(timestamp: Column | str) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``F.lit`` alone would apply the system time zone."""
    return F.lit(timestamp.isoformat() if timestamp else None).cast("timestamp_ntz")
