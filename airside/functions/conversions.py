"""Convert feed strings to integers and UTC timestamps. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r"(?::[0-5]\d(?:\.\d+)?)?"
# Group 1 is the local date and time. The lookbehind allows an offset only after a time of day.
_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN})?)(?:(?<!-\d\d)(?:Z|[+-]{_HOUR_MINUTE_PATTERN}))?\z"
# The format of nearly all timestamps in the feed.
_PLAIN_UTC_PATTERN = r"^[12]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def to_integer(column: str) -> Column:
    """Parse a decimal string as a 32-bit int, rounding half away from zero; null on overflow."""
    trimmed = f"trim({column})"
    return F.expr(f"""CASE WHEN {trimmed} RLIKE r'{_DECIMAL_PATTERN}'
                 THEN try_cast(try_cast({trimmed} AS DECIMAL(10, 0)) AS INT) END""")


def to_utc_timestamp(column: str) -> Column:
    """Parse an ISO 8601 date or date-time and convert it to UTC. Assume UTC if it has no offset.

    Spark's cast is too lenient for validation (it accepts a bare year) and either drops the offset
    or applies the session time zone, so the format is validated first and the offset is applied
    manually. A fast path for the common format halves the time to flatten a record.
    """
    fallback_sql = f"""
        try_cast(regexp_extract(text, r'{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP_NTZ)
        - if(text RLIKE r'[+-]{_HOUR_MINUTE_PATTERN}$', CAST(right(text, 6) AS INTERVAL HOUR TO MINUTE),
             INTERVAL 0 MINUTE)"""
    return F.expr(
        f"""if({column} RLIKE r'{_PLAIN_UTC_PATTERN}', try_cast(left({column}, 19) AS TIMESTAMP_NTZ),
               transform(array(trim({column})), text -> {fallback_sql})[0])"""
    )
