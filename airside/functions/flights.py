"""Column expressions for the flight domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.times import minutes_between

# A flight is late if it is at least this many minutes behind schedule.
LATE_THRESHOLD_MINUTES = 15

# The home airports of the regional reports: Lisbon, Porto, Funchal, Ponta Delgada and Vila Real.
HOME_AIRPORTS = ("LIS", "OPO", "FNC", "PDL", "VRL")

# Display label used in reports for each feed status.
STATUS_LABELS = {
    "scheduled": "Scheduled",
    "active": "Active (In Air)",
    "landed": "Landed",
    "cancelled": "Cancelled",
}

# Placeholder for nulls in a surrogate key. Existing keys depend on this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic MD5 key from the column values cast to strings."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def status_label(column: str) -> Column:
    """Map a known status to its display label. Any other value passes through unchanged."""
    labels = F.create_map(
        *(F.lit(text) for pair in STATUS_LABELS.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(labels, column), column)


def departure_delay() -> Column:
    """Return a flattened record's departure delay in minutes; negative if early."""
    return minutes_between("dep_scheduled", "dep_actual")


def arrival_delay() -> Column:
    """Return a flattened record's arrival delay in minutes; negative if early."""
    return minutes_between("arr_scheduled", "arr_actual")


def has_status(status: str) -> Column:
    """Check whether the record has exactly this status. False for a null status."""
    return F.equal_null("flight_status", F.lit(status))


def is_operated() -> Column:
    """Check whether the record is the operating flight rather than a codeshare."""
    return F.isnull("codeshare_flight_iata")


def normalize_code(column: str) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))
