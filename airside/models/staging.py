"""The staging model: the latest valid bronze row for each flight, with standardized column names.

The logic is written as SQL expressions so that the DataFrame and the catalog view definition can
share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airside.operators.keyed import join_lookup

FLIGHT_IDENTIFIER = (
    "coalesce(flight_iata, flight_icao, flight_number) AS flight_identifier"
)

# Only null counts as missing; an empty string does not.
_QUALITY_FLAG_CONDITIONS = {
    "is_invalid_flight_id": "flight_id IS NULL",
    "is_missing_departure_airport": "dep_iata IS NULL AND dep_icao IS NULL",
    "is_missing_arrival_airport": "arr_iata IS NULL AND arr_icao IS NULL",
}
QUALITY_FLAG_NAMES = tuple(_QUALITY_FLAG_CONDITIONS)
QUALITY_FLAGS = tuple(
    f"({condition}) AS {name}" for name, condition in _QUALITY_FLAG_CONDITIONS.items()
)
_IS_VALID = " AND ".join(
    f"NOT ({condition})" for condition in _QUALITY_FLAG_CONDITIONS.values()
)


def _endpoint_columns(prefix: str, endpoint: str, *location_fields: str) -> list[str]:
    """Return the departure or arrival columns. Terminal, gate and baggage are not renamed."""
    return [
        f"{prefix}_iata AS {endpoint}_airport_iata",
        f"{prefix}_icao AS {endpoint}_airport_icao",
        f"{prefix}_airport AS {endpoint}_airport_name",
        *(f"{prefix}_{field}" for field in location_fields),
        f"{prefix}_delay AS {endpoint}_delay_minutes",
        *(
            f"{prefix}_{field} AS {endpoint}_{field}_time"
            for field in ("scheduled", "estimated", "actual")
        ),
        f"{prefix}_timezone AS {endpoint}_timezone",
    ]


_STAGING_COLUMNS = [
    "flight_id",
    FLIGHT_IDENTIFIER,
    "flight_iata",
    "flight_icao",
    "flight_number",
    *(
        f"aircraft_{field}"
        for field in ("icao", "iata", "registration", "serial", "type")
    ),
    *(f"airline_{field}" for field in ("id", "name", "iata", "icao")),
    *_endpoint_columns("dep", "departure", "terminal", "gate"),
    *_endpoint_columns("arr", "arrival", "terminal", "gate", "baggage"),
    "flight_status",
    "flight_updated AS flight_status_updated_at",
    "data_retrieved_at",
    "ingested_at",
    *QUALITY_FLAGS,
]
STAGING_COLUMN_NAMES = [column.rpartition(" ")[2] for column in _STAGING_COLUMNS]


def _recency(bronze_columns: Sequence[str]) -> str:
    """Return a SQL expression that numbers each flight's rows, latest first.

    Rows from one poll share a timestamp, so tiebreakers are needed. Loaded rows have a
    ``record_seq``, which keeps the ordering independent of the random record id.
    """
    order_by = [
        "data_retrieved_at",
        "dep_scheduled",
        "arr_scheduled",
        "record_seq",
        "record_id",
    ]
    latest_first = ", ".join(
        f"{name} DESC NULLS LAST" for name in order_by if name in bronze_columns
    )
    return f"row_number() OVER (PARTITION BY flight_id ORDER BY {latest_first}) AS _recency"


def filter_valid_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows with a flight id and both departure and arrival airport codes."""
    return bronze_df.where(_IS_VALID)


def get_latest_valid_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the latest valid row for each flight, preserving the bronze schema.

    Each map task keeps one row per flight before the shuffle, so a hot flight id causes no skew.
    """
    ranked_df = filter_valid_rows(bronze_df).selectExpr(
        "*", _recency(bronze_df.columns)
    )
    return ranked_df.where("_recency = 1").drop("_recency")


def standardize(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project bronze rows to the 42 staging columns, followed by ``extra_columns``."""
    return df.selectExpr(*_STAGING_COLUMNS, *extra_columns)


def stg_flights(bronze_df: DataFrame) -> DataFrame:
    """Build the staging model from bronze."""
    return standardize(get_latest_valid_rows(bronze_df))


def stg_flights_statement(bronze_statement: str, bronze_columns: Sequence[str]) -> str:
    """Return the staging model as a SELECT statement with ``bronze_statement`` as its subquery."""
    return f"""
        SELECT {", ".join(_STAGING_COLUMNS)}
        FROM (SELECT *, {_recency(bronze_columns)} FROM ({bronze_statement}) WHERE {_IS_VALID})
        WHERE _recency = 1"""


def staging_rejects(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze rows excluded from staging, with the reason and the retained record's id."""
    latest_df = get_latest_valid_rows(bronze_df).selectExpr(
        "flight_id", "record_id AS kept_record_id"
    )
    flagged_df = bronze_df.selectExpr(
        "record_id",
        "flight_id",
        FLIGHT_IDENTIFIER,
        *QUALITY_FLAGS,
        f"if({_IS_VALID}, 'superseded', 'invalid') AS reason",
    )
    return join_lookup(flagged_df, latest_df, ["flight_id"]).where(
        "NOT record_id <=> kept_record_id"
    )
