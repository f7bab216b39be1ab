"""The marts: a flight fact table and the airline and airport dimensions, built from staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import status_label, surrogate_key
from airside.functions.times import (
    hours_between,
    minutes_between,
    timestamp_ntz_literal,
    utc_now,
)
from airside.models.staging import QUALITY_FLAG_NAMES
from airside.operators.keyed import first_per_key
from airside.sources.scratch import materialize

# Fact table columns, in output order.
FACT_COLUMNS = (
    "flight_key",
    "flight_id",
    "flight_identifier",
    "flight_iata",
    "flight_icao",
    "flight_number",
    "aircraft_icao",
    "aircraft_iata",
    "aircraft_registration",
    "aircraft_type",
    "airline_id",
    "airline_name",
    "airline_iata",
    "airline_icao",
    "departure_airport_iata",
    "arrival_airport_iata",
    "departure_scheduled_time",
    "arrival_scheduled_time",
    "scheduled_flight_duration_hours",
    "departure_actual_time",
    "arrival_actual_time",
    "departure_delay_minutes_actual",
    "arrival_delay_minutes_actual",
    "departure_estimated_time",
    "arrival_estimated_time",
    "dep_terminal",
    "dep_gate",
    "arr_terminal",
    "arr_gate",
    "flight_status",
    "flight_status_description",
    *QUALITY_FLAG_NAMES,
    "data_retrieved_at",
    "record_ingested_at",
    "fact_table_loaded_at",
)

# Fact columns that summarize how a refresh changed a flight.
FACT_SUMMARY_COLUMNS = (
    "flight_key",
    "airline_iata",
    "departure_airport_iata",
    "arrival_airport_iata",
    "departure_scheduled_time",
    "scheduled_flight_duration_hours",
    "departure_delay_minutes_actual",
    "arrival_delay_minutes_actual",
    "flight_status_description",
    "data_retrieved_at",
)

AIRLINE_COLUMNS = ("airline_id", "airline_iata", "airline_icao", "airline_name")

# Staging columns required to build both dimensions.
DIMENSION_INPUT_COLUMNS = (
    "flight_id",
    *AIRLINE_COLUMNS,
    *(
        f"{role}_airport_{field}"
        for role in ("departure", "arrival")
        for field in ("iata", "name")
    ),
)


def _build_time(built_at: datetime | None) -> Column:
    return timestamp_ntz_literal(built_at or utc_now())


def _with_fact_columns(
    staging: DataFrame, built_at: datetime | None = None
) -> DataFrame:
    delay_columns = {
        f"{role}_delay_minutes_actual": minutes_between(
            f"{role}_scheduled_time", f"{role}_actual_time"
        )
        for role in ("departure", "arrival")
    }
    derived_columns = delay_columns | {
        "flight_key": surrogate_key("flight_id", "departure_scheduled_time"),
        "scheduled_flight_duration_hours": hours_between(
            "departure_scheduled_time", "arrival_scheduled_time"
        ),
        "flight_status_description": status_label("flight_status"),
        "record_ingested_at": F.col("ingested_at"),
        "fact_table_loaded_at": _build_time(built_at),
    }
    return staging.withColumns(derived_columns)


def fct_flights(staging: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Build the fact table with one row per flight.

    Delays are computed from scheduled and actual times; delays reported by the feed are ignored.
    """
    return _with_fact_columns(staging, built_at).selectExpr(*FACT_COLUMNS)


def filter_identified_airlines(staging: DataFrame) -> DataFrame:
    """Keep flights whose airline has an ID or an IATA code; an ICAO code alone is not enough."""
    return staging.dropna(how="all", subset=["airline_id", "airline_iata"])


def dim_airlines(staging: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Build the airline dimension with one row per IATA code, including null.

    All attributes come from the code's first row when ordered by airline name.
    """
    airlines = filter_identified_airlines(staging).select(*AIRLINE_COLUMNS)
    order_by = [
        F.asc_nulls_last(name)
        for name in ("airline_name", "airline_id", "airline_icao")
    ]
    deduplicated = first_per_key(airlines, ["airline_iata"], order_by)
    return deduplicated.withColumn("dim_loaded_at", _build_time(built_at))


def unpivot_airports(staging: DataFrame) -> DataFrame:
    """Unpivot departure and arrival airports into rows in one pass, dropping null IATA codes."""
    stack_args = ", ".join(
        f"{role}_airport_iata, {role}_airport_name, '{role}'"
        for role in ("departure", "arrival")
    )
    stack_expr = f"stack(2, {stack_args}) AS (airport_iata, airport_name, airport_role)"
    return staging.selectExpr("flight_id", stack_expr).where("airport_iata IS NOT NULL")


def dim_airports(staging: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Build the airport dimension with one row per airport code and name.

    ``appearance_count`` counts distinct roles (arrival, departure), not flights.
    """
    role_exprs = ", ".join(
        f"if(bool_or(airport_role = '{role}'), '{role}', NULL)"
        for role in ("arrival", "departure")
    )
    return (
        unpivot_airports(staging)
        .groupBy("airport_iata", "airport_name")
        .agg(F.expr(f"array_compact(array({role_exprs})) AS roles"))
        .select(
            "airport_iata",
            "airport_name",
            F.array_join("roles", ", ").alias("airport_roles"),
            F.size("roles").cast("long").alias("appearance_count"),
            _build_time(built_at).alias("dim_loaded_at"),
        )
    )


def sort_by_appearance_count(airports: DataFrame) -> DataFrame:
    """Sort the airport dimension for display. Apply on read, as Parquet reads are unordered."""
    return airports.orderBy(
        F.desc("appearance_count"), "airport_iata", F.asc_nulls_last("airport_name")
    )


def star(staging: DataFrame, *measures: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build a star schema in one pass over staging.

    Returns the fact (keys and ``measures``), the airline dimension and the airport dimension.
    """
    flights = materialize(
        _with_fact_columns(staging).select(*DIMENSION_INPUT_COLUMNS, *measures)
    )
    return flights, dim_airlines(flights), dim_airports(flights)
