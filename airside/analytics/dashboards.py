"""Dashboard queries on the current state of each flight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import (
    HOME_AIRPORTS,
    arrival_delay,
    departure_delay,
    has_status,
)
from airside.models.staging import get_latest_valid_rows


def build_airline_airport_report(
    fact: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Aggregate flights and delays by airline and departure airport, and look up their names.

    The fact table is pre-aggregated and airport names are deduplicated to one per code, which
    keeps the dimension joins small and prevents fan-out.
    """
    totals = fact.groupBy("airline_iata", "departure_airport_iata").agg(
        F.count("*").alias("flights"),
        F.count_if(has_status("cancelled")).alias("cancelled"),
        F.avg("departure_delay_minutes_actual").alias("avg_departure_delay"),
        F.avg("arrival_delay_minutes_actual").alias("avg_arrival_delay"),
    )
    airport_names = airports.groupBy(
        F.col("airport_iata").alias("departure_airport_iata")
    ).agg(F.min("airport_name").alias("airport_name"))
    return (
        totals.join(
            airlines.select("airline_iata", "airline_name"), "airline_iata", "left"
        )
        .join(airport_names, "departure_airport_iata", "left")
        .select(
            "airline_iata",
            "departure_airport_iata",
            "airline_name",
            "airport_name",
            "flights",
            "cancelled",
            "avg_departure_delay",
            "avg_arrival_delay",
        )
    )


def build_status_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of flight totals by day, airline and status.

    ``total_level`` is the grouping ID: it adds 4, 2 and 1 when day, airline and status are rolled
    up, respectively. Pre-aggregating at the finest grain avoids expanding each fact row eight times.
    """
    dimensions = ("flight_date", "airline_iata", "flight_status_description")
    return (
        fact.withColumn("flight_date", F.to_date("departure_scheduled_time"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"),
            F.count("departure_delay_minutes_actual").alias("delays"),
            F.sum("departure_delay_minutes_actual").alias("delay_sum"),
            F.sum("scheduled_flight_duration_hours").alias("hours"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("n").alias("flights"),
            F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias(
                "avg_departure_delay"
            ),
            F.sum("hours").alias("scheduled_hours"),
        )
        .select(
            "total_level",
            *dimensions,
            "flights",
            "avg_departure_delay",
            "scheduled_hours",
        )
    )


def filter_regional_flights(
    bronze: DataFrame, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return the current state of flights departing from or arriving at the given airports."""
    dep_in_region, arr_in_region = (
        F.col(column).isin(list(airports)) for column in ("dep_iata", "arr_iata")
    )
    direction = (
        F.when(dep_in_region & arr_in_region, "domestic")
        .when(dep_in_region, "outbound")
        .otherwise("inbound")
    )
    return (
        get_latest_valid_rows(bronze)
        .where(dep_in_region | arr_in_region)
        .select(
            "flight_id",
            direction.alias("direction"),
            "airline_iata",
            "dep_iata",
            "arr_iata",
            "dep_scheduled",
            "flight_status",
            departure_delay().alias("departure_delay"),
            arrival_delay().alias("arrival_delay"),
        )
    )
