"""Query entry points that run the analytics reports on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import (
    boards,
    dashboards,
    fleet,
    identities,
    journeys,
    punctuality,
    sketches,
    traffic,
)
from airside.functions.flights import HOME_AIRPORTS
from airside.models import marts
from airside.models.staging import stg_flights
from airside.sources.inputs import InputTables
from airside.sources.warehouse import Warehouse


def flight_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and delays by airline and departure airport, and look up their names."""
    staging = stg_flights(InputTables(spark, data_dir).bronze)
    delay_columns = ("departure_delay_minutes_actual", "arrival_delay_minutes_actual")
    return dashboards.build_airline_airport_report(
        *marts.star(staging, "flight_status", *delay_columns)
    )


def flight_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of fact table totals by day, airline and status."""
    return dashboards.build_status_cube(
        marts.fct_flights(stg_flights(InputTables(spark, data_dir).bronze))
    )


def regional_flights(
    spark: SparkSession, data_dir: str, airports: Sequence[str] = HOME_AIRPORTS
) -> DataFrame:
    """Return the current flights to or from the given airports, for national analysis."""
    return dashboards.filter_regional_flights(
        InputTables(spark, data_dir).bronze, airports
    )


def regional_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures per region, with a 7-day average and week-over-week change."""
    inputs = InputTables(spark, data_dir)
    return traffic.compute_regional_trend(inputs.reports, inputs.regions)


def country_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic between and within countries, with each destination's share."""
    inputs = InputTables(spark, data_dir)
    return traffic.compute_country_flows(inputs.reports, inputs.regions)


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly sketches and use them to estimate distinct flight codes and aircraft per airport."""
    weekly_sketches = sketches.weekly_traffic_sketches(
        InputTables(spark, data_dir).reports
    )
    table = Warehouse.trial(spark).table("marts", "weekly_traffic_sketches")
    return sketches.estimate_distinct_traffic(table.append(weekly_sketches))


def operational_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between delays, flight duration and time of day per region."""
    inputs = InputTables(spark, data_dir)
    return punctuality.compute_regional_correlations(inputs.reports, inputs.regions)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per airline."""
    return sketches.estimate_delay_percentiles(InputTables(spark, data_dir).reports)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in the feed."""
    return sketches.find_frequent_routes(InputTables(spark, data_dir).reports)


def departure_board_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly point-in-time departure boards for each airport."""
    return boards.build_departure_boards(InputTables(spark, data_dir).reports)


def gate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure gate changes with the minutes of notice before scheduled departure."""
    return boards.gate_changes(InputTables(spark, data_dir).reports)


def airport_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's departures and mean delay by local weekday and hour."""
    return traffic.compute_local_hour_profile(InputTables(spark, data_dir).reports)


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest routes of each week."""
    return traffic.busiest_routes(InputTables(spark, data_dir).reports)


def airport_airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's top airline and market concentration by departures."""
    return traffic.compute_airline_shares(InputTables(spark, data_dir).reports)


def peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's peak number of concurrent flights and when it occurred."""
    return traffic.peak_airborne(InputTables(spark, data_dir).reports)


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time arrival rate, with cancellations and mean delays."""
    return punctuality.rank_airline_punctuality(InputTables(spark, data_dir).reports)


def airport_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures, arrivals, cancellations and mean delays per airport."""
    return punctuality.compute_airport_daily_performance(
        InputTables(spark, data_dir).reports
    )


def route_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual flight durations per route."""
    return punctuality.route_block_times(InputTables(spark, data_dir).reports)


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival delay outliers per route, whether caused by disruption or bad timestamps."""
    return punctuality.delay_outliers(InputTables(spark, data_dir).reports)


def congestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by airport and level of schedule congestion."""
    return punctuality.congestion_delay(InputTables(spark, data_dir).reports)


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned and actual ground time between an aircraft's arrival and next departure."""
    return fleet.compute_turnarounds(InputTables(spark, data_dir).reports)


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight hours per aircraft, counting codeshares and overlaps once."""
    return fleet.compute_daily_utilization(InputTables(spark, data_dir).reports)


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays in each aircraft's rotation back to the originating flight."""
    return fleet.delay_chains(InputTables(spark, data_dir).reports)


def connection_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's onward connections and how many are missed because of its delay."""
    return journeys.connection_options(InputTables(spark, data_dir).reports)


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at every reachable airport, per home airport and travel date."""
    return journeys.find_earliest_arrivals(InputTables(spark, data_dir).reports)


def route_min_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum leg count from each airline's main hub to every airport in its network."""
    return journeys.find_min_legs_from_hub(InputTables(spark, data_dir).reports)


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their PageRank in the route network."""
    return journeys.airport_rank(InputTables(spark, data_dir).reports)


def codeshare_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flight codes linked by codeshares to avoid double-counting traffic."""
    return identities.group_codeshares(InputTables(spark, data_dir).reports)


def airline_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which airline IDs, IATA codes and ICAO codes belong to the same carrier."""
    return identities.resolve_airline_identities(InputTables(spark, data_dir).reports)
