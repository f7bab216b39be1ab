"""Data quality tests for staging and the marts, and queries that return the failing rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ingest.batches import OPERATION_KEY
from airside.models.staging import get_latest_valid_rows, standardize
from airside.operators.checks import Relationship, check_columns, check_relationships
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = (
    "flight_id",
    "flight_identifier",
    "departure_airport_iata",
    "arrival_airport_iata",
)


def run_staging_tests(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Run the five staging tests, then store and return the report. Failures only log a warning."""
    report_df = check_columns(staging, not_null=REQUIRED_COLUMNS, unique="flight_id")
    stored_df = warehouse.table("runs", "quality_report").overwrite(report_df)
    for check, column, failure_count, _ in stored_df.where("NOT passed").collect():
        log.warning(
            "Data test %s failed on %s: %d failures", check, column, failure_count
        )
    return stored_df


def find_not_null_failures(bronze_df: DataFrame) -> DataFrame:
    """Return one row per null value in a required staging column, with identifiers for tracing."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    trace_columns = ("record_id", "dep_icao", "arr_icao")
    return (
        standardize(get_latest_valid_rows(bronze_df), *trace_columns)
        .selectExpr(
            f"explode(array({null_checks})) AS column_name",
            "flight_id",
            *trace_columns,
            "data_retrieved_at",
        )
        .where("column_name IS NOT NULL")
    )


def bronze_constraints(bronze_df: DataFrame) -> DataFrame:
    """Check what Parquet cannot enforce: non-null ids, unique record ids and unique operation keys.

    The operation key is the flight id plus both scheduled times. Keys containing nulls are skipped.
    """
    operations_df = bronze_df.dropna(subset=OPERATION_KEY).select(
        F.struct(*OPERATION_KEY).alias("operation")
    )
    key_checks_df = check_columns(
        bronze_df, not_null=["record_id", "flight_id"], unique="record_id"
    )
    return key_checks_df.union(check_columns(operations_df, unique="operation"))


def find_duplicate_flight_ids(bronze_df: DataFrame) -> DataFrame:
    """Return duplicate flight ids with distinct scheduled departure and retrieval time counts."""
    return (
        bronze_df.groupBy("flight_id")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("dep_scheduled").alias("scheduled_departures"),
            F.count_distinct("data_retrieved_at").alias("retrieval_times"),
        )
        .where("stored_rows > 1")
    )


def check_fact_relationships(
    fact_df: DataFrame,
    airlines_df: DataFrame,
    airports_df: DataFrame,
    regions_df: DataFrame,
) -> DataFrame:
    """Check the fact table's airline and airport keys against the dimensions and region lookup."""
    airline_relationships = [
        Relationship(column, "dim_airlines", airlines_df, column)
        for column in ("airline_iata", "airline_id")
    ]
    airport_relationships = [
        Relationship(
            f"{flight_end}_airport_iata", parent_name, parent_df, "airport_iata"
        )
        for flight_end in ("departure", "arrival")
        for parent_name, parent_df in (
            ("dim_airports", airports_df),
            ("region_airports", regions_df),
        )
    ]
    return check_relationships(fact_df, airline_relationships + airport_relationships)
