"""Streaming jobs that process all available input from a data directory into a trial warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.ingest.bronze import POLL_LINEAGE, create_bronze
from airside.models.marts import FACT_SUMMARY_COLUMNS
from airside.plans.elt import finish_run
from airside.sources.inputs import INPUT_SCHEMAS, InputTables
from airside.sources.warehouse import Warehouse
from airside.streaming import live_tables, loads
from airside.streaming.deliveries import read_parquet_stream


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str = "flight_reports"
) -> DataFrame:
    return read_parquet_stream(
        spark, InputTables(spark, data_dir).path(name), INPUT_SCHEMAS[name]
    )


def poll_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed API responses into an empty bronze table and return its main columns."""
    warehouse = Warehouse.trial(spark)
    loads.start_ingest(
        _read_input_stream(spark, data_dir, "api_responses"), warehouse
    ).awaitTermination()
    return warehouse.bronze.read().selectExpr(
        *POLL_LINEAGE,
        "flight_id",
        "data_retrieved_at",
        "airline_id",
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "dep_scheduled",
        "dep_actual",
        "arr_scheduled",
        "arr_actual",
        "dep_delay",
        "arr_delay",
        "flight_status",
        "flight_updated",
    )


def scheduled_elt_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update bronze, the marts and the test results per micro-batch; return the final fact table."""
    warehouse = Warehouse.trial(spark)
    create_bronze(warehouse, InputTables(spark, data_dir).bronze)
    loads.start_elt(
        _read_input_stream(spark, data_dir, "api_responses"), warehouse
    ).awaitTermination()
    fact_table = warehouse.table("marts", "fct_flights")
    if not fact_table.exists():
        finish_run(warehouse, loaded_until=None)
    return fact_table.read().select("flight_id", *FACT_SUMMARY_COLUMNS)


def stream_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each flight's latest valid state and delays."""
    return live_tables.latest_flights(_read_input_stream(spark, data_dir)).catch_up(
        Warehouse.trial(spark)
    )


def stream_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping polls so that each flight update is emitted exactly once."""
    return live_tables.distinct_updates(_read_input_stream(spark, data_dir)).catch_up(
        Warehouse.trial(spark)
    )


def stream_disruption_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per flight and disruption type: cancelled, diverted or an hour late."""
    return live_tables.disruption_alerts(_read_input_stream(spark, data_dir)).catch_up(
        Warehouse.trial(spark)
    )


def stream_takeoff_landing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match take-off reports to landing reports, including flights with no reported landing."""
    matches = live_tables.takeoffs_and_landings(_read_input_stream(spark, data_dir))
    return matches.catch_up(Warehouse.trial(spark))


def stream_regional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report counts and delays per region over sliding three-hour event-time windows."""
    regions = InputTables(spark, data_dir).regions
    windows = live_tables.regional_windows(_read_input_stream(spark, data_dir), regions)
    return live_tables.with_mean_delay(windows.catch_up(Warehouse.trial(spark)))


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's reports, splitting on inactivity gaps of over six hours."""
    return live_tables.tracking_sessions(_read_input_stream(spark, data_dir)).catch_up(
        Warehouse.trial(spark)
    )
