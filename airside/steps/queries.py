"""Standalone queries for each pipeline step, in execution order.

Use these to inspect intermediate data when a flight is missing from a mart or a value looks wrong.
They call the same functions as the pipeline and add no logic of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.times import utc_now
from airside.ingest import (
    audits,
    batches,
    bronze,
    flatten,
    incoming,
    responses,
    run_log,
)
from airside.models import marts, staging
from airside.operators.checks import check_columns
from airside.quality import model_tests
from airside.schemas import (
    BRONZE_COLUMNS,
    FEED_COLUMNS,
    INTEGER_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from airside.sources.client import from_recording
from airside.sources.feed import REPLAY_OPTIONS, request_polls
from airside.sources.inputs import InputTables
from airside.sources.warehouse import Warehouse

_RECORD_KEY = batches.RECORD_KEY
_AIRPORT_KEY = ("airport_iata", "airport_name")


def _explode_responses(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    polls_df = InputTables(spark, data_dir).responses.dropDuplicates(["poll_id"])
    exploded_df = responses.explode_responses(polls_df, limit)
    return exploded_df.where("position IS NOT NULL").select(
        "poll_id", "position", "record_json"
    )


def _read_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return incoming.flatten_decoded_records(
        InputTables(spark, data_dir).records.dropDuplicates(["record_seq"])
    )


def _read_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    full_batches_df = batches.build_candidates(
        flatten.flatten_sections(InputTables(spark, data_dir).records)
    )
    candidates_df = batches.build_candidates(_read_flat_records(spark, data_dir))
    return batches.assign_flight_ids(
        candidates_df, batches.get_batch_key_sources(full_batches_df)
    )


def _read_records_with_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_df = _read_keyed_records(spark, data_dir).where("flight_id IS NOT NULL")
    return bronze.conform_to_bronze_schema(
        bronze.with_audit_columns(keyed_df, utc_now())
    )


def _compare_conversions(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    raw_df = flatten.flatten_sections(InputTables(spark, data_dir).records)
    comparison_columns = [
        name for column in columns for name in (column, f"typed_{column}")
    ]
    return (
        flatten.with_typed_columns(raw_df)
        .select("record_seq", *comparison_columns)
        .distinct()
    )


def _create_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    bronze.create_bronze(warehouse, InputTables(spark, data_dir).bronze)
    return warehouse


def _build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_flights(InputTables(spark, data_dir).bronze)


def _select_fact_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return marts.fct_flights(_build_staging(spark, data_dir)).select(
        "flight_id", *columns
    )


def load_run_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls a resumed run would load: those retrieved after the high watermark."""
    inputs = InputTables(spark, data_dir)
    pending_df = run_log.filter_polls_after(
        inputs.responses, run_log.get_high_watermark(inputs.markers)
    )
    return pending_df.drop("body").distinct()


def rest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses through the feed client and return each poll's status and body."""
    return request_polls(
        InputTables(spark, data_dir).responses, REPLAY_OPTIONS, from_recording
    )


def envelope_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one JSON string per record."""
    return _explode_responses(spark, data_dir)


def fetch_limit(
    spark: SparkSession, data_dir: str, limit: int = REPLAY_OPTIONS.limit
) -> DataFrame:
    """Count the records per poll after applying the feed's record limit."""
    return (
        _explode_responses(spark, data_dir, limit)
        .groupBy("poll_id")
        .agg(F.count("*").alias("records"))
    )


def records_to_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response records using the declared nested schema."""
    return responses.parse_records(_explode_responses(spark, data_dir)).drop(
        "record_json"
    )


def safe_nested_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 38 record fields as strings, with nulls for missing or malformed sections."""
    return flatten.flatten_sections(records_to_frame(spark, data_dir))


def flatten_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten response records into typed columns, before any are dropped or rejected."""
    return flatten.flatten(records_to_frame(spark, data_dir))


def delay_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records' delays and airline ID before and after casting."""
    return _compare_conversions(spark, data_dir, INTEGER_COLUMNS)


def timestamp_try_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records' seven timestamps before and after conversion to UTC."""
    return _compare_conversions(spark, data_dir, TIMESTAMP_COLUMNS)


def raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON that bronze stores for each pending record."""
    return _read_flat_records(spark, data_dir).select("record_seq", "raw_json")


def flight_id_batch_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records keyed by ICAO code because their batch has no IATA code."""
    return (
        _read_keyed_records(spark, data_dir)
        .where("key_source = 'icao'")
        .select(*_RECORD_KEY, "flight_id")
    )


def drop_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records with a non-null flight ID."""
    keyed_df = _read_keyed_records(spark, data_dir).where("flight_id IS NOT NULL")
    return keyed_df.selectExpr(*_RECORD_KEY, "flight_id", *FEED_COLUMNS)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log entry for each pending batch: outcome, record counts and errors."""
    candidates_df = batches.build_candidates(
        incoming.flatten_decoded_records(InputTables(spark, data_dir).records)
    )
    return run_log.summarize_batch_outcomes(
        incoming.validate_incoming_batches(candidates_df)
    ).drop("http_status")


def record_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random record ID assigned to each keyed record."""
    return _read_records_with_audit_columns(spark, data_dir).select(
        *_RECORD_KEY, "record_id"
    )


def ingest_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyed record's retrieval time, API call ID and ingestion time."""
    audit_columns = ("data_retrieved_at", "api_call_id", "ingested_at")
    return _read_records_with_audit_columns(spark, data_dir).select(
        *_RECORD_KEY, *audit_columns
    )


def conform_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the keyed records to the bronze table's column names, order and types."""
    return _read_records_with_audit_columns(spark, data_dir)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows, excluding flights replaced by the pending batches."""
    inputs = InputTables(spark, data_dir)
    return audits.find_unchanged_rows(inputs.bronze, inputs.records)


def bronze_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a new warehouse's bronze table with the rows from previous runs."""
    return _create_bronze_warehouse(spark, data_dir).bronze.read()


def check_bronze_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bronze table against its primary key, not-null and unique constraints."""
    return model_tests.bronze_constraints(InputTables(spark, data_dir).bronze)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze table as a catalog view and read it back."""
    warehouse = _create_bronze_warehouse(spark, data_dir)
    bronze.publish_bronze(warehouse)
    return warehouse.published("bronze", "flights")


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bronze table to Parquet and count the exported rows per retrieval date."""
    warehouse = _create_bronze_warehouse(spark, data_dir)
    path = bronze.export_bronze(
        warehouse.bronze.read(), warehouse.path("bronze", "exports")
    )
    grouped_by_date = spark.read.parquet(path).groupBy(
        F.to_date("data_retrieved_at").alias("retrieved_on")
    )
    return grouped_by_date.agg(F.count("*").alias("exported_rows"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bronze columns available to the models: all except the raw JSON."""
    columns = [name for name in BRONZE_COLUMNS if name != "raw_json"]
    return InputTables(spark, data_dir).bronze.selectExpr(*columns)


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three quality flags for every bronze row, before flagged rows are dropped."""
    return InputTables(spark, data_dir).bronze.selectExpr(
        "record_id", *staging.QUALITY_FLAGS
    )


def flight_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight's display identifier for each bronze row."""
    return InputTables(spark, data_dir).bronze.selectExpr(
        "record_id", staging.FLIGHT_IDENTIFIER
    )


def staging_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze rows with columns renamed to their staging names."""
    return staging.standardize(InputTables(spark, data_dir).bronze, "record_id")


def valid_flight_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging candidates: bronze rows with both departure and arrival airport codes."""
    valid_df = staging.filter_valid_rows(InputTables(spark, data_dir).bronze)
    return valid_df.select(
        "record_id", "flight_id", "dep_iata", "dep_icao", "arr_iata", "arr_icao"
    )


def latest_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid bronze row per flight, with the timestamps used to rank it."""
    latest_df = staging.get_latest_valid_rows(InputTables(spark, data_dir).bronze)
    return latest_df.select(*batches.OPERATION_KEY, "data_retrieved_at", "record_id")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and publish staging as a table, for sessions that read it repeatedly."""
    warehouse = Warehouse.trial(spark)
    warehouse.table("staging", "stored_flights").overwrite(
        _build_staging(spark, data_dir)
    )
    warehouse.publish_table("staging", "stored_flights")
    return warehouse.published("staging", "stored_flights")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's surrogate key in the fact table, with its source columns."""
    return _select_fact_columns(
        spark, data_dir, "departure_scheduled_time", "flight_key"
    )


def scheduled_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled times and scheduled duration in hours."""
    time_columns = ("departure_scheduled_time", "arrival_scheduled_time")
    return _select_fact_columns(
        spark, data_dir, *time_columns, "scheduled_flight_duration_hours"
    )


def departure_delay_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual departure times and the delay in minutes."""
    time_columns = ("departure_scheduled_time", "departure_actual_time")
    return _select_fact_columns(
        spark, data_dir, *time_columns, "departure_delay_minutes_actual"
    )


def arrival_delay_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual arrival times and the delay in minutes."""
    time_columns = ("arrival_scheduled_time", "arrival_actual_time")
    return _select_fact_columns(
        spark, data_dir, *time_columns, "arrival_delay_minutes_actual"
    )


def status_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights in the fact table by status and status description."""
    status_columns = ("flight_status", "flight_status_description")
    return (
        _select_fact_columns(spark, data_dir, *status_columns)
        .groupBy(*status_columns)
        .agg(F.count("*").alias("flights"))
    )


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's retrieval, bronze ingestion and fact table load timestamps."""
    return _select_fact_columns(
        spark,
        data_dir,
        "data_retrieved_at",
        "record_ingested_at",
        "fact_table_loaded_at",
    )


def identified_airline_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that feed the airline dimension, with their airline attributes."""
    flights_df = marts.filter_identified_airlines(_build_staging(spark, data_dir))
    return flights_df.select("flight_id", *marts.AIRLINE_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's distinct variants, the candidates for its dimension row."""
    return identified_airline_filter(spark, data_dir).drop("flight_id").distinct()


def canonical_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical variant for each airline code."""
    return marts.dim_airlines(_build_staging(spark, data_dir)).select(
        *marts.AIRLINE_COLUMNS
    )


def airport_role_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot flights into the departure and arrival rows that feed the airport dimension."""
    return marts.unpivot_airports(_build_staging(spark, data_dir))


def airport_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of departure and arrival airports, deduplicated within each role."""
    return airport_role_projection(spark, data_dir).drop("flight_id").distinct()


def airport_roles_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated roles for each airport code and name."""
    return marts.dim_airports(_build_staging(spark, data_dir)).select(
        *_AIRPORT_KEY, "airport_roles"
    )


def airport_appearance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of roles (one or two) for each airport code and name."""
    return marts.dim_airports(_build_staging(spark, data_dir)).select(
        *_AIRPORT_KEY, "appearance_count"
    )


def airports_by_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort airports by appearance count, listing those with both roles first."""
    return marts.sort_by_appearance_count(airport_appearance_count(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four not-null tests on all bronze rows, for comparison with the staging results."""
    standardized_df = staging.standardize(InputTables(spark, data_dir).bronze)
    return check_columns(standardized_df, not_null=model_tests.REQUIRED_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness test on all bronze rows, for comparison with the staging result."""
    return check_columns(InputTables(spark, data_dir).bronze, unique="flight_id")


def save_run_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high watermark that is saved once all recorded responses are loaded."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    warehouse.markers.overwrite(inputs.markers)
    run_log.save_marker(
        warehouse, inputs.responses.agg(F.max("retrieved_at")).first()[0]
    )
    return run_log.parse_watermarks(warehouse.markers.read()).select(
        "run_id", "marked_at"
    )
