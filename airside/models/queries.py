"""Model builds over the tables in a data directory. Each writes to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.ingest.bronze import LoadResult, create_bronze, load_bronze, publish_bronze
from airside.ingest.incoming import from_records
from airside.models import airports, build, dictionary, history, legs, marts, staging
from airside.sources.inputs import InputTables
from airside.sources.scratch import materialize, scratch_space
from airside.sources.warehouse import Warehouse


def _build(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    build.build_models(
        warehouse, names, build.BronzeSource.of_inputs(InputTables(spark, data_dir))
    )
    return warehouse


def _model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build.read_model(_build(spark, data_dir, name), name)


def _upsert_records(warehouse: Warehouse, inputs: InputTables) -> LoadResult:
    create_bronze(warehouse, inputs.bronze)
    with scratch_space(warehouse.spark) as scratch:
        return load_bronze(warehouse, from_records(inputs.records, scratch))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the three marts, and describe the published models."""
    return build.describe_models(_build(spark, data_dir, *build.MODELS))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze and the models with descriptions, and return the data dictionary."""
    warehouse = _build(spark, data_dir, *build.MODELS)
    publish_bronze(
        warehouse, build.BronzeSource.of_inputs(InputTables(spark, data_dir)).statement
    )
    return dictionary.data_dictionary(warehouse)


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view: the latest valid bronze row for each flight."""
    return _model(spark, data_dir, "stg_flights")


def fct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: each flight's key, duration, delays and status label."""
    return _model(spark, data_dir, "fct_flights")


def dim_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the airline dimension: one id, ICAO code and name per IATA code."""
    return _model(spark, data_dir, "dim_airlines")


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the airport dimension, listing airports with departures and arrivals first."""
    return marts.sort_by_appearance_count(_model(spark, data_dir, "dim_airports"))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows excluded from staging, with quality flags and a rejection reason."""
    return staging.staging_rejects(InputTables(spark, data_dir).bronze)


def incremental_fct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, load the pending batches, and merge only the affected flights."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    fact_table = warehouse.table("marts", "fct_flights")
    fact_table.overwrite(marts.fct_flights(staging.stg_flights(inputs.bronze)))
    merged_df = history.merge_into_fact(
        fact_table, _upsert_records(warehouse, inputs).inserted
    )
    return merged_df.select("flight_id", "merge_action", *marts.FACT_SUMMARY_COLUMNS)


def flight_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot staging before and after loading the pending batches; return all versions."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    snapshot_table = warehouse.table("marts", "flight_snapshots")
    history.merge_snapshot(snapshot_table, staging.stg_flights(inputs.bronze))
    _upsert_records(warehouse, inputs)
    history.merge_snapshot(snapshot_table, staging.stg_flights(warehouse.bronze.read()))
    return snapshot_table.read()


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each leg's versions with their validity periods."""
    table = Warehouse.trial(spark).table("marts", "flight_status_history")
    return table.overwrite(history.status_history(InputTables(spark, data_dir).reports))


def fct_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flight leg fact table, covering all dates and partitioned by date."""
    path = Warehouse.trial(spark).path("marts", "fct_flight_legs")
    return legs.refresh_flight_legs(InputTables(spark, data_dir).reports, path)


def canonical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per airport code with its most common name, so joins do not fan out."""
    return airports.canonical_airports(InputTables(spark, data_dir).reports)


def airport_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing airport IATA codes in staging from the archive's ICAO-to-IATA mapping."""
    inputs = InputTables(spark, data_dir)
    # Materialize for reuse by departures and arrivals, and so Spark can decide whether to broadcast.
    code_lookup_df = materialize(airports.iata_by_icao(inputs.reports))
    return airports.repair_airport_codes(
        staging.stg_flights(inputs.bronze), code_lookup_df
    )
