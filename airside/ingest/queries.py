"""Ingestion jobs over the tables in a data directory. Jobs that write use a trial warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.ingest import archive, audits, incoming, raw_json
from airside.ingest.batches import (
    FLIGHT_KEY,
    LENIENT_RULES,
    OPERATION_KEY,
    STRICT_RULES,
    LoadRules,
    build_candidates,
)
from airside.ingest.bronze import (
    POLL_LINEAGE,
    create_bronze,
    export_bronze,
    load_bronze,
    query_bronze,
)
from airside.ingest.responses import fetch_polls, parse_records
from airside.ingest.run_log import log_batches
from airside.schemas import BRONZE_COLUMNS, FEED_COLUMNS, REPORTS_SCHEMA
from airside.sources.client import FeedOptions, from_recording
from airside.sources.feed import REPLAY_OPTIONS
from airside.sources.inputs import InputTables
from airside.sources.scratch import new_scratch_path, scratch_space
from airside.sources.warehouse import Warehouse

# Lineage columns: whether a row existed before the load, and the ID of its source row or record.
_RECORD_LINEAGE = (
    "if(batch_id IS NULL, 'stored', 'new') AS origin",
    "coalesce(string(record_seq), record_id) AS source_id",
)

FLIGHTS_BY_AIRLINE_AND_STATUS = """
    SELECT airline_iata, flight_status,
           count(*) AS stored_rows,
           count(DISTINCT flight_id) AS flights,
           avg(dep_delay) AS avg_dep_delay,
           max(data_retrieved_at) AS last_retrieved_at
    FROM bronze_flights
    GROUP BY airline_iata, flight_status
"""


def fetch_flight_feed(
    spark: SparkSession, data_dir: str, options: FeedOptions = REPLAY_OPTIONS
) -> DataFrame:
    """Replay the saved responses through the feed client and return the records of every poll.

    Each failed request is stored with its status in ``runs/failed_requests``.
    """
    fetch_result = fetch_polls(
        InputTables(spark, data_dir).responses, options, from_recording
    )
    Warehouse.trial(spark).table("runs", "failed_requests").append(
        fetch_result.failures
    )
    parsed = parse_records(fetch_result.records, ["flight", "flight_status"])
    return parsed.selectExpr(
        "poll_id",
        "position",
        "retrieved_at",
        "flight.iata AS flight_iata",
        "flight_status",
        "record_json",
    )


def ingest_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze from raw responses and return it with each row's poll ID and position."""
    warehouse = Warehouse.trial(spark)
    with scratch_space(spark) as scratch:
        load_bronze(
            warehouse,
            incoming.from_responses(InputTables(spark, data_dir).responses, scratch),
        )
    return warehouse.bronze.read().selectExpr(*POLL_LINEAGE, *BRONZE_COLUMNS)


def _upsert_and_read_bronze(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str],
    rules: LoadRules = STRICT_RULES,
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    create_bronze(warehouse, inputs.bronze)
    with scratch_space(spark) as scratch:
        load_bronze(
            warehouse, incoming.from_records(inputs.records, scratch, rules), key
        )
    return warehouse.bronze.read()


def upsert_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert decoded batches into bronze, each replacing all rows with a matching flight key."""
    bronze = _upsert_and_read_bronze(spark, data_dir, FLIGHT_KEY)
    return bronze.selectExpr(*_RECORD_LINEAGE, *BRONZE_COLUMNS)


def lenient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with lenient rules: invalid values become null and ICAO-only flights are kept."""
    bronze = _upsert_and_read_bronze(spark, data_dir, FLIGHT_KEY, LENIENT_RULES)
    return bronze.selectExpr(*_RECORD_LINEAGE, *BRONZE_COLUMNS)


def upsert_by_flight_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on flight and scheduled times, so today's flight does not overwrite yesterday's."""
    return _upsert_and_read_bronze(spark, data_dir, OPERATION_KEY).selectExpr(
        *_RECORD_LINEAGE,
        *OPERATION_KEY,
        "data_retrieved_at",
        "dep_iata",
        "arr_iata",
        "dep_actual",
        "arr_actual",
        "dep_delay",
        "flight_status",
    )


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze from the full archive, as if every batch had been upserted in order."""
    warehouse = Warehouse.trial(spark)
    with scratch_space(spark) as scratch:
        load_bronze(
            warehouse,
            incoming.from_archive(InputTables(spark, data_dir).reports, scratch),
        )
    return warehouse.bronze.read().selectExpr(
        "record_seq AS report_id",
        "batch_id",
        "flight_id",
        "data_retrieved_at",
        *FEED_COLUMNS,
    )


def archive_polls(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append all records from polls not yet archived and return the full archive."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    archive.create_archive(warehouse, inputs.reports)
    archive.append_polls(warehouse, inputs.responses)
    return warehouse.archive.read().selectExpr(
        "if(position IS NULL, 'stored', 'new') AS origin",
        "coalesce(batch_id || ':' || position, string(report_id)) AS source_id",
        *REPORTS_SCHEMA.fieldNames(),
    )


def bronze_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bronze to a timestamped Parquet path and read the export back."""
    bronze = InputTables(spark, data_dir).bronze
    path = export_bronze(bronze, new_scratch_path(spark, "exports"))
    exported = spark.read.schema(bronze.schema).parquet(path)
    return exported.withColumn("export_name", F.lit(path.rpartition("/")[2]))


def bronze_sql(
    spark: SparkSession, data_dir: str, statement: str = FLIGHTS_BY_AIRLINE_AND_STATUS
) -> DataFrame:
    """Run a SQL query on ``bronze_flights``. Defaults to flights by airline and status."""
    return query_bronze(InputTables(spark, data_dir).bronze, statement)


def flatten_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each decoded record into typed columns, with a count of failed conversions."""
    records = InputTables(spark, data_dir).records.dropDuplicates(["record_seq"])
    return incoming.flatten_decoded_records(records).drop("raw_json")


def assign_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flight ID assigned to each incoming record and which records the load drops."""
    return audits.audit_flight_ids(InputTables(spark, data_dir).records)


def bronze_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming batch against bronze's not-null and unique constraints."""
    return audits.check_constraints(InputTables(spark, data_dir).records)


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming values that fail type conversion, so rejected batches can be repaired."""
    return audits.unconvertible_values(InputTables(spark, data_dir).records)


def replaced_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that incoming batches replace, flagging those that were newer."""
    inputs = InputTables(spark, data_dir)
    return audits.find_replaced_rows(inputs.bronze, inputs.records)


def poll_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each poll's outcome and record counts, and return the stored log."""
    flattened = incoming.flatten_responses(InputTables(spark, data_dir).responses)
    validation_results = incoming.validate_incoming_batches(build_candidates(flattened))
    run_log = log_batches(Warehouse.trial(spark), validation_results).read()
    return run_log.selectExpr(
        "batch_id AS poll_id",
        "retrieved_at",
        "http_status",
        "outcome",
        "records_fetched",
        "records_unkeyed",
        "rows_ingested",
    )


def raw_json_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed keys not mapped to a bronze column, with counts and first and last seen times."""
    return raw_json.find_unknown_keys(InputTables(spark, data_dir).bronze)


def raw_json_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``aircraft_icao``, which the load never sets, from each stored row's raw JSON."""
    warehouse = Warehouse.trial(spark)
    create_bronze(warehouse, InputTables(spark, data_dir).bronze)
    backfilled = raw_json.backfill_column(
        warehouse, "aircraft_icao", "aircraft", "icao"
    )
    return backfilled.select(
        "record_id", "flight_id", "aircraft_iata", "aircraft_icao", "was_filled"
    )
