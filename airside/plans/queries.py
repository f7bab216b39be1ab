"""End-to-end pipeline runs on a data directory, writing to a temporary warehouse by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.functions.times import timestamp_ntz_literal
from airside.ingest.bronze import POLL_LINEAGE, create_bronze, load_bronze
from airside.ingest.incoming import from_responses
from airside.models.marts import fct_flights
from airside.models.staging import stg_flights
from airside.plans import elt, maintenance
from airside.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from airside.sources.client import FeedOptions, Transport, from_recording
from airside.sources.feed import REPLAY_OPTIONS
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from airside.sources.tables import create_empty_df
from airside.sources.warehouse import Warehouse


def elt_full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load saved responses into bronze, rebuild and test the models, and return the fact table."""
    inputs = InputTables(spark, data_dir)
    fact_df = elt.run(
        inputs.responses, Warehouse.at(spark, warehouse_dir), inputs.bronze
    )
    return (
        fct_flights(stg_flights(create_empty_df(spark, BRONZE_SCHEMA)))
        if fact_df is None
        else fact_df
    )


def resume_from_marker(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load polls after the run marker; return bronze with the old and new markers."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    create_bronze(warehouse, inputs.bronze)
    if not warehouse.markers.exists():
        warehouse.markers.overwrite(inputs.markers)
    markers = elt.resume(inputs.responses, warehouse)
    return (
        warehouse.bronze.read()
        .selectExpr(
            "if(batch_id IS NULL, 'stored', 'new') AS origin",
            "coalesce(batch_id || ':' || record_seq, record_id) AS source_id",
            "flight_id",
            "data_retrieved_at",
            "dep_iata",
            "arr_iata",
            "dep_scheduled",
            "arr_scheduled",
            "dep_delay",
            "flight_status",
        )
        .withColumns(
            {
                "old_marker": timestamp_ntz_literal(markers.old),
                "new_marker": timestamp_ntz_literal(markers.new),
            }
        )
    )


def maintain_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the backfill, upsert and history jobs on one warehouse; return a per-flight summary."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    create_bronze(warehouse, inputs.bronze)
    return maintenance.maintain(warehouse, inputs.records, inputs.reports)


def fetch_live_feed(
    spark: SparkSession,
    data_dir: str,
    options: FeedOptions = REPLAY_OPTIONS,
    transport: Transport = from_recording,
) -> DataFrame:
    """Poll the API, store the raw responses, load their records and return the inserted rows.

    The record limit is only a request parameter; every returned record is loaded. By default,
    saved responses are replayed. To call the live API, pass its options and ``over_http``;
    ``python -m airside poll`` does this for a single poll.
    """
    warehouse = Warehouse.trial(spark)
    responses_df = elt.land_responses(
        InputTables(spark, data_dir).responses, warehouse, options, transport
    )
    with scratch_space(spark) as scratch:
        load_result = load_bronze(warehouse, from_responses(responses_df, scratch))
    return load_result.inserted.selectExpr(*POLL_LINEAGE, *BRONZE_COLUMNS)
