"""Maintenance jobs for a persistent warehouse.

Each job can run independently, continues from the tables written by previous runs, and adds no
rows when rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ingest import incoming, raw_json
from airside.ingest.batches import FLIGHT_KEY, STRICT_RULES, LoadRules
from airside.ingest.bronze import LoadResult, every_stored_row, load_bronze
from airside.models import history, legs
from airside.models.build import publish_bronze_views
from airside.models.marts import fct_flights
from airside.models.staging import stg_flights
from airside.operators.parallel import run_concurrently
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse

FACT_TABLE = "fct_flights"
SNAPSHOTS_TABLE = "flight_snapshots"
STATUS_HISTORY_TABLE = "flight_status_history"
LEGS_TABLE = "fct_flight_legs"


def upsert_records(
    warehouse: Warehouse,
    records_df: DataFrame,
    key: Sequence[str] = FLIGHT_KEY,
    rules: LoadRules = STRICT_RULES,
) -> LoadResult:
    """Upsert batches of decoded records, each replacing all existing rows with matching keys."""
    with scratch_space(warehouse.spark) as scratch:
        load_result = load_bronze(
            warehouse, incoming.from_records(records_df, scratch, rules), key
        )
    publish_bronze_views(warehouse)
    return load_result


def backfill_bronze(warehouse: Warehouse, reports_df: DataFrame) -> LoadResult:
    """Backfill flights missing from bronze, using each one's latest accepted archive batch."""
    with scratch_space(warehouse.spark) as scratch:
        archived = incoming.from_archive(reports_df, scratch)
        load_result = load_bronze(warehouse, archived, protect=every_stored_row)
    publish_bronze_views(warehouse)
    return load_result


def fill_aircraft_codes(warehouse: Warehouse) -> None:
    """Backfill bronze's ``aircraft_icao``, which loads never set, from each row's raw JSON."""
    raw_json.backfill_column(warehouse, "aircraft_icao", "aircraft", "icao")
    publish_bronze_views(warehouse)


def merge_fact(warehouse: Warehouse) -> None:
    """Upsert flights loaded since the last merge into the fact table; the first run loads all.

    Nothing is deleted, so a flight whose new rows are all invalid keeps its fact row.
    """
    fact_table = warehouse.table("marts", FACT_TABLE)
    bronze_version = warehouse.bronze.version()
    updates_df = fct_flights(
        stg_flights(warehouse.bronze.changed_since(fact_table.progress(), FLIGHT_KEY))
    )
    if not fact_table.exists():
        fact_table.overwrite(updates_df, bronze_version)
    elif fact_table.progress() != bronze_version:
        fact_table.upsert(updates_df, FLIGHT_KEY, bronze_version)
    warehouse.publish_table("marts", FACT_TABLE, updates_df.columns)


def take_snapshot(warehouse: Warehouse) -> None:
    """Add a new version for each flight that is new or has changed since the last snapshot."""
    staging_df = stg_flights(warehouse.bronze.read())
    history.merge_snapshot(warehouse.table("marts", SNAPSHOTS_TABLE), staging_df)
    warehouse.publish_table("marts", SNAPSHOTS_TABLE)


def rebuild_status_history(warehouse: Warehouse, reports_df: DataFrame) -> None:
    """Rebuild each leg's version history, with validity periods, from all its reports."""
    warehouse.table("marts", STATUS_HISTORY_TABLE).overwrite(
        history.status_history(reports_df)
    )
    warehouse.publish_table("marts", STATUS_HISTORY_TABLE)


def refresh_legs(
    warehouse: Warehouse, reports_df: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the given date partitions (default: all) of the leg fact table and return it."""
    return legs.refresh_flight_legs(
        reports_df, warehouse.path("marts", LEGS_TABLE), dates
    )


def maintain(
    warehouse: Warehouse, records_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Backfill bronze, upsert the records, and refresh the fact, snapshot and leg tables.

    Missing fact and snapshot tables are created before the load, so that the load is captured as a
    change. Returns an overview of the resulting tables for each flight in bronze.
    """
    backfill_bronze(warehouse, reports_df)
    fill_aircraft_codes(warehouse)
    merge_jobs = {
        FACT_TABLE: partial(merge_fact, warehouse),
        SNAPSHOTS_TABLE: partial(take_snapshot, warehouse),
    }
    missing_tables = [
        name for name in merge_jobs if not warehouse.table("marts", name).exists()
    ]
    run_concurrently(warehouse.spark, *(merge_jobs[name] for name in missing_tables))
    upsert_records(warehouse, records_df)
    run_concurrently(warehouse.spark, *merge_jobs.values())
    return _build_flight_overview(warehouse, refresh_legs(warehouse, reports_df))


def _build_flight_overview(warehouse: Warehouse, legs_df: DataFrame) -> DataFrame:
    def aggregate_by_flight(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy("flight_id").agg(*map(F.expr, aggregates))

    fact_columns = ("flight_key", "aircraft_icao", "flight_status", "data_retrieved_at")
    version_stats_df = aggregate_by_flight(
        warehouse.table("marts", SNAPSHOTS_TABLE).read(),
        "count(*) AS versions",
        "max(valid_from) FILTER (WHERE is_current) AS valid_from",
    )
    leg_counts_df = aggregate_by_flight(
        legs_df.selectExpr("flight_iata AS flight_id"), "count(*) AS legs"
    )
    return (
        aggregate_by_flight(warehouse.bronze.read(), "count(*) AS bronze_rows")
        .join(version_stats_df, "flight_id", "left")
        .join(leg_counts_df, "flight_id", "left")
        .join(warehouse.table("marts", FACT_TABLE).read(), "flight_id", "left")
        .fillna({"versions": 0, "legs": 0})
        .select(
            "flight_id", "bronze_rows", "versions", "legs", *fact_columns, "valid_from"
        )
    )
