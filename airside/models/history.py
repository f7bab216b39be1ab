"""Incremental and history models: the incremental fact, SCD Type 2 snapshot and status history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.models.legs import LEG_KEY, group_reports_by_leg
from airside.models.marts import fct_flights
from airside.models.staging import stg_flights
from airside.operators.ordered import following, group_size, previous, rows_before
from airside.sources.tables import Table

# A change in any of these staging columns opens a new version in the snapshot.
TRACKED_COLUMNS = (
    "flight_status",
    "departure_scheduled_time",
    "dep_gate",
    "aircraft_registration",
)


def merge_into_fact(fact: Table, new_bronze_rows: DataFrame) -> DataFrame:
    """Upsert flights from newly inserted bronze rows into the fact table.

    Only those flights are staged and written. Nothing is deleted, so a flight whose new rows are
    all invalid keeps its existing fact row. Returns the full table with a ``merge_action`` column.
    """
    existing_keys = fact.read().selectExpr("flight_id", "true AS was_known")
    upserted = fact.upsert(fct_flights(stg_flights(new_bronze_rows)), ["flight_id"])
    actions = upserted.join(existing_keys, "flight_id", "left").selectExpr(
        "flight_id", "if(was_known, 'updated', 'inserted') AS merge_action"
    )
    return (
        fact.read().join(actions, "flight_id", "left").fillna({"merge_action": "kept"})
    )


def merge_snapshot(
    history: Table, staging: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> None:
    """Merge a staging snapshot into an SCD Type 2 table with one row per flight and version.

    A new flight starts at version 1. For an existing flight, the current version is closed and a
    new one opened if the incoming row was retrieved later and a tracked column differs. Only newly
    opened and closed versions are written.
    """
    snapshot = staging.select(
        "flight_id",
        F.struct(*tracked_columns).alias("new"),
        F.col("data_retrieved_at").alias("seen_at"),
    )
    if not history.exists():
        initial_version = "struct(1 AS version, new AS state, seen_at AS valid_from, NULL AS valid_to)"
        history.overwrite(_explode_versions(snapshot, initial_version))
        return

    current = (
        history.read()
        .where("is_current")
        .select(
            "flight_id",
            "version",
            F.struct(*tracked_columns).alias("old"),
            "valid_from",
        )
    )
    is_newer = "coalesce(seen_at > valid_from, seen_at IS NOT NULL)"
    changes = snapshot.join(current, "flight_id", "left").where(
        f"version IS NULL OR ({is_newer} AND NOT old <=> new)"
    )
    closed_version = "struct(version, old AS state, valid_from, seen_at AS valid_to)"
    new_version = """struct(coalesce(version, 0) + 1 AS version, new AS state,
                       seen_at AS valid_from, NULL AS valid_to)"""
    history.upsert(
        _explode_versions(changes, closed_version, new_version),
        ["flight_id", "version"],
    )


def _explode_versions(flights: DataFrame, *version_exprs: str) -> DataFrame:
    return (
        flights.selectExpr("flight_id", f"inline(array({', '.join(version_exprs)}))")
        .where("version IS NOT NULL")
        .selectExpr(
            "flight_id",
            "version",
            "state.*",
            "valid_from",
            "CAST(valid_to AS TIMESTAMP_NTZ) AS valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def status_history(reports: DataFrame) -> DataFrame:
    """Build the versioned status history of each leg.

    Consecutive reports with the same status and estimated departure form one version.
    """
    state_columns = ("flight_status", "dep_estimated")
    versions = (
        group_reports_by_leg(reports, *state_columns)
        .scan(
            before=previous(*state_columns), position=rows_before(), total=group_size()
        )
        .where(~F.equal_null("before", F.struct(*state_columns)))
        .scan(
            earlier_versions=rows_before(),
            next=following("data_retrieved_at", "position"),
        )
    )
    return versions.rows.selectExpr(
        *LEG_KEY,
        "int(earlier_versions + 1) AS version",
        *state_columns,
        "data_retrieved_at AS valid_from",
        "next.data_retrieved_at AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(next.position, total) - position AS reports",
    )
