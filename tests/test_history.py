"""Tests for SCD Type 2 snapshots, fact table merges and partition overwrites."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from airside.models import history, legs, marts
from airside.models.staging import stg_flights
from airside.schemas import BRONZE_SCHEMA, REPORTS_SCHEMA
from tests.builders import at, assign_report_ids
from tests.compare import collect_sorted_rows


def bronze(spark, *rows):
    defaults = {"dep_iata": "LIS", "arr_iata": "OPO"}
    bronze_rows = [defaults | {"record_id": str(n)} | row for n, row in enumerate(rows)]
    return spark.createDataFrame(bronze_rows, BRONZE_SCHEMA).coalesce(1)


def test_snapshot_adds_version_only_for_newer_changed_rows(spark, warehouse):
    table = warehouse.table("marts", "flight_snapshots")

    def merge(**flights):
        rows = [
            {
                "flight_id": flight_id,
                "dep_gate": gate,
                "data_retrieved_at": time and at(time),
            }
            for flight_id, (gate, time) in flights.items()
        ]
        history.merge_snapshot(table, stg_flights(bronze(spark, *rows)))

    merge(
        moves=("1", "01:00"),
        stays=(None, "01:00"),
        undated=("1", None),
        gone=("1", "01:00"),
    )
    for _ in range(2):
        merge(
            moves=("2", "02:00"),
            stays=(None, "02:00"),
            undated=("2", "02:00"),
            new=("1", None),
        )
    merge(moves=("1", "03:00"), stays=("older", "00:30"))

    columns = (
        "flight_id",
        "version",
        "dep_gate",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert collect_sorted_rows(table.read(), *columns) == [
        ("gone", 1, "1", at("01:00"), None, True),
        ("moves", 1, "1", at("01:00"), at("02:00"), False),
        ("moves", 2, "2", at("02:00"), at("03:00"), False),
        ("moves", 3, "1", at("03:00"), None, True),
        ("new", 1, "1", None, None, True),
        ("stays", 1, None, at("01:00"), None, True),
        ("undated", 1, "1", None, at("02:00"), False),
        ("undated", 2, "2", at("02:00"), None, True),
    ]


def test_repeated_merge_into_fact_adds_no_rows(spark, warehouse):
    fact_table = warehouse.table("marts", "fct_flights")
    existing_df = bronze(spark, {"flight_id": "changed"}, {"flight_id": "spoiled"})
    fact_table.overwrite(marts.fct_flights(stg_flights(existing_df)))
    inserted_df = bronze(
        spark,
        {"flight_id": "changed", "dep_gate": "9"},
        {"flight_id": "spoiled", "dep_gate": "9", "dep_iata": None},
        {"flight_id": "new"},
    )
    columns = ("flight_id", "dep_gate", "merge_action")
    for new_flight_action in ("inserted", "updated"):
        assert collect_sorted_rows(
            history.merge_into_fact(fact_table, inserted_df), *columns
        ) == [
            ("changed", "9", "updated"),
            ("new", None, new_flight_action),
            ("spoiled", None, "kept"),
        ]


def test_overwriting_one_date_partition_leaves_others_unchanged(
    spark, tmp_path, capsys
):
    def make_reports_df(status):
        departure_times = ("2024-03-01T23:59", "2024-03-02T00:00")
        rows = [
            {"flight_iata": "A", "dep_scheduled": at(time), "flight_status": status}
            for time in departure_times
        ]
        return spark.createDataFrame(assign_report_ids(rows), REPORTS_SCHEMA)

    path = str(tmp_path / "legs")
    legs.refresh_flight_legs(make_reports_df("scheduled"), path)
    legs_df = legs.refresh_flight_legs(
        make_reports_df("landed"), path, [date(2024, 3, 1)]
    )

    assert collect_sorted_rows(legs_df, "flight_date", "flight_status") == [
        (date(2024, 3, 1), "landed"),
        (date(2024, 3, 2), "scheduled"),
    ]
    assert {Path(file).parts[-3:-1] for file in legs_df.inputFiles()} == {
        ("write=2", "flight_date=2024-03-01"),
        ("write=1", "flight_date=2024-03-02"),
    }
    legs_df.where("flight_date = DATE '2024-03-01'").explain("formatted")
    assert "PartitionFilters: [isnotnull(flight_date" in capsys.readouterr().out


def test_empty_overwrite_clears_partition_and_marks_previous_version_obsolete(
    spark, warehouse
):
    days = [date(2024, 3, 1), date(2024, 3, 2)]
    rows = [{"flight_iata": "A", "dep_scheduled": at(f"{day}T10:00")} for day in days]
    reports_df = spark.createDataFrame(assign_report_ids(rows), REPORTS_SCHEMA)
    path = warehouse.path("marts", "fct_flight_legs")
    legs.refresh_flight_legs(reports_df, path)
    assert warehouse.obsolete_folders() == []

    legs_df = legs.refresh_flight_legs(reports_df.limit(0), path, days[:1])
    assert collect_sorted_rows(legs_df, "flight_date") == [(days[1],)]
    assert warehouse.obsolete_folders() == [f"{path}/write=1/flight_date=2024-03-01"]
    assert legs.refresh_flight_legs(reports_df.limit(0), path).collect() == []
