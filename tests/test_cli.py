"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import uuid
from functools import partial

import pytest
from pyspark.sql.types import StructType

from airside import cli
from airside.plans import elt
from airside.schemas import RESPONSES_SCHEMA
from airside.sources.client import from_recording
from airside.sources.inputs import INPUT_SCHEMAS
from airside.sources.partitioned import PartitionedTable
from airside.sources.tables import Table
from tests.builders import (
    EdgeCaseGenerator,
    at,
    write_data_folder,
    assign_report_ids,
    record,
    make_response,
)


@pytest.fixture
def airside(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args, exit_code=0):
        assert cli.main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def prefix():
    return f"cli_{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def place(tmp_path, prefix):
    return ["--warehouse", tmp_path / "warehouse", "--schema-prefix", prefix]


def test_load_build_test_query_and_export(spark, airside, tmp_path, place, prefix):
    responses = [
        make_response(1, record("A1"), record("A2", departure={"icao": "LPVR"}))
    ]
    responses_path = (
        f"{write_data_folder(tmp_path, api_responses=responses)}/api_responses.parquet"
    )
    with pytest.raises(SystemExit, match="No table has been written"):
        airside("build", *place)
    airside("resume", *place, "--responses", responses_path)
    assert "dim_airports" in airside("build", *place, "--select", "dim_airports")
    airside("run", *place, "--responses", responses_path)
    airside("stream", *place, "--responses", responses_path, "--bronze-only")

    assert "departure_airport_iata" in airside("test", *place)
    airside("test", *place, "--strict", exit_code=1)
    from_clause = (
        f"{prefix}marts.fct_flights JOIN {prefix}bronze.flights USING (flight_id)"
    )
    assert "|2 " in airside("sql", *place, f"SELECT count(*) FROM {from_clause}")
    assert "loaded" in airside(
        "sql", *place, f"SELECT outcome FROM {prefix}runs.load_log"
    )
    assert "bronze/flights" not in airside("obsolete", *place)
    airside("compact", *place, "bronze", "flights")
    assert "bronze/flights/00000001-upsert" in airside("obsolete", *place)
    export_path = airside("export", *place, tmp_path / "exports").strip()
    assert spark.read.parquet(export_path).count() == 2


def test_poll_requires_access_key_and_loads_full_response(
    spark, airside, place, prefix, monkeypatch
):
    args = ["poll", *place, "--endpoint", "https://feed.invalid"]
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        airside(*args)

    # Use a dummy access key and replay recorded responses instead of calling the API.
    monkeypatch.setenv(cli.ACCESS_KEY_VARIABLE, "made-up-key-for-the-test")
    unauthorized_df = spark.createDataFrame(
        [make_response(1, status=401)], RESPONSES_SCHEMA
    )
    monkeypatch.setattr(cli, "poll_now", lambda _: unauthorized_df)
    replay = partial(elt.land_responses, transport=from_recording)
    monkeypatch.setattr(elt, "land_responses", replay)
    airside(*args, exit_code=1)

    large_responses = [make_response(2, *(record(f"A{n}") for n in range(130)))]
    monkeypatch.setattr(
        cli,
        "poll_now",
        lambda _: spark.createDataFrame(large_responses, RESPONSES_SCHEMA),
    )
    airside(*args)
    assert spark.table(f"{prefix}bronze.flights").count() == 130


def test_rerunning_maintenance_jobs_adds_no_rows(spark, airside, tmp_path, place):
    data_dir = write_data_folder(
        tmp_path / "data", **EdgeCaseGenerator(seed=8).tables()
    )
    warehouse_root = str(place[1])
    input_paths = {name: f"{data_dir}/{name}.parquet" for name in INPUT_SCHEMAS}
    records_args = ["--records", input_paths["flight_records"]]
    archive_args = [
        "--responses",
        input_paths["api_responses"],
        "--initial",
        input_paths["flight_reports"],
    ]
    jobs = [
        (["archive", *archive_args], "bronze/reports"),
        (["backfill", "--initial", input_paths["bronze_flights"]], "bronze/flights"),
        (["fill"], "bronze/flights"),
        (["upsert", *records_args], "bronze/flights"),
        (["merge"], "marts/fct_flights"),
        (["snapshot"], "marts/flight_snapshots"),
        (["history"], "marts/flight_status_history"),
        (["legs", "--dates", "2025-03-08"], "marts/fct_flight_legs"),
    ]

    def count_rows(table):
        if table.endswith("legs"):
            schema = (
                StructType().add("flight_date", "date").add("flight_iata", "string")
            )
            return (
                PartitionedTable(
                    spark, f"{warehouse_root}/{table}", schema, "flight_date"
                )
                .read()
                .count()
            )
        return Table(spark, f"{warehouse_root}/{table}").read().count()

    with pytest.raises(SystemExit, match="no archive"):
        airside("legs", *place)
    for (command, *options), table in jobs:
        airside(command, *place, *options)
        count_before = count_rows(table)
        output = airside(command, *place, *options)
        assert 0 < count_before == count_rows(table)
        assert command not in ("archive", "backfill") or output == "0\n"
    assert "bronze_rows" in airside("maintain", *place, *records_args)
    assert "Tail mark" in airside("dictionary", *place)


def test_live_tables_and_named_queries(spark, airside, tmp_path, place, prefix):
    leg = {
        "flight_iata": "A1",
        "dep_scheduled": at("10:00"),
        "dep_iata": "LIS",
        "arr_iata": "OPO",
    }
    data_dir = write_data_folder(tmp_path, flight_reports=assign_report_ids([leg]))
    airside(
        "live",
        "latest_flights",
        *place,
        "--reports",
        f"{data_dir}/flight_reports.parquet",
    )
    assert "A1" in airside("sql", *place, f"SELECT * FROM {prefix}live.latest_flights")

    assert "busiest_routes: The ten busiest routes" in airside("list")
    airside(
        "query", "busiest_routes", "--data", data_dir, "--output", tmp_path / "routes"
    )
    assert spark.read.parquet(str(tmp_path / "routes")).first().legs == 1
