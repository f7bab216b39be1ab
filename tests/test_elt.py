"""End-to-end ELT tests on a small synthetic poll with hand-computed expected results."""

from __future__ import annotations

import json
import re
import uuid

import pytest

from airside.functions.times import utc_now
from airside.ingest.bronze import create_bronze, export_bronze, load_bronze
from airside.ingest.incoming import from_responses
from airside.ingest.run_log import get_high_watermark
from airside.models import build, marts, staging
from airside.models.refresh import refresh_models
from airside.plans import elt
from airside.schemas import BRONZE_COLUMNS, FEED_PATHS, RESPONSES_SCHEMA
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse
from tests.builders import (
    EdgeCaseGenerator,
    at,
    write_data_folder,
    record,
    make_response,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def end(code, name, scheduled=None, actual=None):
    times = {"scheduled": scheduled, "actual": actual}
    timestamps = {
        key: f"{at(time).isoformat()}+00:00" for key, time in times.items() if time
    }
    return {"iata": code, "airport": name} | timestamps


FIRST_POLL = make_response(
    1,
    record(
        "TP1",
        flight_status="landed",
        airline={"id": 1, "iata": "TP", "icao": "TAP", "name": "Alpha Air"},
        departure=end("LIS", "Lisbon", "10:00", "10:12:30") | {"delay": 12},
        arrival=end("OPO", "Porto", "11:15", "11:10"),
    ),
    record(
        "TP2",
        flight_status="scheduled",
        airline={"iata": "TP"},
        aircraft="n/a",
        extra=1,
        departure=end("OPO", "Porto", "23:30"),
        arrival=end("FNC", "Funchal", "2024-03-02T01:00"),
    ),
    record(icao="TAP3", flight_status="active"),
    record("XX4", departure=None),
    record(
        "ZZ5",
        flight_status="diverted",
        airline={"id": 7, "name": "Zulu"},
        departure={"icao": "LPVR"},
        arrival=end("LIS", "Lisboa"),
    ),
    record(
        "YY6",
        flight_status="cancelled",
        airline={"id": 8, "name": "Yankee"},
        departure=end("LIS", "Lisbon", "08:00"),
        arrival=end("PDL", "Ponta Delgada", "07:30"),
    ),
)
MONDAY = {"leaves": "2024-03-04T10:00Z", "lands": "2024-03-04T11:00Z"}
TUESDAY = {"leaves": "2024-03-05T10:00Z", "lands": "2024-03-05T11:00Z"}


def make_responses_df(spark, *responses):
    return spark.createDataFrame(list(responses), RESPONSES_SCHEMA).coalesce(1)


def load(warehouse, *responses):
    with scratch_space(warehouse.spark) as scratch:
        return load_bronze(
            warehouse,
            from_responses(make_responses_df(warehouse.spark, *responses), scratch),
        )


@pytest.fixture(scope="module")
def first_run(spark):
    warehouse = Warehouse.trial(spark)
    started_at = utc_now()
    elt.run(make_responses_df(spark, FIRST_POLL), warehouse)
    return warehouse, started_at, utc_now()


def test_builds_fact_table(first_run):
    fact_df = build.read_model(first_run[0], "fct_flights")
    assert len(fact_df.columns) == 37
    assert collect_sorted_rows(
        fact_df, "flight_id", "flight_key", *marts.FACT_SUMMARY_COLUMNS[5:9]
    ) == [
        ("TP1", "46cac3b6b912edce4c9283dfd99a1a5e", 1.25, 12.5, -5.0, "Landed"),
        ("TP2", "01dec70b1d0bf2f38d2b118f5643ccbb", 1.5, None, None, "Scheduled"),
        ("YY6", "c3dbdb320eed2c100bd110e371e56efc", -0.5, None, None, "Cancelled"),
        ("ZZ5", "e566cc00d913178b82adddbfa71a48d5", None, None, None, "diverted"),
    ]


def test_builds_dimension_tables(first_run):
    airlines_df = build.read_model(first_run[0], "dim_airlines")
    airports_df = build.read_model(first_run[0], "dim_airports")
    assert collect_sorted_rows(airlines_df.drop("dim_loaded_at")) == [
        (1, "TP", "TAP", "Alpha Air"),
        (8, None, None, "Yankee"),
    ]
    assert [
        tuple(row)[:4] for row in marts.sort_by_appearance_count(airports_df).collect()
    ] == [
        ("OPO", "Porto", "arrival, departure", 2),
        ("FNC", "Funchal", "arrival", 1),
        ("LIS", "Lisboa", "arrival", 1),
        ("LIS", "Lisbon", "departure", 1),
        ("PDL", "Ponta Delgada", "arrival", 1),
    ]


def test_failed_data_quality_check_does_not_abort_run(first_run):
    warehouse = first_run[0]
    report_df = warehouse.table("runs", "quality_report").read()
    assert report_df.count() == 5
    assert collect_sorted_rows(report_df.where("NOT passed")) == [
        ("not_null", "departure_airport_iata", 1, False)
    ]
    assert get_high_watermark(warehouse.markers.read()) == FIRST_POLL["retrieved_at"]


def test_record_ids_are_unique_and_audit_timestamps_are_ordered(first_run):
    warehouse, started_at, ended_at = first_run
    bronze_df = warehouse.published("bronze", "flights")
    assert bronze_df.columns == BRONZE_COLUMNS
    assert (
        len(
            {
                uuid.UUID(record_id)
                for (record_id,) in collect_sorted_rows(bronze_df, "record_id")
            }
        )
        == 5
    )
    ((ingested_at,),) = set(collect_sorted_rows(bronze_df, "ingested_at"))
    mart_dfs = [build.read_model(warehouse, name) for name in build.MARTS]
    (built_at,) = {row[-1] for df in mart_dfs for row in df.collect()}
    assert started_at <= ingested_at <= built_at <= ended_at


def test_staging_view_matches_staging_function(first_run):
    view_df = build.read_model(first_run[0], "stg_flights")
    expected_df = staging.stg_flights(first_run[0].bronze.read())
    assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_maps_fields_to_columns_and_preserves_raw_json(warehouse):
    payload = {"aircraft": {"icao": "unused"}, "live": {"speed": 1.5}}
    expected = {}
    for n, (column, path) in enumerate(FEED_PATHS.items()):
        if re.search("(scheduled|estimated|actual|updated)$", column):
            expected[column] = at(f"10:{n:02d}")
        else:
            expected[column] = n if column.endswith(("_id", "_delay")) else f"0{n}"
        section, _, field = path.rpartition(".")
        (payload.setdefault(section, {}) if section else payload)[field] = str(
            expected[column]
        )

    (row,) = load(warehouse, make_response(1, payload)).inserted.collect()
    assert {column: row[column] for column in expected} == expected
    assert (row.aircraft_icao, row.api_call_id, json.loads(row.raw_json)) == (
        None,
        None,
        payload,
    )


def test_later_polls_upsert_rows_and_invalid_batches_are_rejected(warehouse, caplog):
    create_bronze(warehouse)
    load(warehouse, make_response(1, *(record(code, **MONDAY) for code in "ABCDEF")))
    same_instants = {"leaves": "2024-03-04 12:00:00+02:00", "lands": "2024-03-04T11:00"}
    result = load(
        warehouse,
        make_response(2, record("A", **TUESDAY)),
        make_response(3, record("B", **MONDAY), record("B", **TUESDAY)),
        make_response(
            4, record("C", **MONDAY), record("C", **same_instants), record("NEW")
        ),
        make_response(
            5, record("D"), record("D"), record(icao="DROPPED", leaves="soon")
        ),
        make_response(6, record("E", leaves="soon"), record("NEW")),
        make_response(7, record(icao="ICAO"), record()),
        make_response(8, record()),
    )
    assert result.row_count == 6 and "Rejected 2 batches" in caplog.text
    assert collect_sorted_rows(warehouse.bronze.read(), "flight_id", "batch_id") == [
        *[("A", 2), ("B", 3), ("B", 3), ("C", 1)],
        *[("D", 5), ("D", 5), ("E", 1), ("F", 1), ("ICAO", 7)],
    ]
    not_loaded_df = (
        warehouse.table("runs", "load_log").read().where("outcome != 'loaded'")
    )
    outcomes = dict(collect_sorted_rows(not_loaded_df, "batch_id", "outcome"))
    assert outcomes == {4: "rejected", 6: "rejected", 8: "no_keys"}


def test_polls_without_records_write_nothing(spark, warehouse, tmp_path):
    responses_df = make_responses_df(
        spark,
        make_response(1),
        make_response(2, body="{}"),
        make_response(3, record("A"), status=500),
    )
    assert elt.run(responses_df, warehouse) is None
    assert not (tmp_path / "warehouse").exists()


def test_run_completes_when_records_have_no_keys(spark, warehouse):
    assert elt.run(
        make_responses_df(spark, make_response(1, record())), warehouse
    ).isEmpty()
    assert get_high_watermark(warehouse.markers.read()) == at("01:00")


def test_incremental_runs_match_full_run_and_are_idempotent(spark, warehouse, tmp_path):
    inputs = InputTables(
        spark,
        write_data_folder(tmp_path / "data", **EdgeCaseGenerator(seed=2).tables()),
    )
    for predicate in ("poll_id < 30", "poll_id >= 30"):
        fact_df = elt.run(inputs.responses.where(predicate), warehouse, inputs.bronze)
    assert_matches_sql(fact_df, "elt_full_run", inputs.folder)
    assert_matches_sql(
        elt.run(inputs.responses, warehouse), "elt_full_run", inputs.folder
    )
    load_log_df = warehouse.table("runs", "load_log").read()
    assert load_log_df.count() == inputs.responses.select("poll_id").distinct().count()


def test_failed_build_preserves_existing_table_and_high_watermark(
    spark, warehouse, monkeypatch
):
    elt.run(make_responses_df(spark, FIRST_POLL), warehouse)
    monkeypatch.setitem(
        build.MARTS,
        "fct_flights",
        lambda df, _: df.selectExpr("int(raise_error('x')) AS n"),
    )
    with pytest.raises(build.BuildError, match="fct_flights"):
        elt.run(
            make_responses_df(
                spark, make_response(2, record("NEW", airline={"iata": "NW"}))
            ),
            warehouse,
        )
    assert build.read_model(warehouse, "fct_flights").count() == 4
    assert build.read_model(warehouse, "dim_airlines").count() == 3
    assert get_high_watermark(warehouse.markers.read()) == FIRST_POLL["retrieved_at"]


def test_refresh_deletes_flight_with_no_remaining_valid_rows(warehouse):
    refresh_models(warehouse, load(warehouse, FIRST_POLL))
    refresh_models(
        warehouse, load(warehouse, make_response(2, record("YY6", arrival=None)))
    )
    assert warehouse.table("marts", "fct_flights").obsolete_folders() == []
    fact_df, airports_df = (
        build.read_model(warehouse, name) for name in ("fct_flights", "dim_airports")
    )
    assert collect_sorted_rows(fact_df, "flight_id") == [("TP1",), ("TP2",), ("ZZ5",)]
    assert ("PDL",) not in collect_sorted_rows(airports_df, "airport_iata")


def test_builds_only_selected_model(warehouse):
    load(warehouse, FIRST_POLL)
    build.build_models(warehouse, ["dim_airlines"])
    assert [
        name for name in build.MARTS if warehouse.table("marts", name).exists()
    ] == ["dim_airlines"]
    with pytest.raises(ValueError, match="dim_planes"):
        build.build_models(warehouse, ["dim_planes"])


def test_resume_recovers_from_failure_between_load_and_watermark_update(
    spark, warehouse, monkeypatch
):
    assert elt.resume(
        make_responses_df(spark, FIRST_POLL), warehouse
    ) == elt.RunMarkers(None, at("01:00"))
    responses_df = make_responses_df(
        spark, FIRST_POLL, make_response(2, record("NEW")), make_response(3, status=502)
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(elt, "save_marker", raise_interrupted)
        elt.resume(responses_df, warehouse)
    assert elt.resume(responses_df, warehouse) == elt.RunMarkers(
        at("01:00"), at("03:00")
    )
    bronze_rows = collect_sorted_rows(warehouse.bronze.read())
    assert len(bronze_rows) == warehouse.published("bronze", "flights").count() == 6
    assert elt.resume(responses_df, warehouse) == elt.RunMarkers(
        at("03:00"), at("03:00")
    )
    assert collect_sorted_rows(warehouse.bronze.read()) == bronze_rows


def test_exports_preserve_values_and_use_unique_paths(spark, first_run, tmp_path):
    bronze_df = first_run[0].bronze.read()
    paths = [
        export_bronze(bronze_df, str(tmp_path / "new" / "folder")) for _ in range(2)
    ]
    assert len(set(paths)) == 2
    for path in paths:
        assert re.search(r"/flights_\d{8}_\d{6}\.parquet$", path)
        assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(
            bronze_df, *BRONZE_COLUMNS
        )
