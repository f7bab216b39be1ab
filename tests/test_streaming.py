"""Test that streaming results match batch results despite out-of-order data and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airside.ingest.bronze import POLL_LINEAGE, create_bronze
from airside.ingest.run_log import get_high_watermark
from airside.models import build
from airside.schemas import BRONZE_COLUMNS, REPORTS_SCHEMA, RESPONSES_SCHEMA
from airside.sources.inputs import InputTables
from airside.sources.tables import Table
from airside.streaming import live_tables, loads
from airside.streaming.deliveries import read_parquet_stream
from airside.streaming.sightings import Deduplicator
from tests.builders import (
    DAY,
    HOUR,
    TICK,
    EdgeCaseGenerator,
    at,
    write_data_folder,
    assign_report_ids,
    write_file,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

LIVE_TABLES = {
    "stream_latest_flights": lambda reports, _: live_tables.latest_flights(reports),
    "stream_distinct_updates": lambda reports, _: live_tables.distinct_updates(reports),
    "stream_disruption_alerts": lambda reports, _: live_tables.disruption_alerts(
        reports
    ),
    "stream_takeoff_landing_match": lambda reports, _: live_tables.takeoffs_and_landings(
        reports
    ),
    "stream_tracking_sessions": lambda reports, _: live_tables.tracking_sessions(
        reports
    ),
    "stream_regional_windows": live_tables.regional_windows,
}


@pytest.fixture(scope="module")
def tables():
    return EdgeCaseGenerator(seed=3).tables()


@pytest.fixture
def inputs(spark, tmp_path, tables):
    return InputTables(spark, write_data_folder(tmp_path / "data", **tables))


def write_input_file(input_dir: Path, table: str, rows: list[dict]) -> None:
    write_file(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows)


def with_stream_stop(func):
    def call_then_raise(*args):
        func(*args)
        raise InterruptedError("stopped by the test")

    return call_then_raise


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_tables_recover_from_failure_after_write(
    spark, warehouse, tmp_path, tables, inputs, monkeypatch, name
):
    reports = tables["flight_reports"]
    input_dir = tmp_path / "inbox"
    write_input_file(input_dir, "flight_reports", reports[0::3])
    live_table = LIVE_TABLES[name](
        read_parquet_stream(spark, str(input_dir), REPORTS_SCHEMA, 1), inputs.regions
    )
    live_table.catch_up(warehouse)

    write_input_file(input_dir, "flight_reports", reports[1::3])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Table, "_write", with_stream_stop(Table._write))
        live_table.catch_up(warehouse)

    write_input_file(input_dir, "flight_reports", reports[2::3] + reports[:300])
    result_df = live_table.catch_up(warehouse)
    if name == "stream_regional_windows":
        result_df = live_tables.with_mean_delay(result_df)
    assert_matches_sql(result_df, name, inputs.folder)


def test_late_report_merges_two_sessions(spark, warehouse, tmp_path):
    start, input_dir = at("00:00"), tmp_path / "inbox"
    times = [start, start + 12 * HOUR, start + 18 * HOUR + TICK, start + 6 * HOUR]
    reports = assign_report_ids(
        [{"aircraft_registration": "R", "data_retrieved_at": time} for time in times]
    )
    write_input_file(input_dir, "flight_reports", reports[:3])
    live_table = live_tables.tracking_sessions(
        read_parquet_stream(spark, str(input_dir), REPORTS_SCHEMA)
    )
    query = live_table.start(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert live_table.table(warehouse).read().count() == 3
    finally:
        query.stop()

    write_input_file(input_dir, "flight_reports", reports[3:])
    assert collect_sorted_rows(
        live_table.catch_up(warehouse), "session_start", "session_end", "reports"
    ) == [
        (times[0], times[1], 3),
        (times[2], times[2], 1),
    ]


def test_late_duplicate_is_dropped_without_reading_unrelated_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    times = [at("00:00") + days * DAY for days in (0, 20, 40)]
    first, second, third = assign_report_ids(
        [{"aircraft_registration": "R", "data_retrieved_at": time} for time in times]
    )
    write_input_file(input_dir, "flight_reports", [first, second])
    live_table = live_tables.tracking_sessions(
        read_parquet_stream(spark, str(input_dir), REPORTS_SCHEMA)
    )
    live_table.catch_up(warehouse)
    table_dir = Path(live_table.table(warehouse).path)
    # Corrupt the second report's day partition so that any micro-batch reading it fails.
    next(sorted(table_dir.glob("seen/seen_day=*"))[1].glob("*.parquet")).write_text(
        "spoiled"
    )

    write_input_file(input_dir, "flight_reports", [first, third, third])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Deduplicator, "first", with_stream_stop(Deduplicator.first))
        live_table.catch_up(warehouse)
    result_df = live_table.catch_up(warehouse)
    assert dict(
        collect_sorted_rows(result_df, "session_start", "reports")
    ) == dict.fromkeys(times, 1)
    assert not (table_dir / "_checkpoint" / "state").exists()


def test_late_poll_does_not_overwrite_higher_poll_id(
    spark, warehouse, tmp_path, tables, inputs
):
    responses = tables["api_responses"]
    input_dir = tmp_path / "inbox"
    for min_id, max_id in ((40, 99), (-9, 20), (10, 50)):
        write_input_file(
            input_dir,
            "api_responses",
            [r for r in responses if min_id <= r["poll_id"] <= max_id],
        )
        stream_df = read_parquet_stream(spark, str(input_dir), RESPONSES_SCHEMA)
        loads.start_ingest(stream_df, warehouse).awaitTermination()
    bronze_df = warehouse.bronze.read().selectExpr(*POLL_LINEAGE, *BRONZE_COLUMNS)
    assert_matches_sql(bronze_df, "ingest_saved_responses", inputs.folder)


def test_marts_recover_from_failure_after_bronze_load(
    spark, warehouse, tmp_path, tables, inputs, monkeypatch
):
    responses = tables["api_responses"]
    input_dir = tmp_path / "inbox"
    create_bronze(warehouse, inputs.bronze)
    write_input_file(input_dir, "api_responses", responses[0::4])
    stream_df = read_parquet_stream(
        spark, str(input_dir), RESPONSES_SCHEMA, files_per_delivery=1
    )
    loads.start_elt(stream_df, warehouse).awaitTermination()

    write_input_file(input_dir, "api_responses", responses[1::4])
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(loads, "_load", with_stream_stop(loads._load))
        loads.start_elt(stream_df, warehouse).awaitTermination()
    write_input_file(input_dir, "api_responses", responses[2::4])
    write_input_file(input_dir, "api_responses", responses[3::4])
    loads.start_elt(stream_df, warehouse).awaitTermination()

    # The fact table is rebuilt on the first run and after the failure; later batches are upserted.
    write_dirs = sorted(Path(warehouse.path("marts", "fct_flights")).iterdir())
    assert [path.name.split("-")[1] for path in write_dirs] == ["overwrite"] * 2 + [
        "upsert"
    ] * 2
    assert_matches_sql(
        build.read_model(warehouse, "fct_flights"), "elt_full_run", inputs.folder
    )

    def collect_model_rows():
        audit_columns = ("dim_loaded_at", "fact_table_loaded_at")
        return [
            collect_sorted_rows(build.read_model(warehouse, name).drop(*audit_columns))
            for name in build.MODELS
        ]

    incremental_rows = collect_model_rows()
    build.build_models(warehouse)
    assert incremental_rows == collect_model_rows()
    assert get_high_watermark(warehouse.markers.read()) == max(
        r["retrieved_at"] for r in responses
    )
    assert warehouse.table("runs", "quality_report").read().count() == 5
