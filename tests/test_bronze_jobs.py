"""Test side effects, custom SQL and output ordering of jobs that read the bronze table."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from airside.functions.times import utc_now
from airside.ingest import queries
from airside.models.queries import dim_airports
from airside.schemas import BRONZE_COLUMNS
from airside.sources.inputs import InputTables
from airside.steps.queries import airports_by_appearance
from tests.builders import EdgeCaseGenerator, write_data_folder
from tests.compare import assert_same_rows, run_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("bronze"), **EdgeCaseGenerator(seed=6).tables()
    )


def test_backfill_updates_only_target_column_and_is_idempotent(
    spark, data, trial_warehouse
):
    unchanged_columns = [name for name in BRONZE_COLUMNS if name != "aircraft_icao"]
    assert not queries.raw_json_backfill(spark, data).where("was_filled").isEmpty()
    backfilled_df = trial_warehouse.bronze.read()
    assert collect_sorted_rows(
        backfilled_df, *unchanged_columns
    ) == collect_sorted_rows(InputTables(spark, data).bronze, *unchanged_columns)

    assert queries.raw_json_backfill(spark, data).where("was_filled").isEmpty()
    assert trial_warehouse.bronze.read().inputFiles() == backfilled_df.inputFiles()


def test_custom_sql_on_bronze_matches_duckdb(spark, data):
    statement = (
        "SELECT dep_iata, max(dep_delay) AS worst FROM bronze_flights GROUP BY dep_iata"
    )
    assert_same_rows(
        queries.bronze_sql(spark, data, statement).toArrow(),
        run_duckdb(data, statement),
    )


def test_export_name_is_timestamped_and_matches_output_directory(spark, data):
    start_time = utc_now().replace(microsecond=0)
    exported_df = queries.bronze_parquet_export(spark, data)
    ((export_name,),) = set(collect_sorted_rows(exported_df, "export_name"))
    assert (
        start_time
        <= datetime.strptime(export_name, "flights_%Y%m%d_%H%M%S.parquet")
        <= utc_now()
    )
    assert {Path(file).parent.name for file in exported_df.inputFiles()} == {
        export_name
    }


@pytest.mark.parametrize("query", [dim_airports, airports_by_appearance])
def test_airports_are_sorted_by_count_desc_then_iata_and_name(spark, data, query):
    def sort_key(row):
        name = row.airport_name
        return (
            -row.appearance_count,
            row.airport_iata,
            name is None,
            (name or "").encode(),
        )

    rows = query(spark, data).collect()
    assert rows == sorted(rows, key=sort_key)
    assert {row.appearance_count for row in rows} == {1, 2}
