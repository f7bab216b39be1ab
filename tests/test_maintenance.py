"""Test the archive, maintenance and data dictionary jobs of a persistent warehouse."""

from __future__ import annotations

import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from airside.analytics.queries import busiest_routes
from airside.expected_sql import build_expected_sql
from airside.ingest.queries import archive_polls
from airside.models import build
from airside.models.queries import model_catalog
from airside.plans import elt, maintenance
from airside.plans.queries import maintain_warehouse
from airside.sources.inputs import InputTables
from tests.builders import (
    EdgeCaseGenerator,
    at,
    write_data_folder,
    assign_report_ids,
    record,
    make_response,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    tables = EdgeCaseGenerator(seed=7).tables() if request.param == "awkward" else {}
    return write_data_folder(tmp_path / "data", **tables)


def over(statement, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def test_archive_stores_each_record_exactly_once(spark, data, warehouse):
    archived = archive_polls(spark, data, warehouse.root).toArrow()
    assert_matches_sql(archived.drop_columns("report_id"), "archive_polls", data)
    assert (
        len(archived["report_id"].unique()) == len(archived)
        and not archived["report_id"].null_count
    )
    invalid_ids_sql = """
        FROM stored
        WINDOW poll AS (PARTITION BY origin, batch_id ORDER BY len(source_id), source_id)
        QUALIFY if(origin = 'stored', source_id != report_id::VARCHAR,
                   report_id <= lag(report_id) OVER poll)"""
    assert not over(invalid_ids_sql, stored=archived)
    assert_same_rows(archive_polls(spark, data, warehouse.root).toArrow(), archived)


def test_interrupted_append_is_retried_and_archive_is_queryable(
    spark, tmp_path, warehouse
):
    boundary_reports = assign_report_ids(
        [{"report_id": 2**63 - 1}, {"report_id": -(2**63)}]
    )
    polls = [
        make_response(n, *[record(f"A{n}", leaves="2024-03-01")] * 2) for n in (1, 2, 3)
    ]
    data_dir = write_data_folder(
        tmp_path / "data", flight_reports=boundary_reports, api_responses=polls
    )
    archive_polls(spark, data_dir, warehouse.root)
    # Simulate a crashed writer, which leaves data files but no _SUCCESS marker.
    next(Path(warehouse.archive.path).glob("*-append/_SUCCESS")).unlink()
    assert warehouse.archive.read().count() == 2

    archive_df = archive_polls(spark, data_dir, warehouse.root)
    appended = collect_sorted_rows(archive_df.where("origin = 'new'"), "source_id")
    assert appended == [("2:0",), ("2:1",), ("3:0",), ("3:1",)]
    assert len(set(collect_sorted_rows(archive_df, "report_id"))) == 6
    assert collect_sorted_rows(busiest_routes(spark, warehouse.root), "legs") == [(2,)]


def expected_after_maintenance(data_dir, work_dir):
    """Compute the expected result by chaining the reference SQL of the individual jobs."""
    write_data_folder(work_dir)
    for table in ("flight_records", "flight_reports"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", work_dir / f"{table}.parquet")
    # Staging uses record_id as its final tiebreaker, so make it sort in report_id order.
    backfilled = over(
        """SELECT b.* REPLACE (f.aircraft_icao AS aircraft_icao)
           FROM bronze b JOIN filled f USING (record_id)
           UNION ALL BY NAME
           SELECT (report_id + 20000000000000000000)::VARCHAR AS record_id,
                  * EXCLUDE (report_id, batch_id)
           FROM archived ANTI JOIN bronze USING (flight_id)""",
        bronze=run_duckdb(data_dir, "FROM bronze_flights"),
        filled=run_duckdb(data_dir, build_expected_sql("raw_json_backfill")),
        archived=run_duckdb(data_dir, build_expected_sql("bronze_backfill")),
    )
    pq.write_table(backfilled, work_dir / "bronze_flights.parquet")
    jobs = (
        "upsert_flights",
        "incremental_fct_flights",
        "flight_snapshot_merge",
        "fct_flight_legs",
    )
    return over(
        """SELECT flight_id, bronze_rows, flight_key, f.data_retrieved_at, s.valid_from,
                  m.aircraft_icao, m.flight_status,
                  (SELECT count(*) FROM flight_snapshot_merge WHERE flight_id = b.flight_id)
                      AS versions,
                  (SELECT count(*) FROM fct_flight_legs WHERE flight_iata = b.flight_id) AS legs
           FROM (SELECT flight_id, count(*) AS bronze_rows FROM upsert_flights GROUP BY ALL) b
           LEFT JOIN incremental_fct_flights f USING (flight_id)
           LEFT JOIN merged m USING (flight_id)
           LEFT JOIN (FROM flight_snapshot_merge WHERE is_current) s USING (flight_id)""",
        merged=run_duckdb(work_dir, build_expected_sql("merged_records")),
        **{job: run_duckdb(work_dir, build_expected_sql(job)) for job in jobs},
    )


def test_maintenance_matches_sequential_jobs_and_is_idempotent(
    spark, data, tmp_path, trial_warehouse
):
    expected = expected_after_maintenance(data, tmp_path / "backfilled")
    for _ in range(2):
        actual = maintain_warehouse(spark, data).toArrow()
        assert set(actual.column_names) == set(expected.column_names)
        assert_same_rows(actual, expected)


def test_incremental_merge_writes_only_newly_loaded_flights(spark, tmp_path, warehouse):
    def load_batch(batch_id, *codes):
        metadata = {"batch_id": batch_id, "retrieved_at": at("10:00")}
        rows = [
            record(code) | metadata | {"record_seq": n} for n, code in enumerate(codes)
        ]
        data_dir = write_data_folder(tmp_path / str(batch_id), flight_records=rows)
        maintenance.upsert_records(warehouse, InputTables(spark, data_dir).records)

    load_batch(1, "A", "B", "C")
    maintenance.merge_fact(warehouse)
    load_batch(2, "B")
    load_batch(3, "D")
    for _ in range(2):
        maintenance.merge_fact(warehouse)
    _, merge_dir = sorted(Path(warehouse.path("marts", "fct_flights")).iterdir())
    assert collect_sorted_rows(spark.read.parquet(str(merge_dir)), "flight_id") == [
        ("B",),
        ("D",),
    ]
    assert build.read_model(warehouse, "fct_flights").count() == 4


def test_data_dictionary_has_descriptions_and_counts_for_every_column(spark, data):
    entries = model_catalog(spark, data).collect()
    assert len(entries) == len({(row.relation, row.position) for row in entries}) == 134
    assert all(row.relation_description and row.column_description for row in entries)
    relations = {
        name: run_duckdb(data, build_expected_sql(name)) for name in build.MODELS
    }
    relations["bronze_flights"] = run_duckdb(data, "FROM bronze_flights")
    for row in entries:
        table = relations[row.relation]
        null_count = (
            table[row.column_name].null_count
            if row.column_name in table.column_names
            else 0
        )
        assert (row.row_count, row.null_count) == (len(table), null_count)
    column_metadata = {row[:2]: row[2:5] for row in entries}
    assert column_metadata["bronze_flights", "data_retrieved_at"] == (
        "bronze",
        2,
        "timestamp_ntz",
    )
    assert column_metadata["dim_airports", "appearance_count"] == ("marts", 4, "bigint")


def test_catalog_comments_survive_rebuild(spark, tmp_path, warehouse):
    data_dir = write_data_folder(
        tmp_path / "data", api_responses=[make_response(1, record("A1"))]
    )
    elt.run(InputTables(spark, data_dir).responses, warehouse)
    build.build_models(warehouse)
    describe_df = spark.sql(
        f"DESCRIBE EXTENDED {warehouse.catalog_name('marts', 'dim_airlines')}"
    )
    metadata = {row.col_name: row for row in describe_df.collect()}
    assert (
        "feed's number" in metadata["airline_id"].comment
        and "IATA" in metadata["Comment"].data_type
    )
