"""Tests for loads that retain too many records to broadcast their join keys."""

from __future__ import annotations

import pytest

from airside.ingest import incoming, queries
from airside.ingest.batches import RECORD_KEY
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from tests.builders import EdgeCaseGenerator, write_data_folder, assign_report_ids
from tests.compare import assert_matches_sql, settings


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("loads"), **EdgeCaseGenerator(seed=6).tables()
    )


def count_shuffled_rows(plan_node, column):
    """Count the rows written by shuffles that include the given column in an executed plan."""
    children = plan_node.children()
    total = sum(
        count_shuffled_rows(children.apply(n), column) for n in range(children.size())
    )
    if plan_node.nodeName() == "Exchange" and column in list(
        plan_node.schema().fieldNames()
    ):
        total += plan_node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_unmatched_records_are_filtered_before_shuffling_wide_rows(spark, tmp_path):
    # These flights are synthetic test data.
    reports = assign_report_ids([{"flight_iata": f"XA{n // 20}"} for n in range(4000)])
    archive_df = InputTables(
        spark, write_data_folder(tmp_path, flight_reports=reports)
    ).reports
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), scratch_space(
        spark
    ) as scratch:
        source = incoming.from_archive(archive_df, scratch)
        latest_keys_df = source.candidates.where("record_seq % 20 = 19").select(
            *RECORD_KEY
        )
        records_df = source.records(scratch.keep(latest_keys_df))
        assert sorted(row.record_seq for row in records_df.collect()) == list(
            range(19, 4000, 20)
        )
    assert (
        200
        <= count_shuffled_rows(
            records_df._jdf.queryExecution().executedPlan(), "aircraft_type"
        )
        < 240
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_backfill",
        "ingest_saved_responses",
        "upsert_flights",
        "upsert_by_flight_operation",
    ],
)
def test_large_loads_match_expected_sql(spark, data, name):
    assert_matches_sql(getattr(queries, name)(spark, data), name, data)
