"""Compare queries with their reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from airside.catalog import discover_queries
from tests.builders import EdgeCaseGenerator, write_data_folder
from tests.compare import assert_matches_sql, settings

# Approximations and ML models have no exact expected result; dedicated tests check error bounds.
WITHOUT_SQL = {
    "airport_rank",
    "approx_distinct_traffic",
    "approx_delay_percentiles",
    "arrival_delay_model",
    "late_departure_model",
    "airport_clusters",
    "airport_traffic_forecast",
}
# These have unspecified IDs or wording, or chain several SQL statements; see ``test_maintenance``.
COMPARED_SEPARATELY = {"archive_polls", "maintain_warehouse", "model_catalog"}
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in COMPARED_SEPARATELY
}
WITH_SQL = [name for name in QUERIES if name not in WITHOUT_SQL]
WITH_ORDERED_GROUPS = [
    "aircraft_turnarounds",
    "congestion_delay",
    "connection_options",
    "delay_chains",
    "delay_outliers",
    "departure_board_as_of",
    "estimate_accuracy",
    "fct_flight_legs",
    "fleet_utilization",
    "flight_status_history",
    "gate_changes",
    "peak_airborne",
    "route_block_times",
    "stale_reports",
    "status_transitions",
]


def prefetch_query_results(request, spark, data_dir):
    """Submit queries for all selected tests using the fixture; small jobs run well concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    yield from prefetch_query_results(request, spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    yield from prefetch_query_results(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    yield from prefetch_query_results(
        request, spark, write_data_folder(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", WITH_ORDERED_GROUPS)
def test_matches_sql_with_skew_handling_forced(spark, awkward_dir, name, monkeypatch):
    monkeypatch.setattr("airside.operators.ordered._has_hot_group", lambda *_: True)
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
