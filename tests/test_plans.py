"""Test the physical plan properties that queries rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airside.analytics import journeys, traffic
from airside.analytics.queries import flight_star_report
from airside.functions import json_text
from airside.ingest import bronze, incoming, run_log
from airside.models import history, marts, staging
from airside.operators.parallel import repartition_if_small
from airside.quality.queries import relationship_checks
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from tests.builders import at, write_data_folder, record, make_response
from tests.compare import settings


@pytest.fixture
def inputs(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(plan, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def columns_read(plan_text):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan_text)[1]))


def test_fact_table_shuffles_once_after_partial_window_group_limit(inputs, plan):
    plan_text = plan(marts.fct_flights(staging.stg_flights(inputs.bronze)))
    nodes = operators(plan_text)
    assert nodes.count("Exchange") == 1
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")
    assert "raw_json" not in columns_read(plan_text)
    assert "Or(IsNotNull(dep_iata),IsNotNull(dep_icao))" in plan_text


def test_airport_dimension_reads_departures_and_arrivals_in_one_scan(inputs, plan):
    nodes = operators(plan(marts.dim_airports(staging.stg_flights(inputs.bronze))))
    assert nodes.count("Scan") == 1


def test_responses_are_parsed_in_the_jvm_without_a_shuffle(inputs, plan):
    nodes = operators(plan(incoming.flatten_responses(inputs.responses)))
    assert not [
        node for node in nodes if re.search("Exchange|Python|Pandas|Arrow", node)
    ]


def test_typical_response_and_its_records_are_each_parsed_once(
    spark, tmp_path, plan, monkeypatch
):
    def fail_if_evaluated(text):
        return F.when(
            text.isNotNull(), F.raise_error(F.lit("read again")).cast("string")
        )

    # Any additional parsing goes through one of these two functions, so patch both to fail.
    monkeypatch.setattr(
        json_text, "is_json_object", lambda text: fail_if_evaluated(text).isNotNull()
    )
    monkeypatch.setattr(json_text, "_without_quoted_openings", fail_if_evaluated)
    rows = [
        make_response(
            1, record("A1", live={"speed": 812.25}), record("A2", aircraft=None), None
        )
    ]
    responses_df = InputTables(
        spark, write_data_folder(tmp_path, api_responses=rows)
    ).responses
    assert len(incoming.flatten_responses(responses_df).collect()) == 3

    monkeypatch.setattr(json_text, "is_json_object", lambda text: F.lit(False))
    monkeypatch.setattr(
        "airside.ingest.responses.element_openings", lambda *args: args[-1]
    )
    assert plan(incoming.flatten_responses(responses_df)).count("from_json(") == 2


@pytest.mark.parametrize(
    ("prepare", "table", "wide", "record_key"),
    [
        (incoming.from_responses, "api_responses", "raw_json", "record_seq"),
        (incoming.from_records, "flight_records", "aircraft", "record_seq"),
        (incoming.from_archive, "flight_reports", "aircraft_type", "report_id"),
    ],
)
def test_load_shuffles_wide_rows_once_by_record_key(
    spark, inputs, warehouse, written_plans, prepare, table, wide, record_key
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with scratch_space(spark) as scratch:
            bronze.load_bronze(warehouse, prepare(inputs.read(table), scratch))
    exchanges = re.findall(
        r"\) Exchange\nInput.*?: (.*)\nArguments: (.*)", "".join(written_plans)
    )
    ((columns, partitioning),) = [
        exchange for exchange in exchanges if re.search(f"body#|{wide}#", exchange[0])
    ]
    assert re.findall(r"(\w+)#", partitioning) == ["batch_id", record_key]
    assert ("raw_json" in columns) == (table == "api_responses")


def test_high_watermark_filter_is_pushed_down(inputs, plan):
    assert "GreaterThan(retrieved_at," in plan(
        run_log.filter_polls_after(inputs.responses, at("10:00"))
    )


def test_leg_reports_prune_unused_columns(inputs, plan):
    assert columns_read(plan(traffic.busiest_routes(inputs.reports))) == {
        "report_id",
        "data_retrieved_at",
        "flight_iata",
        "dep_scheduled",
        "airline_iata",
        "dep_iata",
        "arr_iata",
    }


def test_status_history_deduplication_and_ordered_scans_share_one_shuffle(inputs, plan):
    assert (
        operators(plan(history.status_history(inputs.reports))).count("Exchange") == 1
    )


def test_connections_are_counted_without_a_join(inputs, plan):
    assert "Join" not in plan(journeys.connection_options(inputs.reports))


@pytest.mark.parametrize("query", [flight_star_report, relationship_checks])
def test_star_schema_queries_scan_bronze_once(
    spark, inputs, plan, written_plans, query
):
    plan_text = plan(query(spark, inputs.folder)) + "".join(written_plans)
    assert len(re.findall(r"Location: .*bronze_flights", plan_text)) == 1


def test_repartition_if_small_skips_tiny_and_large_inputs(spark, plan):
    for row_count, expected_exchanges in ((10, 0), (10**6, 1), (10**9, 0)):
        result_df = repartition_if_small(spark.range(row_count, numPartitions=1), "id")
        assert operators(plan(result_df)).count("Exchange") == expected_exchanges
