"""Tests for approximate queries and ML models, using exact results and holdout data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from airside.analytics import queries as analytics
from airside.analytics import sketches
from airside.learning import airports, delays
from airside.learning.queries import HOLDOUT_START
from airside.expected_sql import build_expected_sql
from airside.sources.inputs import InputTables
from tests.builders import (
    DAY,
    MINUTE,
    EdgeCaseGenerator,
    at,
    write_data_folder,
    assign_report_ids,
)
from tests.compare import run_duckdb, collect_sorted_rows
from tests.test_operators import solve_page_rank

LATEST_LEGS_SQL = f"({build_expected_sql('latest_legs')})"
EDGE_CASE_HOLDOUT = date(2025, 3, 10)


def exact(data_dir, sql):
    return [tuple(row.values()) for row in run_duckdb(data_dir, sql).to_pylist()]


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return InputTables(
        spark,
        write_data_folder(
            tmp_path_factory.mktemp("data"), **EdgeCaseGenerator(seed=4).tables()
        ),
    )


@pytest.fixture(params=["sf0.1", "awkward"])
def inputs(request, spark, data_root, awkward):
    return (
        awkward
        if request.param == "awkward"
        else InputTables(spark, str(data_root / request.param))
    )


def test_airport_rank_converges_to_exact_page_rank(spark, inputs):
    routes_sql = f"""SELECT dep_iata, arr_iata, count(*) FROM {LATEST_LEGS_SQL}
                 WHERE dep_iata <> arr_iata GROUP BY ALL"""
    edges = exact(inputs.folder, routes_sql)
    ranked_rows = analytics.airport_rank(spark, inputs.folder).collect()
    scores = {row.airport_iata: row.score for row in ranked_rows}
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-7)
    for airport, departures, arrivals, _ in ranked_rows:
        assert departures == sum(
            leg_count for src, _, leg_count in edges if src == airport
        )
        assert arrivals == sum(
            leg_count for _, dst, leg_count in edges if dst == airport
        )


def test_approx_distinct_traffic_is_within_tolerance(spark, inputs):
    counts_sql = """
        SELECT dep_iata, period, count(DISTINCT flight_iata), count(DISTINCT aircraft_registration)
        FROM (SELECT *, unnest([date_trunc('week', dep_scheduled)::DATE::VARCHAR, 'all']) AS period
              FROM flight_reports WHERE dep_iata IS NOT NULL AND dep_scheduled IS NOT NULL)
        GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in exact(inputs.folder, counts_sql)}
    actual = analytics.approx_distinct_traffic(spark, inputs.folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.04, abs=1)


def test_sketches_of_overlapping_loads_merge_without_double_counting(awkward):
    batch_dfs = [
        awkward.reports.where(predicate)
        for predicate in ("report_id < 700", "report_id > 400")
    ]
    first_df, second_df = map(sketches.weekly_traffic_sketches, batch_dfs)
    full_sketches_df = sketches.weekly_traffic_sketches(awkward.reports)
    merged_df = sketches.estimate_distinct_traffic(first_df.union(second_df))
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        sketches.estimate_distinct_traffic(full_sketches_df)
    )


def test_approx_delay_percentiles_are_within_rank_tolerance(spark, inputs):
    delays_sql = f"""SELECT airline_iata, list(arrival_delay ORDER BY arrival_delay)
                 FROM {LATEST_LEGS_SQL} WHERE arrival_delay IS NOT NULL GROUP BY ALL"""
    expected = dict(exact(inputs.folder, delays_sql))
    actual = analytics.approx_delay_percentiles(spark, inputs.folder).collect()
    assert {row[0]: row.legs for row in actual} == {
        airline: len(values) for airline, values in expected.items()
    }
    for airline, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = expected[airline][
                max(1, math.floor((quantile - 0.005) * n)) - 1
            ]
            upper_bound = expected[airline][
                min(n, math.ceil((quantile + 0.005) * n)) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_arrival_model_outperforms_departure_delay_baseline(sample):
    result = delays.predict_arrival_delays(sample.reports, HOLDOUT_START)
    predictions_pdf = result.predictions.toPandas()
    holdout_sql = f"""SELECT count(*) FROM {LATEST_LEGS_SQL}
                   WHERE departure_delay + arrival_delay IS NOT NULL
                     AND dep_scheduled >= '{HOLDOUT_START}'"""
    assert [(len(predictions_pdf),)] == exact(sample.folder, holdout_sql)
    model_mae = (
        (predictions_pdf.predicted_delay - predictions_pdf.arrival_delay).abs().mean()
    )
    baseline_mae = (
        (predictions_pdf.departure_delay - predictions_pdf.arrival_delay).abs().mean()
    )
    assert model_mae < 0.9 * baseline_mae
    assert list(result.metrics.values()) == pytest.approx([model_mae, baseline_mae])


def test_late_departure_model_ranks_late_legs_higher(sample):
    result = delays.predict_late_departures(sample.reports, HOLDOUT_START)
    predictions_pdf = result.predictions.toPandas()
    holdout_sql = f"""SELECT count(dep_actual), count(*) FILTER (departure_delay >= 15)
                   FROM {LATEST_LEGS_SQL} WHERE dep_scheduled >= '{HOLDOUT_START}'"""
    assert [(len(predictions_pdf), predictions_pdf.is_late.sum())] == exact(
        sample.folder, holdout_sql
    )
    late_probs, on_time_probs = (
        predictions_pdf.late_probability[predictions_pdf.is_late == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(late_probs[:, None] - on_time_probs).mean() + 1) / 2
    assert auc > 0.6
    assert result.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (delays.predict_arrival_delays, "arr_actual"),
        (delays.predict_late_departures, "dep_actual"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(awkward, predict, outcome):
    shift_expr = (
        f"if(to_date(dep_scheduled) < '{EDGE_CASE_HOLDOUT}', 0, 5) * INTERVAL 1 HOUR"
    )
    shifted_df = awkward.reports.withColumn(
        outcome, F.col(outcome) + F.expr(shift_expr)
    )
    before, after = (
        {
            row[:2]: row[-1]
            for row in predict(reports_df, EDGE_CASE_HOLDOUT).predictions.collect()
        }
        for reports_df in (awkward.reports, shifted_df)
    )
    assert before and all(map(math.isfinite, before.values()))
    assert after == pytest.approx(before)


def test_models_handle_empty_or_single_row_training_set(spark, tmp_path):
    def make_leg(dep_scheduled):
        offset_minutes = {"dep_actual": 5, "arr_scheduled": 60, "arr_actual": 62}
        return {"flight_iata": "A", "dep_scheduled": dep_scheduled} | {
            name: dep_scheduled + minutes * MINUTE
            for name, minutes in offset_minutes.items()
        }

    rows = assign_report_ids([make_leg(at("10:00")), make_leg(at("10:00") + DAY)])
    reports_df = InputTables(
        spark, write_data_folder(tmp_path, flight_reports=rows)
    ).reports

    def collect_predictions(predict, holdout_day):
        return {
            row[-1]
            for row in predict(
                reports_df, date(2024, 3, holdout_day)
            ).predictions.collect()
        }

    assert collect_predictions(delays.predict_arrival_delays, 1) == {5}
    assert collect_predictions(delays.predict_late_departures, 1) == {0.5}
    assert collect_predictions(delays.predict_arrival_delays, 2) == {2}
    assert collect_predictions(delays.predict_late_departures, 2) == {0}


def test_airport_clusters_converge_with_low_within_cluster_variance(sample):
    share_exprs = ", ".join(
        f"avg((hour(dep_scheduled) // 4 = {bucket})::INT)" for bucket in range(6)
    )
    profiles_sql = f"""SELECT dep_iata, count(*), {share_exprs} FROM {LATEST_LEGS_SQL}
                    WHERE dep_iata IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    expected = sorted(exact(sample.folder, profiles_sql))
    actual = sorted(airports.cluster_airports(sample.reports).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    profiles = np.array([row[2:] for row in expected])
    clusters = np.array([row.cluster for row in actual])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row.distance for row in actual] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).sum() < 0.75 * profiles.var(axis=0).sum() * len(
        profiles
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    rows = [
        {"flight_iata": f"{code}{n}", "dep_iata": code, "dep_scheduled": at("10:00")}
        for code, leg_count in (("A", 20), ("B", 30), ("C", 19))
        for n in range(leg_count)
    ]
    reports_df = InputTables(
        spark, write_data_folder(tmp_path, flight_reports=assign_report_ids(rows))
    ).reports
    assert collect_sorted_rows(airports.cluster_airports(reports_df)) == [
        ("A", 20, 0, 0),
        ("B", 30, 0, 0),
    ]


def test_forecast_outperforms_both_baselines_without_holdout_leakage(sample):
    daily_counts_sql = f"SELECT dep_iata, dep_scheduled::DATE, count(*) FROM {LATEST_LEGS_SQL} GROUP BY ALL"
    counts = {}
    for airport, day, leg_count in exact(sample.folder, daily_counts_sql):
        if airport is not None and -28 <= (offset := (day - HOLDOUT_START).days) < 7:
            counts.setdefault(airport, np.zeros(35))[offset + 28] = leg_count
    history = np.array(
        [series for _, series in sorted(counts.items()) if series[:28].any()]
    )

    result = airports.forecast_departures(sample.reports, HOLDOUT_START)
    result_values = np.array(
        [row[2:] for row in sorted(result.predictions.collect())]
    ).reshape(-1, 7, 2)
    assert (result_values[..., 0] == history[:, 28:]).all() and (
        result_values[..., 1] >= 0
    ).all()
    forecasts = (
        result_values[..., 1],
        history[:, 21:28],
        history[:, :28].mean(axis=1, keepdims=True),
    )
    squared_errors = [
        ((forecast - history[:, 28:]) ** 2).sum() for forecast in forecasts
    ]
    assert squared_errors[0] < min(squared_errors[1:])
    assert list(result.metrics.values()) == pytest.approx(squared_errors)

    train_df = sample.reports.where(F.to_date("dep_scheduled") < HOLDOUT_START)
    train_only_predictions = sorted(
        airports.forecast_departures(train_df, HOLDOUT_START).predictions.collect()
    )
    assert [row.forecast for row in train_only_predictions] == pytest.approx(
        result_values[..., 1].ravel()
    )
