"""Test that the ML models recover known patterns from synthetic flights mixed with edge cases."""

from __future__ import annotations

from datetime import timedelta

import pytest

from airside.learning import airports, delays, queries
from airside.sources.inputs import InputTables
from tests.builders import DAY, HOUR, MINUTE, at, write_data_folder, assign_report_ids
from tests.compare import collect_sorted_rows

MONDAY = at("2024-03-04T00:00")
EDGE_CASE_ROWS = [
    {},
    {"flight_iata": "NO TIME", "dep_iata": "LIS"},
    {"dep_scheduled": MONDAY, "dep_iata": "LIS"},
    {"flight_iata": "NO AIRPORT", "dep_scheduled": MONDAY},
]


@pytest.fixture
def reports(spark, tmp_path):
    """Return a reports factory that adds unique flight codes, edge-case rows and duplicates."""

    def create_reports(legs):
        legs_with_codes = [{"flight_iata": f"X{n}"} | leg for n, leg in enumerate(legs)]
        rows = assign_report_ids(legs_with_codes + EDGE_CASE_ROWS) * 2
        return InputTables(
            spark, write_data_folder(tmp_path, flight_reports=rows)
        ).reports

    return create_reports


def flown(airline, departure_time, delay_minutes, gained=0):
    return {
        "airline_iata": airline,
        "dep_scheduled": departure_time,
        "dep_actual": departure_time + delay_minutes * MINUTE,
        "arr_scheduled": departure_time + HOUR,
        "arr_actual": departure_time + HOUR + (delay_minutes - gained) * MINUTE,
    }


def predictions(predict, reports, train_legs):
    """Return each airline's prediction for a held-out flight that departs 10 minutes late."""
    test_start = MONDAY + 30 * DAY
    test_legs = [
        flown(a, test_start, 10) | {"flight_iata": str(a)}
        for a in ("A", "B", "NEW", None)
    ]
    scored = predict(reports(train_legs + test_legs), test_start.date())
    return {row.flight_iata: row[-1] for row in scored.predictions.collect()}


def test_arrival_model_learns_delay_recovery_per_airline_despite_outlier(reports):
    gains = {"A": 12, "B": -6}
    train_legs = [
        flown(a, MONDAY + n * HOUR, n % 20, gains[a]) for a in gains for n in range(200)
    ]
    train_legs.append(flown("A", MONDAY, 0, gained=-24 * 60))
    actual = predictions(delays.predict_arrival_delays, reports, train_legs)
    assert actual == pytest.approx({"A": -2, "B": 16, "NEW": 7, "None": 7}, abs=1)


def test_departure_model_learns_delay_probability_per_airline(reports):
    late_flights_per_ten = {"A": 8, "B": 2}
    train_legs = [
        flown(airline, MONDAY + n * HOUR, 15 if n % 10 < late_count else 14)
        for airline, late_count in late_flights_per_ten.items()
        for n in range(600)
    ]
    actual = predictions(delays.predict_late_departures, reports, train_legs)
    assert actual == pytest.approx(
        {"A": 0.8, "B": 0.2, "NEW": 0.5, "None": 0.5}, abs=0.05
    )


def test_training_converges_and_stores_metrics(
    spark, data_root, warehouse, caplog, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    for query in (queries.arrival_delay_model, queries.late_departure_model):
        query(spark, data_dir, warehouse_dir=warehouse.root)
    metrics = dict(
        collect_sorted_rows(
            warehouse.table("runs", "model_metrics").read(), "metric", "value"
        )
    )
    assert metrics["model_mean_abs_error"] < metrics["baseline_mean_abs_error"]
    assert metrics["area_under_roc"] > 0.6 and "did not converge" not in caplog.text

    monkeypatch.setattr(delays, "_MAX_ITERATIONS", 2)
    queries.late_departure_model(spark, data_dir)
    assert "did not converge in 2 iterations" in caplog.text


def test_airports_with_same_peak_hour_share_a_cluster(reports):
    legs = [
        {"dep_iata": f"{peak}-{variant}", "dep_scheduled": MONDAY + hour * HOUR}
        for peak in (0, 7, 12, 23)
        for variant in range(6)
        for hour in [peak] * 20 + [17] * variant
    ]
    assignments = airports.cluster_airports(reports(legs)).collect()
    peak_cluster_pairs = {
        (row.dep_iata.partition("-")[0], row.cluster) for row in assignments
    }
    assert len(assignments) == 24 and len(peak_cluster_pairs) == 4
    assert {cluster for _, cluster in peak_cluster_pairs} == {0, 1, 2, 3}


def test_forecast_extrapolates_trend_and_weekly_seasonality(reports):
    weekday_weights = [1, 1, 0, 1, 3, 1, 2]
    legs = [
        {"dep_iata": "LIS", "dep_scheduled": MONDAY + timedelta(weeks=week, days=day)}
        for week in range(5)
        for day, weight in enumerate(weekday_weights)
        for _ in range(weight * (week + 1))
    ]
    forecast_start = MONDAY + 28 * DAY
    legs += [
        {"dep_iata": "NEW", "dep_scheduled": time}
        for time in (MONDAY - HOUR, forecast_start)
    ]
    scored = airports.forecast_departures(reports(legs), forecast_start.date())
    rows = sorted(scored.predictions.collect())
    assert [row.departures for row in rows] == [
        5 * weight for weight in weekday_weights
    ]
    assert [row.forecast for row in rows] == pytest.approx(
        [5 * weight for weight in weekday_weights]
    )
