"""Test report boundary conditions on synthetic flights with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from airside.analytics import fleet, journeys, punctuality, traffic
from airside.ingest import raw_json
from airside.quality import feed_health
from airside.sources.inputs import InputTables
from tests.builders import (
    MINUTE,
    at,
    write_data_folder,
    assign_report_ids,
    make_response,
)
from tests.compare import collect_sorted_rows


def make_leg_report(code, route, dep_time, arr_time, late=(0, 0), **overrides):
    """Build a flight leg report; ``late`` holds the departure and arrival delays in minutes."""
    origin, destination = route.split("-")
    row = {
        "flight_iata": code,
        "airline_iata": code[0],
        "dep_iata": origin,
        "arr_iata": destination,
    }
    for prefix, scheduled, delay in zip(
        ("dep", "arr"), (at(dep_time), at(arr_time)), late, strict=True
    ):
        actual = None if delay is None else scheduled + delay * MINUTE
        row |= {f"{prefix}_scheduled": scheduled, f"{prefix}_actual": actual}
    return row | {"aircraft_registration": "R"} | overrides


@pytest.fixture
def reports(spark, tmp_path):
    def create_reports(*rows):
        return InputTables(
            spark, write_data_folder(tmp_path, flight_reports=assign_report_ids(rows))
        ).reports

    return create_reports


def test_connection_window_bounds_are_inclusive(reports):
    departures = {
        "A2": "10:44:59",
        "A3": "10:45",
        "B4": "11:15",
        "B5": "14:00",
        "A6": "14:00:01",
    }
    reports_df = reports(
        make_leg_report("A1", "OPO-LIS", "09:00", "10:00", late=(0, 30)),
        *(
            make_leg_report(code, "LIS-FNC", time, "20:00")
            for code, time in departures.items()
        ),
        make_leg_report("A7", "LIS-FNC", "12:00", "20:00", flight_status="cancelled"),
    )
    result_df = journeys.connection_options(reports_df).where("flight_iata = 'A1'")
    assert collect_sorted_rows(result_df, "connections", "same_airline", "missed") == [
        (3, 1, 1)
    ]


def test_connection_window_spans_midnight(reports):
    departures = ["23:59:59.999999", "2024-03-02T03:14:59.999999", "2024-03-02T03:15"]
    reports_df = reports(
        make_leg_report("A1", "OPO-LIS", "22:00", "23:14:59.999999", late=(0, 1)),
        make_leg_report("A2", "OPO-LIS", "22:00", "23:15", late=(0, None)),
        *(
            make_leg_report(f"B{n}", "LIS-FNC", time, "2024-03-02T09:00")
            for n, time in enumerate(departures)
        ),
    )
    result_df = journeys.connection_options(reports_df).where("arr_iata = 'LIS'")
    assert collect_sorted_rows(result_df, "flight_iata", "connections", "missed") == [
        ("A1", 2, 1),
        ("A2", 2, None),
    ]


def test_multi_leg_journey_can_arrive_before_direct_flight(reports):
    reports_df = reports(
        make_leg_report("A1", "LIS-CCC", "08:00", "20:00"),
        make_leg_report("A2", "LIS-BBB", "08:00", "09:00"),
        make_leg_report("A3", "BBB-CCC", "09:45", "11:00"),
        make_leg_report("A4", "CCC-DDD", "11:44", "12:00"),
        make_leg_report("A5", "CCC-EEE", "12:00", "2024-03-02T23:59"),
        make_leg_report("A6", "CCC-FFF", "12:00", "2024-03-03T00:00"),
    )
    actual = collect_sorted_rows(
        journeys.find_earliest_arrivals(reports_df), "airport_iata", "earliest_arrival"
    )
    assert dict(actual) == {
        "BBB": at("09:00"),
        "CCC": at("11:00"),
        "EEE": at("2024-03-02T23:59"),
    }


def test_congestion_window_spans_midnight(reports):
    times = ["23:45", "23:45", "2024-03-02T00:15", "2024-03-02T00:45:01"]
    reports_df = reports(
        *(
            make_leg_report(f"A{n}", "LIS-OPO", time, "23:59")
            for n, time in enumerate(times)
        )
    )
    actual = collect_sorted_rows(
        punctuality.congestion_delay(reports_df), "nearby_departures", "legs"
    )
    assert dict(actual) == {2: 3, 0: 1}


def test_overlapping_flight_time_counts_once_and_adjacent_flights_do_not_overlap(
    reports,
):
    reports_df = reports(
        make_leg_report("A1", "LIS-OPO", "20:00", "22:00"),
        make_leg_report("A2", "LIS-OPO", "22:00", "2024-03-02T01:30"),
        make_leg_report("A3", "LIS-OPO", "22:30", "23:00"),
    )
    assert collect_sorted_rows(fleet.compute_daily_utilization(reports_df)) == [
        ("R", date(2024, 3, 1), 3, 4.0),
        ("R", date(2024, 3, 2), 1, 1.5),
    ]
    assert collect_sorted_rows(traffic.peak_airborne(reports_df)) == [
        ("A", 3, 2, at("22:30"))
    ]


def test_delay_chain_ends_when_aircraft_arrives_on_time(reports):
    reports_df = reports(
        make_leg_report("A1", "LIS-OPO", "06:00", "07:00", late=(5, 15)),
        make_leg_report("A2", "OPO-LIS", "08:00", "09:00", late=(15, 40)),
        make_leg_report("A3", "LIS-OPO", "15:00", "16:00", late=(30, 14)),
        make_leg_report("A4", "OPO-LIS", "17:00", "18:00", late=(60, 60)),
    )
    columns = ("flight_iata", "root_flight_iata", "depth", "cumulative_delay")
    assert collect_sorted_rows(fleet.delay_chains(reports_df), *columns) == [
        ("A1", "A1", 0, 5.0),
        ("A2", "A1", 1, 20.0),
        ("A3", "A1", 2, 50.0),
    ]


def test_airlines_with_equal_rates_share_a_rank(reports):
    delays = {
        "A": [0],
        "B": [14, -3],
        "C": [0] * 51 + [15] * 50,
        "D": [0, 15],
        "E": [15],
    }
    delays["F"] = [None]
    reports_df = reports(
        *(
            make_leg_report(
                f"{airline}{n}", "LIS-OPO", "10:00", "11:00", late=(0, minutes)
            )
            for airline, airline_delays in delays.items()
            for n, minutes in enumerate(airline_delays)
        )
    )
    actual = collect_sorted_rows(
        punctuality.rank_airline_punctuality(reports_df),
        "airline_iata",
        "punctuality_rank",
    )
    assert dict(actual) == {"A": 1, "B": 1, "C": 3, "D": 4, "E": 5, "F": None}


def test_polling_gap_spans_year_boundary(spark, tmp_path):
    polls = {"2023-12-31T21:59": 200, "2023-12-31T23:00": 502, "2024-01-01T00:30": None}
    polls |= {"2024-01-01T02:00": 429, "2024-01-01T02:59": 200, "2024-01-01T03:00": 200}
    rows = [
        make_response(n, status=status) | {"retrieved_at": at(time)}
        for n, (time, status) in enumerate(polls.items())
    ]
    responses_df = InputTables(
        spark, write_data_folder(tmp_path, api_responses=rows * 2)
    ).responses
    assert collect_sorted_rows(feed_health.poll_gaps(responses_df)) == [
        (at("2023-12-31T22:00"), at("2024-01-01T02:00"), 4, 2)
    ]


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    payloads = [
        '{"live": 1, "live": null, "aircraft": {"icao": null, "icao": "X1"}}',
        '{"aircraft": {"icao": "gone", "old": 1}, "aircraft": {"icao": 7}}',
    ]
    rows = [
        {"record_id": str(n), "raw_json": payload} for n, payload in enumerate(payloads)
    ]
    bronze_df = InputTables(
        spark, write_data_folder(tmp_path, bronze_flights=rows)
    ).bronze
    assert collect_sorted_rows(
        raw_json.find_unknown_keys(bronze_df), "path", "records", "filled"
    ) == [
        ("aircraft.icao", 2, 2),
        ("live", 1, 0),
    ]
    backfilled_df = raw_json.fill_from_raw_json(
        bronze_df, "aircraft_icao", "aircraft", "icao"
    )
    assert collect_sorted_rows(backfilled_df, "record_id", "aircraft_icao") == [
        ("0", "X1"),
        ("1", None),
    ]
