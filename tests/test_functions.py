"""Tests for type conversions, JSON validation and time arithmetic. Invalid inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from airside.functions import times
from airside.functions.conversions import to_integer, to_utc_timestamp
from airside.functions.flights import normalize_code, status_label
from airside.functions.json_text import is_json_object
from tests.builders import at


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", expression).collect())


def test_integers_round_half_away_from_zero_and_fit_32_bits(spark):
    expected = {
        "12": 12,
        " +007 ": 7,
        "12.5": 13,
        "-12.5": -13,
        "12.49999999999999999999999999999999999999999": 12,
        ".5": 1,
        "3.": 3,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        None,
        "",
        " ",
        "2147483647.5",
        "9" * 50,
        "12 min",
        "1e3",
        "NaN",
        "\t1",
        "1\n",
    ]
    expected |= dict.fromkeys([*invalid_values, "1.5E3", "1.5e3", "1E3"])
    assert evaluate_expression(spark, to_integer("text"), expected) == expected


def test_timestamps_are_converted_to_utc(spark):
    expected = {
        "2024-03-01": at("00:00"),
        "2024-03-01 10:00": at("10:00"),
        "2024-03-01T10:00Z": at("10:00"),
        "2024-03-01T10:00:00+00:00": at("10:00"),
        " 2024-03-01T10:00:00+02:00 ": at("08:00"),
        "2024-03-01T10:00-00:30": at("10:30"),
        "2024-03-01T10:00:00.1234569Z": at("10:00:00.123456"),
        "2024-02-29T23:00:00-03:30": at("02:30"),
        "2025-03-09T02:30:00": at("2025-03-09T02:30"),
    }
    assert evaluate_expression(spark, to_utc_timestamp("text"), expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "soon",
        "now",
        "2024",
        "2024-03",
        "2024-3-1",
        "01/03/2024 10:00",
    ]
    invalid_values += [
        "2025-04-31",
        "2025-02-29T10:00:00+00:00",
        "0000-01-01",
        "2024-03-01Z",
    ]
    invalid_times = [
        "10",
        "24:00:00+00:00",
        "10:60",
        "10:00:60+00:00",
        "10:00+0200",
        "10:00+24:00",
    ]
    invalid_values += [
        f"2024-03-01T{time}"
        for time in [*invalid_times, "10:00:00.", "10:00 UTC", "10:00\n"]
    ]
    assert evaluate_expression(
        spark, to_utc_timestamp("text"), invalid_values
    ) == dict.fromkeys(invalid_values)


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid_values = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_end": "reached"}',
    ]
    invalid_values = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1,}',
    ]
    invalid_values += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": "\\q"}', "<html>"]
    invalid_values += [
        '{"a": 1},{"_end":"reached"}] junk',
        '{}], "a": [{}',
        "{}]}",
        '{"a": [1',
    ]
    expected = dict.fromkeys(valid_values, True) | dict.fromkeys(invalid_values, False)
    assert (
        evaluate_expression(spark, is_json_object(F.col("text")), expected) == expected
    )


def test_status_label_maps_only_exact_matches(spark):
    expected = {
        "active": "Active (In Air)",
        "landed": "Landed",
        "Active": "Active",
        None: None,
    }
    assert evaluate_expression(spark, status_label("text"), expected) == expected


def test_normalize_code_trims_spaces_and_uppercases(spark):
    expected = {" tp1 ": "TP1", "  ": None, "\ttp": "\tTP", None: None}
    assert evaluate_expression(spark, normalize_code("text"), expected) == expected


def test_time_functions_ignore_session_time_zone_dst(spark):
    before_dst = times.timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30))
    in_dst_gap = times.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 45, 30))
    result_df = spark.range(1).select(
        times.minutes_between(before_dst, in_dst_gap),
        times.hours_between(times.start_of_hour(in_dst_gap), before_dst),
        times.start_of_hour(in_dst_gap),
        times.week_start(in_dst_gap),
    )
    assert tuple(result_df.first()) == (
        75.5,
        -0.5,
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
    )
