"""Tests that ingestion preserves feed records as received. The JSON edge cases are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from airside.functions.json_text import parse_json_object
from airside.ingest import queries
from tests.builders import write_data_folder, make_response
from tests.compare import collect_sorted_rows

NUMBERS = [
    "12345678.0",
    "0.12345678901234567890123",
    "1e400",
    "1.50",
    "-0",
    "-0.0",
    "0.0001",
    "1E+2",
    "12.5",
    "7",
    "123456789012345678901234567890",
]


def ingest_bodies(spark, data_dir, *bodies):
    responses = [
        make_response(poll_id, body=body) for poll_id, body in enumerate(bodies)
    ]
    return queries.ingest_saved_responses(
        spark, write_data_folder(data_dir, api_responses=responses)
    )


def write_bronze_json(spark, data_dir, *json_strings):
    rows = [
        {"record_id": str(n), "flight_id": "A", "raw_json": raw_json}
        for n, raw_json in enumerate(json_strings)
    ]
    return spark, write_data_folder(data_dir, bronze_flights=rows)


def test_numeric_literals_are_preserved_in_columns_and_raw_json(spark, tmp_path):
    records = {
        number: f'{{"flight":{{"iata":"{number}","number":{number}}},'
        f'"flight_status":{{"a":[{number}]}},"note":"\\":1.50,"}}'
        for number in NUMBERS
    }
    ingested_df = ingest_bodies(
        spark, tmp_path, *(f'{{"data": [{raw_json}]}}' for raw_json in records.values())
    )
    assert collect_sorted_rows(
        ingested_df, "flight_number", "flight_status", "raw_json"
    ) == sorted(
        (
            (number, f'{{"a":[{number}]}}', raw_json)
            for number, raw_json in records.items()
        ),
        key=repr,
    )


def test_random_decimal_literals_are_parsed_verbatim(spark):
    rng = random.Random(1)

    def random_digits(max_length):
        return "".join(rng.choices("0001234567899", k=rng.randint(1, max_length)))

    numbers = [
        f"{rng.choice(['', '-'])}{int(random_digits(9))}.{random_digits(9)}"
        for _ in range(20_000)
    ]
    numbers_df = spark.createDataFrame(
        [(number,) for number in numbers], "number string"
    )
    parsed = parse_json_object(
        F.format_string('{"a": %s }', "number"), StructType().add("a", StringType())
    )
    assert numbers_df.where(~parsed["a"].eqNullSafe(F.col("number"))).collect() == []


def test_large_decimal_is_rounded_and_poll_with_scientific_notation_is_rejected(
    spark, tmp_path
):
    bodies = [
        f'{{"data": [{{"flight": {{"iata": "A{n}"}}, "departure": {{"delay": {delay}}}}}]}}'
        for n, delay in enumerate(["12345678.5", "1.5E3", '"1.5E3"', "0.00001"])
    ]
    ingested_df = ingest_bodies(spark, tmp_path, *bodies)
    assert collect_sorted_rows(ingested_df, "flight_id", "dep_delay") == [
        ("A0", 12345679),
        ("A3", 0),
    ]


def test_ingest_uses_last_value_of_duplicate_key(spark, tmp_path):
    def make_flight_json(code, extra_fields=""):
        return f'{{"flight": {{"iata": "{code}"}}{extra_fields}}}'

    old_aircraft = ', "aircraft": {"iata": "OLD"}'
    new_aircraft = ', "aircraft": {"iata": "NEW"}'
    records = [
        make_flight_json("A", old_aircraft + ', "aircraft": "n/a"'),
        make_flight_json("B", old_aircraft + r', "aircraft": "{\"iata\": \"TEXT\"}"'),
        make_flight_json("C", ', "aircraft": 7' + new_aircraft),
        make_flight_json("D", old_aircraft + ', "aircraft": {"type": "other"}'),
        make_flight_json("E", old_aircraft + ', "aircraft": null'),
    ]
    ingested_df = ingest_bodies(
        spark,
        tmp_path,
        f'{{"data": 7, "data": [{", ".join(records)}]}}',
        f'{{"data": [{make_flight_json("X")}], "data": 7}}',
        f'{{"data": [{make_flight_json("Y")}], "data": "[{{}}]", "note": "{{"}}',
    )
    expected = dict.fromkeys("ABCDE") | {"C": "NEW"}
    assert (
        dict(collect_sorted_rows(ingested_df, "flight_id", "aircraft_iata")) == expected
    )


def test_rejects_body_with_trailing_content_or_forged_sentinel(spark, tmp_path):
    body = '{"data": [{"flight": {"iata": "A"}}]}'
    suffixes = [',{"_end":"reached"}] junk', "]} junk", '], "more": [{}', ", {}"]
    assert ingest_bodies(
        spark, tmp_path, *(body + suffix for suffix in suffixes)
    ).isEmpty()


def test_raw_json_jobs_use_last_value_of_duplicate_key(spark, tmp_path):
    query_args = write_bronze_json(
        spark,
        tmp_path,
        '{"aircraft": {"icao": "OLD", "gone": 1}, "aircraft": "n/a"}',
        '{"aircraft": [], "aircraft": {"icao": "NEW"}}',
        '{"aircraft": {"icao": "OLD", "icao": 1.50}}',
    )
    backfilled_rows = collect_sorted_rows(
        queries.raw_json_backfill(*query_args), "record_id", "aircraft_icao"
    )
    assert backfilled_rows == [("0", None), ("1", "NEW"), ("2", None)]
    unknown_keys_df = queries.raw_json_unknown_keys(*query_args)
    assert collect_sorted_rows(unknown_keys_df, "path", "records") == [
        ("aircraft.icao", 2)
    ]
