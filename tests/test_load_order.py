"""Test that loading multiple batches in one job matches a sequential Python reference."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import groupby

import pytest

from airside.ingest.batches import (
    FLIGHT_KEY,
    LENIENT_RULES,
    OPERATION_KEY,
    STRICT_RULES,
)
from airside.ingest.bronze import create_bronze, load_bronze
from airside.ingest.incoming import from_records
from airside.schemas import FEED_PATHS, INTEGER_COLUMNS, TIMESTAMP_COLUMNS
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from tests.builders import EdgeCaseGenerator, write_data_folder
from tests.compare import collect_sorted_rows


def get_field_text(record, column):
    section, _, field = FEED_PATHS[column].rpartition(".")
    return ((record[section] if section else record) or {}).get(field)


def get_field_timestamp(record, column):
    text = get_field_text(record, column)
    if text is None or text in EdgeCaseGenerator.BAD_VALUES:
        return None
    timestamp = datetime.fromisoformat(text.strip())
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def apply_batch(table, batch, key, rules):
    batch_has_iata = any(
        get_field_text(record, "flight_iata") is not None for record in batch
    )
    rows = []
    for record in batch:
        flight_id = get_field_text(record, "flight_iata")
        if flight_id is None and (rules.icao_per_record or not batch_has_iata):
            flight_id = get_field_text(record, "flight_icao")
        if flight_id is None:
            continue
        raw_values = {
            get_field_text(record, column)
            for column in INTEGER_COLUMNS + TIMESTAMP_COLUMNS
        }
        if raw_values & set(EdgeCaseGenerator.BAD_VALUES) and not rules.null_bad_values:
            return table
        timestamps = {
            column: get_field_timestamp(record, column) for column in OPERATION_KEY[1:]
        }
        rows.append(
            {"record_seq": record["record_seq"], "flight_id": flight_id} | timestamps
        )

    operation_keys = [tuple(row[column] for column in OPERATION_KEY) for row in rows]
    non_null_keys = [
        operation_key for operation_key in operation_keys if None not in operation_key
    ]
    if len(set(non_null_keys)) < len(non_null_keys):
        return table
    upsert_keys = {tuple(row[column] for column in key) for row in rows}
    return [
        row for row in table if tuple(row[column] for column in key) not in upsert_keys
    ] + rows


@pytest.mark.parametrize(
    ("key", "rules"),
    [
        (FLIGHT_KEY, STRICT_RULES),
        (OPERATION_KEY, STRICT_RULES),
        (FLIGHT_KEY, LENIENT_RULES),
    ],
)
def test_multi_batch_load_matches_sequential_upserts(
    spark, warehouse, tmp_path, key, rules
):
    tables = EdgeCaseGenerator(seed=5).tables()
    records_by_seq = {
        record["record_seq"]: record for record in tables["flight_records"]
    }
    sorted_records = sorted(
        records_by_seq.values(), key=lambda record: record["batch_id"]
    )
    table = tables["bronze_flights"]
    for _, batch in groupby(sorted_records, lambda record: record["batch_id"]):
        table = apply_batch(table, list(batch), key, rules)
    columns = ("record_seq", *OPERATION_KEY)
    expected = sorted(
        (tuple(row.get(column) for column in columns) for row in table), key=repr
    )

    inputs = InputTables(spark, write_data_folder(tmp_path / "data", **tables))
    for _ in range(2):
        create_bronze(warehouse, inputs.bronze)
        with scratch_space(spark) as scratch:
            load_bronze(warehouse, from_records(inputs.records, scratch, rules), key)
        assert collect_sorted_rows(warehouse.bronze.read(), *columns) == expected
