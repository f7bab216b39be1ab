"""Helpers for comparing Spark results with expected rows and expected SQL results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airside.expected_sql import build_expected_sql
from airside.sources.inputs import INPUT_SCHEMAS

# Wall-clock timestamps and random IDs that the expected SQL cannot reproduce. Tested separately.
VOLATILE_COLUMNS = {
    "record_id",
    "ingested_at",
    "record_ingested_at",
    "fact_table_loaded_at",
    "dim_loaded_at",
    "export_name",
}
JSON_COLUMNS = {"raw_json", "record_json"}


def run_duckdb(data_dir, statement):
    """Run a DuckDB statement over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=repr)


def _normalize_rows(table, columns):
    def normalize_value(row, name):
        if name in JSON_COLUMNS and row[name] is not None:
            try:
                return json.dumps(json.loads(row[name]), sort_keys=True)
            except ValueError:
                pass
        return row[name]

    def floats_last_sort_key(row):
        return (
            repr([cell for cell in row if not isinstance(cell, float)]),
            [cell for cell in row if isinstance(cell, float)],
        )

    rows = [
        tuple(normalize_value(row, name) for name in columns)
        for row in table.to_pylist()
    ]
    return sorted(rows, key=floats_last_sort_key)


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on the expected table's columns, ignoring row order."""
    columns = expected.column_names
    actual_rows = _normalize_rows(actual, columns)
    expected_rows = _normalize_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b)
        }
        assert not differences, f"{differences} in {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result, query_name, data_dir):
    """Assert that a DataFrame or Arrow table matches the named query's expected SQL.

    The SQL must cover every result column except those in ``VOLATILE_COLUMNS``.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(data_dir, build_expected_sql(query_name))
    assert set(actual.column_names) - set(expected.column_names) <= VOLATILE_COLUMNS
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
