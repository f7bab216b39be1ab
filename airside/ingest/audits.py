"""Dry runs of a load: what it would drop, reject and replace, and why. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ingest.batches import (
    LoadRules,
    get_accepted_records,
    build_candidates,
    assign_flight_ids,
    get_batch_key_sources,
)
from airside.ingest.flatten import (
    TARGET_TYPES,
    is_unconvertible,
    flatten_sections,
    with_typed_columns,
)
from airside.ingest.incoming import flatten_decoded_records, validate_incoming_batches
from airside.operators.keyed import join_lookup


def audit_flight_ids(records: DataFrame) -> DataFrame:
    """Report each record's flight id and whether it is kept or recoverable by its ICAO code."""
    flight_codes = flatten_sections(records).select(
        "record_seq", "batch_id", "flight_iata", "flight_icao"
    )
    key_sources = get_batch_key_sources(build_candidates(flight_codes))
    return assign_flight_ids(
        build_candidates(flight_codes.distinct()), key_sources
    ).selectExpr(
        "record_seq",
        "batch_id",
        "key_source",
        "flight_id",
        "flight_id IS NOT NULL AS kept",
        "flight_id IS NULL AND flight_icao IS NOT NULL AS recoverable",
    )


def check_constraints(records: DataFrame) -> DataFrame:
    """Check each batch against bronze's constraints: non-null flight id, unique operation key."""
    # Conversion errors are ignored here, so only the two scheduled times need converting.
    candidates = build_candidates(
        flatten_decoded_records(records), LoadRules(null_bad_values=True)
    )
    return validate_incoming_batches(candidates).selectExpr(
        "batch_id",
        "records",
        "records - keyed_records AS null_flight_ids",
        "repeated_triples",
        "conflicting_records",
        "repeated_triples = 0 AS passed",
    )


def unconvertible_values(records: DataFrame) -> DataFrame:
    """List each value that fails type conversion and whether it causes its batch to be rejected."""
    flattened = flatten_sections(records)
    error_exprs = ", ".join(f"""if({is_unconvertible(name)},
               struct('{name}' AS column_name, '{target_type}' AS target_type, {name} AS raw_value),
               NULL)""" for name, target_type in TARGET_TYPES.items())
    id_columns = ["record_seq", "batch_id", "flight_iata", "flight_icao"]
    conversion_errors = (
        with_typed_columns(flattened)
        .selectExpr(*id_columns, f"inline(array({error_exprs}))")
        .where("column_name IS NOT NULL")
        .distinct()
    )
    return assign_flight_ids(
        build_candidates(conversion_errors),
        get_batch_key_sources(build_candidates(flattened)),
    ).selectExpr(
        "record_seq",
        "column_name",
        "batch_id",
        "target_type",
        "raw_value",
        "flight_id IS NOT NULL AS blocks_batch",
    )


def find_first_replacements(records: DataFrame) -> DataFrame:
    """Return the first accepted batch and its retrieval time for each flight id to be written."""
    candidates = build_candidates(flatten_decoded_records(records))
    # Bitwise NOT reverses the batch id order, so a single max picks the first batch and its time.
    first_batch = F.expr("max(struct(~batch_id AS reversed_id, data_retrieved_at))")
    return (
        get_accepted_records(candidates, validate_incoming_batches(candidates))
        .groupBy("flight_id")
        .agg(first_batch.alias("first"))
        .selectExpr(
            "flight_id",
            "~first.reversed_id AS removed_by_batch",
            "first.data_retrieved_at AS replaced_at",
        )
    )


def find_replaced_rows(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Return the bronze rows a load would replace, flagging those newer than their replacement."""
    return join_lookup(
        bronze, find_first_replacements(records), ["flight_id"], "inner"
    ).selectExpr(
        "record_id",
        "flight_id",
        "dep_scheduled",
        "data_retrieved_at",
        "removed_by_batch",
        "coalesce(data_retrieved_at > replaced_at, false) AS was_newer",
    )


def find_unchanged_rows(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Return the bronze rows a load would leave unchanged."""
    return join_lookup(
        bronze, find_first_replacements(records), ["flight_id"], "left_anti"
    )
