"""Prepare a load by flattening and validating records from any of the three input sources.

This module never accesses the warehouse, so every batch is validated before bronze changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.ingest.batches import (
    OPERATION_KEY,
    RECORD_KEY,
    STRICT_RULES,
    LoadRules,
    build_candidates,
    validate_batches,
)
from airside.ingest.flatten import flatten
from airside.ingest.responses import parse_records, explode_responses
from airside.operators.bloom import apply_bloom_filter
from airside.operators.keyed import first_per_key
from airside.operators.parallel import fits_broadcast, repartition_if_small
from airside.schemas import RECORD_SCHEMA
from airside.sources.scratch import Scratch

# Each poll is a batch, and a record's position in the response is its sequence number.
_POLL_TO_BATCH_COLUMNS = {
    "poll_id": "batch_id",
    "position": "record_seq",
    "retrieved_at": "data_retrieved_at",
    "record_json": "raw_json",
}
# Request metadata columns and their types. Null for batches that did not come from a poll.
_REQUEST_COLUMN_TYPES = {"http_status": "int", "failure": "string"}


@dataclass(frozen=True)
class IncomingBatches:
    """Candidate records and per-batch validation results, usable while the scratch space is open.

    ``prepare`` transforms any subset of ``source`` into candidates. Both ``source`` and
    ``candidates`` may contain duplicates.
    """

    source: DataFrame
    prepare: Callable[[DataFrame], DataFrame]
    candidates: DataFrame
    verdicts: DataFrame
    scratch: Scratch
    batches: int
    lowest_batch: int | None
    rejected_batches: int
    record_count: int
    last_retrieved_at: datetime | None

    def records(self, keys: DataFrame) -> DataFrame:
        """Return the full, deduplicated candidate records for the given ``RECORD_KEY`` values.

        Load decisions use a few narrow columns, so only this step shuffles wide rows. The join and
        deduplication share one shuffle on the record key, which avoids skew by flight or batch.
        Keys too large to broadcast are applied as a Bloom filter to prune rows before the shuffle.
        """
        prefiltered = (
            self.source
            if fits_broadcast(keys)
            else apply_bloom_filter(self.source, keys)
        )
        matched = prefiltered.join(keys, list(RECORD_KEY), "left_semi")
        return self.prepare(first_per_key(matched, RECORD_KEY, ["record_seq"]))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses, keeping duplicates. An empty poll yields a row with null ``record_seq``."""
    return flatten(
        parse_records(explode_responses(responses)).withColumnsRenamed(
            _POLL_TO_BATCH_COLUMNS
        )
    )


def flatten_decoded_records(records: DataFrame) -> DataFrame:
    """Flatten decoded records and serialize each to ``raw_json``, keeping duplicates."""
    raw_json = F.to_json(
        F.struct(*RECORD_SCHEMA.fieldNames()), {"ignoreNullFields": "false"}
    )
    renamed = records.withColumnRenamed("retrieved_at", "data_retrieved_at")
    return flatten(renamed.withColumn("raw_json", raw_json))


def validate_incoming_batches(candidates: DataFrame) -> DataFrame:
    """Deduplicate and validate, returning one row per batch with its HTTP status and failure."""
    request_columns = (
        name if name in candidates.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _REQUEST_COLUMN_TYPES.items()
    )
    validation_input = candidates.selectExpr(
        *RECORD_KEY,
        *request_columns,
        "data_retrieved_at",
        "unconvertible",
        "key_source",
        *OPERATION_KEY,
    )
    return validate_batches(
        validation_input.distinct(), per_batch=list(_REQUEST_COLUMN_TYPES)
    )


def from_responses(
    responses: DataFrame, scratch: Scratch, rules: LoadRules = STRICT_RULES
) -> IncomingBatches:
    """Prepare batches from raw responses, materialized so later passes can prune columns."""
    flattened = scratch.keep(
        flatten_responses(repartition_if_small(responses, "poll_id"))
    )
    return _build_incoming_batches(
        flattened, lambda df: build_candidates(df, rules), scratch
    )


def from_records(
    records: DataFrame, scratch: Scratch, rules: LoadRules = STRICT_RULES
) -> IncomingBatches:
    """Prepare batches from decoded, nested records."""
    return _build_incoming_batches(
        records,
        lambda df: build_candidates(flatten_decoded_records(df), rules),
        scratch,
    )


def from_archive(
    reports: DataFrame, scratch: Scratch, rules: LoadRules = STRICT_RULES
) -> IncomingBatches:
    """Prepare batches from archived reports, which are already flat and typed but lack raw JSON."""
    renamed = reports.withColumnRenamed("report_id", "record_seq")
    flattened = renamed.withColumn("unconvertible", F.lit(0))
    return _build_incoming_batches(
        flattened, lambda df: build_candidates(df, rules), scratch
    )


def _build_incoming_batches(
    source: DataFrame, prepare: Callable[[DataFrame], DataFrame], scratch: Scratch
) -> IncomingBatches:
    candidates = prepare(source)
    validation_results = scratch.keep(validate_incoming_batches(candidates))
    totals = validation_results.selectExpr(
        "count(*) AS batches",
        "min(batch_id) AS lowest_batch",
        "count_if(NOT accepted) AS rejected_batches",
        "coalesce(sum(records), 0) AS record_count",
        "max(retrieved_at) AS last_retrieved_at",
    ).first()
    return IncomingBatches(
        source, prepare, candidates, validation_results, scratch, **totals.asDict()
    )
