"""Batch-level key selection (IATA or ICAO code) and validation.

The functions take flattened records with ``batch_id`` and ``record_seq``. They process any number
of batches in one job using only aggregations and joins, so a batch of any size is distributed
across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.keyed import join_lookup

# Upsert keys: replace all rows for a flight code, or only those with the same scheduled times.
FLIGHT_KEY = ("flight_id",)
OPERATION_KEY = ("flight_id", "dep_scheduled", "arr_scheduled")
# Rows that match on these columns are duplicates of the same record.
RECORD_KEY = ("batch_id", "record_seq")

# Aggregate over a batch's candidates: key by IATA code if any record has one, otherwise by ICAO.
_BATCH_KEY_SOURCE = "if(bool_or(key_source = 'iata'), 'iata', 'icao')"


@dataclass(frozen=True)
class LoadRules:
    """Validation and key selection options for a load. The defaults are strict.

    ``null_bad_values`` stores an unconvertible value as null instead of rejecting its batch.
    ``icao_per_record`` keys any record without an IATA code by its ICAO code, even in a batch
    whose other records have IATA codes.
    """

    null_bad_values: bool = False
    icao_per_record: bool = False


STRICT_RULES = LoadRules()
LENIENT_RULES = LoadRules(null_bad_values=True, icao_per_record=True)


def build_candidates(records: DataFrame, rules: LoadRules = STRICT_RULES) -> DataFrame:
    """Add a candidate ``flight_id`` (IATA, falling back to ICAO) and its ``key_source``.

    The id applies only if the record's batch resolves to the same key source. These candidates are
    the input to the validation and selection functions below.
    """
    if rules.null_bad_values:
        records = records.withColumn("unconvertible", F.lit(0))
    flight_id_expr = "coalesce(flight_iata, flight_icao)"
    preferred_code = flight_id_expr if rules.icao_per_record else "flight_iata"
    return records.selectExpr(
        "*",
        f"{flight_id_expr} AS flight_id",
        f"if({preferred_code} IS NULL, 'icao', 'iata') AS key_source",
    )


def get_batch_key_sources(candidates: DataFrame) -> DataFrame:
    """Return each batch's ``key_source`` without running the full validation."""
    return candidates.groupBy("batch_id").agg(
        F.expr(f"{_BATCH_KEY_SOURCE} AS key_source")
    )


def assign_flight_ids(candidates: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the candidates in ``batches`` with their batch's ``key_source`` applied.

    ``flight_id`` is set to null for a record without a code from that source, i.e. an ICAO-only
    record in a mixed batch.
    """
    key_sources = batches.selectExpr("batch_id", "key_source AS _batch_source")
    resolved_columns = {
        "flight_id": F.expr("if(key_source = _batch_source, flight_id, NULL)"),
        "key_source": F.col("_batch_source"),
    }
    joined = join_lookup(candidates, key_sources, ["batch_id"], "inner")
    return joined.withColumns(resolved_columns).drop("_batch_source")


def validate_batches(candidates: DataFrame, per_batch: Sequence[str] = ()) -> DataFrame:
    """Validate deduplicated records, returning one row per batch with its ``per_batch`` columns.

    A batch is ``accepted`` unless a keyed record has an unconvertible value or two keyed records
    share a fully non-null operation key. Rows with a null ``record_seq`` are placeholders, not
    records. Violations are counted for both key sources and the applicable count is selected at
    the end, which avoids joining the key source back to the records.
    """
    is_duplicate = (
        "size > 1 AND dep_scheduled IS NOT NULL AND arr_scheduled IS NOT NULL"
    )
    count_exprs = {
        "keyed_records": "size",
        "unconvertible_values": "unconvertible",
        "repeated_triples": f"if({is_duplicate}, 1, 0)",
        "conflicting_records": f"if({is_duplicate}, size, 0)",
    }
    uses_iata = f"{_BATCH_KEY_SOURCE} = 'iata'"
    operation_stats = candidates.groupBy(
        "batch_id", *per_batch, "key_source", *OPERATION_KEY
    ).agg(
        F.count("record_seq").alias("size"),
        F.sum("unconvertible").alias("unconvertible"),
        F.max("data_retrieved_at").alias("retrieved_at"),
    )
    batch_stats = operation_stats.groupBy("batch_id", *per_batch).agg(
        F.max("retrieved_at").alias("retrieved_at"),
        F.expr(f"{_BATCH_KEY_SOURCE} AS key_source"),
        F.sum("size").alias("records"),
        *(
            F.expr(
                f"""if({uses_iata}, sum(if(key_source = 'iata', {expr}, 0)),
                                  sum(if(flight_id IS NOT NULL, {expr}, 0))) AS {name}"""
            )
            for name, expr in count_exprs.items()
        ),
    )
    return batch_stats.withColumn(
        "accepted", F.expr("unconvertible_values + repeated_triples = 0")
    )


def get_accepted_records(
    candidates: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the records that have a flight id and belong to an accepted batch."""
    return assign_flight_ids(candidates, validation_results.where("accepted")).where(
        "flight_id IS NOT NULL"
    )


def get_latest_batch_per_key(
    accepted_records: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the highest batch id and its key source for each key in the accepted records."""
    uses_iata = "max_by(key_source = 'iata', batch_id)"
    return accepted_records.groupBy(*key).agg(
        F.max("batch_id").alias("batch_id"),
        F.expr(f"if({uses_iata}, 'iata', 'icao') AS key_source"),
    )


def get_latest_record_keys(
    candidates: DataFrame, latest_batches: DataFrame
) -> DataFrame:
    """Return the ``RECORD_KEY`` of the records that remain after upserting the batches in order."""
    return join_lookup(
        candidates, latest_batches, latest_batches.columns, "left_semi"
    ).select(*RECORD_KEY)
