"""Run metadata: the outcome of each batch and the watermark for incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.conversions import to_utc_timestamp
from airside.functions.times import timestamp_ntz_literal
from airside.sources.tables import Table
from airside.sources.warehouse import Warehouse


def summarize_batch_outcomes(validation_results: DataFrame) -> DataFrame:
    """Return each batch's outcome, its fetched, dropped and ingested counts, and error counts."""
    return validation_results.selectExpr(
        "batch_id",
        "retrieved_at",
        "http_status",
        """CASE WHEN failure IS NOT NULL THEN failure
                WHEN records = 0 THEN 'empty'
                WHEN keyed_records = 0 THEN 'no_keys'
                WHEN NOT accepted THEN 'rejected'
                ELSE 'loaded' END AS outcome""",
        "records AS records_fetched",
        "records - keyed_records AS records_unkeyed",
        "if(accepted, keyed_records, 0) AS rows_ingested",
        "unconvertible_values",
        "repeated_triples",
    )


def log_batches(warehouse: Warehouse, validation_results: DataFrame) -> Table:
    """Upsert batch outcomes into the run log on ``batch_id`` and return the table."""
    table = warehouse.table("runs", "load_log")
    table.upsert(summarize_batch_outcomes(validation_results), ["batch_id"])
    return table


def parse_watermarks(watermarks: DataFrame) -> DataFrame:
    """Parse ``last_timestamp`` into ``marked_at``; null unless it is a date-time with seconds."""
    stripped = F.btrim("last_timestamp", F.lit(" \t\r\n"))
    full_timestamp = F.when(stripped.rlike(r"^.{10}[T ]\d\d:\d\d:\d\d"), stripped)
    return watermarks.withColumn("marked_at", full_timestamp).withColumn(
        "marked_at", to_utc_timestamp("marked_at")
    )


def get_high_watermark(watermarks: DataFrame) -> datetime | None:
    """Return the latest parseable watermark, or None if there is none."""
    return parse_watermarks(watermarks).agg(F.max("marked_at")).first()[0]


def filter_polls_after(responses: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep responses retrieved after the watermark, or all if it is None.

    The predicate is pushed down to the scan.
    """
    if watermark is None:
        return responses
    return responses.where(F.col("retrieved_at") > timestamp_ntz_literal(watermark))


def save_marker(warehouse: Warehouse, loaded_until: datetime) -> None:
    """Advance the stored watermark to ``loaded_until``. The watermark never decreases."""
    high_watermark = F.greatest(F.max("marked_at"), timestamp_ntz_literal(loaded_until))
    watermark_df = parse_watermarks(warehouse.markers.read()).agg(
        F.expr("coalesce(max(run_id), 0) + 1 AS run_id"),
        F.translate(high_watermark.cast("string"), " ", "T").alias("last_timestamp"),
    )
    warehouse.markers.overwrite(watermark_df)
