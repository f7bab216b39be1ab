"""Create, load, query and export the bronze table."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.times import timestamp_ntz_literal, utc_now
from airside.ingest.batches import (
    FLIGHT_KEY,
    get_accepted_records,
    get_latest_record_keys,
    get_latest_batch_per_key,
)
from airside.ingest.incoming import IncomingBatches
from airside.ingest.run_log import log_batches
from airside.operators.keyed import join_lookup
from airside.schemas import BRONZE_COLUMNS, STORED_BRONZE_SCHEMA
from airside.sources import files
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lineage columns for rows loaded from a response, aliased to the response column names.
POLL_LINEAGE = ("batch_id AS poll_id", "int(record_seq) AS position")

_MAX_BATCH_ID = 2**63 - 1


@dataclass(frozen=True)
class LoadResult:
    """The rows inserted by a load, as stored, and the bronze version before the load."""

    inserted: DataFrame
    row_count: int
    version_before: int


def conform_to_bronze_schema(df: DataFrame) -> DataFrame:
    """Select, order and cast columns to the stored bronze schema. Missing columns become null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in STORED_BRONZE_SCHEMA
        )
    )


def with_audit_columns(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add a random ``record_id`` and the ``ingested_at`` timestamp to each record."""
    return records.withColumns(
        {"record_id": F.uuid(), "ingested_at": timestamp_ntz_literal(loaded_at)}
    )


def create_bronze(warehouse: Warehouse, initial_df: DataFrame | None = None) -> None:
    """Create the bronze table if it does not exist, optionally seeded with ``initial_df``."""
    table = warehouse.bronze
    if not table.exists():
        table.overwrite(
            table.read() if initial_df is None else conform_to_bronze_schema(initial_df)
        )


def same_or_later_batch(stored: DataFrame, incoming: IncomingBatches) -> DataFrame:
    """Protect stored rows from the same or earlier batches, so loads can run in any order."""
    # When batches arrive in order, Parquet statistics let this filter skip the whole table.
    protected = stored.where(F.col("batch_id") >= incoming.lowest_batch)
    return protected.withColumn("outranks", F.col("batch_id"))


def every_stored_row(stored: DataFrame, incoming: IncomingBatches) -> DataFrame:
    """Protect all stored rows from all batches, so a load only inserts new keys."""
    return stored.withColumn("outranks", F.lit(_MAX_BATCH_ID))


def load_bronze(
    warehouse: Warehouse,
    incoming: IncomingBatches,
    key: Sequence[str] = FLIGHT_KEY,
    *,
    protect: Callable[[DataFrame, IncomingBatches], DataFrame] | None = None,
) -> LoadResult:
    """Upsert the accepted batches in order, each replacing all stored rows with matching keys.

    Creates the table if needed and writes each batch's outcome to the run log. Rerunning a load
    adds no rows. ``protect`` returns the stored rows whose keys must not be overwritten, with
    ``outranks`` set to the highest batch ID that each row takes precedence over.
    """
    table = warehouse.bronze
    checkpoint = incoming.scratch.keep
    version_before = table.version()
    latest_batches = get_latest_batch_per_key(
        get_accepted_records(incoming.candidates, incoming.verdicts), key
    )
    if protect and version_before:
        latest_batches = _drop_superseded_keys(
            checkpoint(latest_batches), protect(table.read(), incoming), key
        )
    latest_records = incoming.records(
        checkpoint(get_latest_record_keys(incoming.candidates, latest_batches))
    )

    inserted = table.upsert(
        conform_to_bronze_schema(with_audit_columns(latest_records, utc_now())), key
    )
    result = LoadResult(inserted, inserted.count(), version_before)
    run_log = log_batches(warehouse, incoming.verdicts)
    log.info(
        "Inserted %d rows into bronze from %d batches",
        result.row_count,
        incoming.batches,
    )
    if incoming.rejected_batches:
        log.warning(
            "Rejected %d batches; see %s", incoming.rejected_batches, run_log.path
        )
    return result


def _drop_superseded_keys(
    latest_batches: DataFrame, protected: DataFrame, key: Sequence[str]
) -> DataFrame:
    conflicts = join_lookup(
        protected.select(*key, "outranks"), latest_batches, key, "inner"
    )
    superseded_keys = conflicts.where("batch_id <= outranks").select(*key).distinct()
    return join_lookup(latest_batches, superseded_keys, key, "left_anti")


def publish_bronze(warehouse: Warehouse, source: str | None = None) -> None:
    """Publish the 45 columns of the current table, or of a SELECT, as ``bronze.flights``."""
    source = source or warehouse.bronze.select_statement()
    statement = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM ({source})"
    warehouse.publish("bronze", "flights", statement, BRONZE_COLUMNS)


def query_bronze(bronze: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement with ``bronze`` registered as the temp view ``bronze_flights``."""
    bronze.createOrReplaceTempView("bronze_flights")
    return bronze.sparkSession.sql(statement)


def export_bronze(bronze: DataFrame, output_dir: str) -> str:
    """Write the 45 columns to ``<output_dir>/flights_<timestamp>.parquet`` and return the path.

    Existing exports are never overwritten: if the path is taken, this waits for the next second.
    """
    while files.exists(bronze.sparkSession, path := _build_export_path(output_dir)):
        time.sleep(0.25)
    bronze.selectExpr(*BRONZE_COLUMNS).write.parquet(path)
    log.info("Exported bronze to %s", path)
    return path


def _build_export_path(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/flights_{utc_now():%Y%m%d_%H%M%S}.parquet"
