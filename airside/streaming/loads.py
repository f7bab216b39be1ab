"""Streaming ingestion: load API responses into bronze as they arrive instead of in hourly runs.

Each flight keeps the row from its highest poll ID, so late or duplicate polls cannot overwrite
newer data, and an interrupted micro-batch can safely be replayed from the start.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airside.ingest.bronze import LoadResult, load_bronze, same_or_later_batch
from airside.ingest.incoming import from_responses
from airside.models.build import publish_bronze_views
from airside.plans.elt import finish_run
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse
from airside.streaming import deliveries


def _load(
    warehouse: Warehouse, delivered: DataFrame
) -> tuple[datetime | None, LoadResult]:
    """Upsert one micro-batch into bronze; return its latest poll time and the load result."""
    with scratch_space(warehouse.spark) as scratch:
        incoming = from_responses(delivered, scratch)
        load_result = load_bronze(warehouse, incoming, protect=same_or_later_batch)
    return incoming.last_retrieved_at, load_result


def start_ingest(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that validates each micro-batch of polls and upserts it into bronze."""

    def load_and_publish(delivered: DataFrame, batch_id: int) -> None:
        _load(warehouse, delivered)
        publish_bronze_views(warehouse)

    checkpoint = warehouse.path("runs", "ingest_checkpoint")
    return deliveries.start(responses, checkpoint, load_and_publish, every)


def start_elt(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch, then refresh the models, test them and save the run marker."""

    def load_and_build(delivered: DataFrame, batch_id: int) -> None:
        loaded_until, load_result = _load(warehouse, delivered)
        finish_run(warehouse, loaded_until, only=load_result)

    checkpoint = warehouse.path("runs", "elt_checkpoint")
    return deliveries.start(responses, checkpoint, load_and_build, every)
