"""The ELT pipeline: load responses into bronze, rebuild and test the models, save the watermark."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airside.ingest.batches import STRICT_RULES, LoadRules
from airside.ingest.bronze import LoadResult, create_bronze, load_bronze, publish_bronze
from airside.ingest.incoming import from_responses
from airside.ingest.run_log import get_high_watermark, filter_polls_after, save_marker
from airside.models import build
from airside.models.refresh import refresh_models
from airside.operators.parallel import run_concurrently
from airside.quality.model_tests import run_staging_tests
from airside.sources.client import FeedOptions, Transport, over_http
from airside.sources.feed import request_polls
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunMarkers:
    """The high watermark before and after a resumed load; None where no watermark existed."""

    old: datetime | None
    new: datetime | None


def finish_run(
    warehouse: Warehouse, loaded_until: datetime | None, only: LoadResult | None = None
) -> None:
    """Publish bronze, rebuild the models from it, test them and save the watermark.

    With ``only``, just that load's flights are refreshed where possible. A failed test only logs a
    warning. A failed build raises, so the watermark does not advance.
    """
    rebuild = partial(refresh_models, load=only) if only else build.build_models
    run_concurrently(
        warehouse.spark,
        partial(rebuild, warehouse, check=partial(run_staging_tests, warehouse)),
        partial(publish_bronze, warehouse),
    )
    if loaded_until:
        save_marker(warehouse, loaded_until)


def run(
    responses: DataFrame,
    warehouse: Warehouse,
    initial_bronze_df: DataFrame | None = None,
    rules: LoadRules = STRICT_RULES,
) -> DataFrame | None:
    """Load all records from the responses and finish the run.

    A missing bronze table is initialized from ``initial_bronze_df``. Returns the stored fact table,
    or None if no poll yielded a record, in which case nothing is written.
    """
    with scratch_space(warehouse.spark) as scratch:
        incoming = from_responses(responses, scratch, rules)
        if not incoming.record_count:
            log.warning(
                "None of %d polls yielded a record; nothing to do", incoming.batches
            )
            return None
        create_bronze(warehouse, initial_bronze_df)
        load_bronze(warehouse, incoming)
    finish_run(warehouse, incoming.last_retrieved_at)
    return build.read_model(warehouse, "fct_flights")


def resume(
    responses: DataFrame, warehouse: Warehouse, rules: LoadRules = STRICT_RULES
) -> RunMarkers:
    """Load only the polls retrieved after the saved watermark, then advance it.

    The watermark is saved last. If a run is interrupted before then, the next run reloads the same
    polls, replacing their rows instead of duplicating them.
    """
    watermark = get_high_watermark(warehouse.markers.read())
    with scratch_space(warehouse.spark) as scratch:
        pending = from_responses(
            filter_polls_after(responses, watermark), scratch, rules
        )
        if not pending.batches:
            log.info("No polls are pending after %s", watermark)
            return RunMarkers(watermark, watermark)
        load_bronze(warehouse, pending)
    build.publish_bronze_views(warehouse)
    save_marker(warehouse, pending.last_retrieved_at)
    return RunMarkers(watermark, pending.last_retrieved_at)


def land_responses(
    polls: DataFrame,
    warehouse: Warehouse,
    options: FeedOptions,
    transport: Transport = over_http,
) -> DataFrame:
    """Poll the feed, append the raw responses to ``bronze/responses`` and return the stored rows.

    Loading from the stored copy means that retries and replays never call the API again.
    """
    landed_df = warehouse.table("bronze", "responses").append(
        request_polls(polls, options, transport)
    )
    failure_counts_df = (
        landed_df.where("NOT http_status <=> 200").groupBy("http_status").count()
    )
    for status, count in failure_counts_df.collect():
        log.warning("%d requests failed with status %s", count, status)
    return landed_df
