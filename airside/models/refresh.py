"""Incremental model refresh after a single load."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from airside.ingest.batches import FLIGHT_KEY
from airside.ingest.bronze import LoadResult
from airside.models.build import MODELS, build_models
from airside.models.marts import DIMENSION_INPUT_COLUMNS, fct_flights
from airside.models.staging import stg_flights
from airside.operators.parallel import run_concurrently
from airside.sources.scratch import scratch_space
from airside.sources.tables import Table
from airside.sources.warehouse import Warehouse

_FACT_TABLE = "fct_flights"


def refresh_models(
    warehouse: Warehouse,
    load: LoadResult,
    check: Callable[[DataFrame], object] | None = None,
) -> None:
    """Refresh incrementally after a load keyed by flight id; the result matches ``build_models``.

    The load replaced all bronze rows for its flights, so their fact rows depend only on the
    inserted rows; a flight with no valid row left is deleted. A materialized copy of staging is
    maintained the same way. Its codes and names are read once, for both dimensions and ``check``.

    Both tables record the bronze version they reflect. If that is not the version just before the
    load, because of an interrupted run or a write by another job, they are fully rebuilt.
    """
    staging_table = warehouse.table("staging", "current_flights")
    fact_table = warehouse.table("marts", _FACT_TABLE)
    bronze_version = warehouse.bronze.version()
    if staging_table.progress() == fact_table.progress() == load.version_before:
        source_df = load.inserted
        write = partial(
            Table.upsert, key=FLIGHT_KEY, progress=bronze_version, remove=load.inserted
        )
    else:
        source_df = warehouse.bronze.read()
        write = partial(Table.overwrite, progress=bronze_version)
    changed_df = write(staging_table, stg_flights(source_df))

    def refresh_fact() -> None:
        written_df = write(fact_table, fct_flights(changed_df))
        warehouse.publish_table("marts", _FACT_TABLE, written_df.columns)

    def rebuild_other_models() -> None:
        with scratch_space(warehouse.spark) as scratch:
            codes_df = scratch.keep(
                staging_table.read().select(
                    *DIMENSION_INPUT_COLUMNS, "flight_identifier"
                )
            )
            other_models = [name for name in MODELS if name != _FACT_TABLE]
            build_models(warehouse, other_models, staged=codes_df, check=check)

    run_concurrently(warehouse.spark, refresh_fact, rebuild_other_models)
