"""Build and publish warehouse models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from airside.functions.times import utc_now
from airside.ingest.bronze import publish_bronze
from airside.models import marts, staging
from airside.operators.parallel import run_concurrently
from airside.sources.inputs import InputTables
from airside.sources.scratch import scratch_space
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_MODEL = "stg_flights"
MARTS = {
    "fct_flights": marts.fct_flights,
    "dim_airlines": marts.dim_airlines,
    "dim_airports": marts.dim_airports,
}
MODELS = (STAGING_MODEL, *MARTS)


class BuildError(RuntimeError):
    """One or more models failed to build. Their existing tables are left in place."""


@dataclass(frozen=True)
class BronzeSource:
    """The bronze input for a build: a DataFrame, and the equivalent SQL for the staging view."""

    rows: DataFrame
    statement: str

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> BronzeSource:
        return cls(warehouse.bronze.read(), warehouse.bronze.select_statement())

    @classmethod
    def of_inputs(cls, inputs: InputTables) -> BronzeSource:
        return cls(
            inputs.bronze, f"SELECT * FROM parquet.`{inputs.path('bronze_flights')}`"
        )


def _layer(name: str) -> str:
    return "staging" if name == STAGING_MODEL else "marts"


def _publish_staging(warehouse: Warehouse, source: BronzeSource) -> None:
    statement = staging.stg_flights_statement(source.statement, source.rows.columns)
    warehouse.publish("staging", STAGING_MODEL, statement, staging.STAGING_COLUMN_NAMES)


def build_models(
    warehouse: Warehouse,
    select: Sequence[str] = MODELS,
    source: BronzeSource | None = None,
    *,
    staged: DataFrame | None = None,
    check: Callable[[DataFrame], object] | None = None,
) -> None:
    """Build and publish the selected models, by default from the warehouse's bronze table.

    The marts depend only on the staging DataFrame, which is computed once unless passed as
    ``staged``. The marts and ``check`` then read it concurrently. A model failure is logged and
    does not block the other models.
    """
    if unknown := sorted(set(select) - set(MODELS)):
        raise ValueError(f"Unknown models {unknown}; choose from {list(MODELS)}")
    source = source or BronzeSource.of_warehouse(warehouse)
    built_at = utc_now()
    errors: dict[str, Exception] = {}

    def build_model(name: str, df: DataFrame) -> None:
        try:
            if name in MARTS:
                mart = warehouse.table("marts", name).overwrite(
                    MARTS[name](df, built_at)
                )
                warehouse.publish_table("marts", name, mart.columns)
            else:
                _publish_staging(warehouse, source)
            log.info("Built %s", warehouse.catalog_name(_layer(name), name))
        except Exception as error:
            log.exception("Could not build %s", name)
            errors[name] = error

    jobs = [partial(build_model, name) for name in MODELS if name in select] + (
        [check] if check else []
    )
    with scratch_space(warehouse.spark) as scratch:
        if staged is None:
            staged = staging.stg_flights(source.rows)
            if len(MARTS.keys() & set(select)) + bool(check) > 1:
                staged = scratch.keep(staged)
        run_concurrently(warehouse.spark, *(partial(job, staged) for job in jobs))
    if errors:
        raise BuildError(f"Could not build {', '.join(errors)}") from next(
            iter(errors.values())
        )


def publish_bronze_views(warehouse: Warehouse) -> None:
    """Point ``bronze.flights`` and the staging view at the bronze rows as they are now."""
    publish_staging = partial(
        _publish_staging, warehouse, BronzeSource.of_warehouse(warehouse)
    )
    run_concurrently(
        warehouse.spark, partial(publish_bronze, warehouse), publish_staging
    )


def publish_warehouse(warehouse: Warehouse) -> None:
    """Publish all existing warehouse tables and views to the catalog without rebuilding them."""
    if warehouse.bronze.exists():
        publish_bronze_views(warehouse)
    if warehouse.archive.exists():
        warehouse.publish_table("bronze", "reports")
    for layer in ("marts", "live", "runs"):
        for name in warehouse.table_names(layer):
            warehouse.publish_table(layer, name)


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published model from the catalog."""
    return warehouse.published(_layer(name), name)


def describe_models(warehouse: Warehouse, names: Sequence[str] = MODELS) -> DataFrame:
    """Return the layer, materialization, row count and column count of each published model."""

    def describe_model(name: str) -> DataFrame:
        df = read_model(warehouse, name)
        return df.selectExpr(
            f"'{name}' AS model",
            f"'{_layer(name)}' AS layer",
            f"'{'table' if name in MARTS else 'view'}' AS materialized",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )

    return reduce(DataFrame.union, map(describe_model, names))
