"""Generate a data dictionary from a warehouse's published relations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.descriptions import RELATION_DESCRIPTIONS
from airside.sources.warehouse import Warehouse


def _entries(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    df = warehouse.published(layer, name)
    description = warehouse.spark.catalog.getTable(
        warehouse.catalog_name(layer, name)
    ).description
    fields = list(df.schema)
    non_null_counts_sql = ", ".join(f"count({field.name})" for field in fields)
    counts = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )

    def get_by_column_index(values: list[str | None]) -> Column:
        return F.lit(values).cast("array<string>")[F.col("index")]

    return counts.select(
        "row_count", F.posexplode("filled").alias("index", "filled")
    ).select(
        F.lit(f"bronze_{name}" if layer == "bronze" else name).alias("relation"),
        get_by_column_index(df.columns).alias("column_name"),
        F.lit(layer).alias("layer"),
        F.expr("index + 1 AS position"),
        get_by_column_index([field.dataType.simpleString() for field in fields]).alias(
            "data_type"
        ),
        "row_count",
        F.expr("row_count - filled AS null_count"),
        F.lit(description).cast("string").alias("relation_description"),
        get_by_column_index([field.metadata.get("comment") for field in fields]).alias(
            "column_description"
        ),
    )


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return the data type, description and null count of every bronze and model column.

    Each relation is scanned once. Unpublished relations are skipped.
    """
    table_exists = warehouse.spark.catalog.tableExists
    published = [
        relation
        for relation in RELATION_DESCRIPTIONS
        if table_exists(warehouse.catalog_name(*relation))
    ]
    if not published:
        raise FileNotFoundError(f"No table has been written at {warehouse.root}")
    return reduce(
        DataFrame.union, (_entries(warehouse, *relation) for relation in published)
    )
