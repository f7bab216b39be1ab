"""Detect schema drift and backfill columns using the raw JSON stored with each bronze row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from airside.functions.json_text import parse_json, parse_json_object
from airside.operators.keyed import join_lookup
from airside.schemas import FEED_PATHS, SECTION_FIELDS
from airside.sources.warehouse import Warehouse

KNOWN_PATHS = (*SECTION_FIELDS, *FEED_PATHS.values())
_JSON_OBJECT_TYPE = MapType(StringType(), StringType())


def _extract_unknown_fields() -> Column:
    """Return (path, filled) for each unmapped field in ``top`` and ``sections``, in order."""
    maps_by_prefix = {"": "top"} | {
        f"{section}.": f"sections.{section}" for section in SECTION_FIELDS
    }
    fields_expr = " || ".join(
        f"""transform(coalesce(map_entries({map_column}), array()),
                      m -> struct('{prefix}' || m.key AS path, m.value IS NOT NULL AS filled))"""
        for prefix, map_column in maps_by_prefix.items()
    )
    known_paths = ", ".join(f"'{path}'" for path in KNOWN_PATHS)
    return F.expr(f"filter({fields_expr}, m -> m.path NOT IN ({known_paths}))")


def find_unknown_keys(bronze: DataFrame) -> DataFrame:
    """Summarize top-level and section-level keys in ``raw_json`` that map to no bronze column."""
    raw_json = F.col("raw_json")
    sections_schema = StructType(
        [StructField(section, _JSON_OBJECT_TYPE) for section in SECTION_FIELDS]
    )
    # If a key is duplicated within a record, keep only its last occurrence.
    last_occurrences = """
        if(size(array_distinct(members.path)) = size(members), members,
           filter(members,
                  (m, i) -> NOT array_contains(slice(members.path, i + 2, size(members)), m.path)))
    """
    return (
        bronze.withColumn(
            "sections",
            parse_json_object(raw_json, sections_schema, exact_numbers=False),
        )
        .withColumn(
            "top",
            F.when(F.isnotnull("sections"), parse_json(raw_json, _JSON_OBJECT_TYPE)),
        )
        .withColumn("members", _extract_unknown_fields())
        .selectExpr("data_retrieved_at", f"inline({last_occurrences})")
        .groupBy("path")
        .agg(
            F.count("*").alias("records"),
            F.count_if("filled").alias("filled"),
            F.min("data_retrieved_at").alias("first_seen"),
            F.max("data_retrieved_at").alias("last_seen"),
        )
    )


def fill_from_raw_json(
    bronze: DataFrame, column: str, section: str, field: str
) -> DataFrame:
    """Fill nulls in a string column from ``section.field`` where that value is a JSON string."""
    # A variant preserves the JSON type, distinguishing the string "42" from the number 42.
    schema = StructType().add(section, StructType().add(field, VariantType()))
    value = parse_json_object(F.col("raw_json"), schema, exact_numbers=False)[section][
        field
    ]
    is_string = F.expr("schema_of_variant(_value) <=> 'STRING'")
    return (
        bronze.withColumn("_value", value)
        .withColumn(
            column,
            F.coalesce(column, F.when(is_string, F.col("_value").cast("string"))),
        )
        .drop("_value")
    )


def backfill_column(
    warehouse: Warehouse, column: str, section: str, field: str
) -> DataFrame:
    """Backfill a bronze column from raw JSON and return the table with a ``was_filled`` flag.

    The table is rewritten only if at least one value can be filled.
    """
    before = after = warehouse.bronze.read()
    backfill_candidates = fill_from_raw_json(
        before.where(F.isnull(column)), column, section, field
    )
    if not backfill_candidates.dropna(subset=[column]).isEmpty():
        after = warehouse.bronze.overwrite(
            fill_from_raw_json(before, column, section, field)
        )
    already_populated = before.dropna(subset=[column]).selectExpr(
        "record_id", "true AS _had_value"
    )
    return (
        join_lookup(after, already_populated, ["record_id"])
        .withColumn(
            "was_filled", F.expr(f"{column} IS NOT NULL AND _had_value IS NULL")
        )
        .drop("_had_value")
    )
