"""Flatten nested records into the 38 typed feed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airside.functions.conversions import to_integer, to_utc_timestamp
from airside.schemas import (
    FEED_COLUMNS,
    FEED_PATHS,
    INTEGER_COLUMNS,
    RECORD_SCHEMA,
    TIMESTAMP_COLUMNS,
)

# Target type name for each non-string column.
TARGET_TYPES = dict.fromkeys(INTEGER_COLUMNS, "int") | dict.fromkeys(
    TIMESTAMP_COLUMNS, "timestamp"
)
_CONVERSIONS = {"int": to_integer, "timestamp": to_utc_timestamp}


def _get_passthrough_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name not in RECORD_SCHEMA.fieldNames()]


def flatten_sections(records: DataFrame) -> DataFrame:
    """Flatten the nested sections into string columns, passing other columns through."""
    fields = [f"{path} AS {name}" for name, path in FEED_PATHS.items()]
    return records.selectExpr(*_get_passthrough_columns(records), *fields)


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add a converted ``typed_<column>`` for each column with a non-string target type."""
    return df.withColumns(
        {
            f"typed_{name}": _CONVERSIONS[data_type](name)
            for name, data_type in TARGET_TYPES.items()
        }
    )


def is_unconvertible(column: str) -> str:
    """Return a SQL predicate matching non-null values ``with_typed_columns`` failed to convert."""
    return f"({column} IS NOT NULL AND typed_{column} IS NULL)"


def flatten(records: DataFrame) -> DataFrame:
    """Flatten and cast records. Invalid values become null and are counted in ``unconvertible``."""
    failure_count_expr = " + ".join(
        f"int{is_unconvertible(name)}" for name in TARGET_TYPES
    )
    return with_typed_columns(flatten_sections(records)).selectExpr(
        *_get_passthrough_columns(records),
        *(
            f"typed_{name} AS {name}" if name in TARGET_TYPES else name
            for name in FEED_COLUMNS
        ),
        f"{failure_count_expr} AS unconvertible",
    )
