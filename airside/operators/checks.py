"""Generic data quality checks. Results have one row per check, even for an empty table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_check_results(
    totals_df: DataFrame, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot a single row of ``<check>_<column>`` failure counts into one row per check."""
    stack_args = ", ".join(
        f"'{check}', '{column}', {check}_{column}" for check, column in checks
    )
    unpivoted_df = totals_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, column_name, n)"
    )
    return unpivoted_df.selectExpr(
        "check_name",
        "column_name",
        "coalesce(n, 0) AS failures",
        "coalesce(n, 0) = 0 AS passed",
    )


def check_columns(
    df: DataFrame, not_null: Sequence[str] = (), unique: str | None = None
) -> DataFrame:
    """Run not-null checks and a uniqueness check in one pass.

    A not-null check counts one failure per row with a null. The uniqueness check counts one failure
    per duplicated non-null value.
    """
    checks = [("not_null", column) for column in not_null]
    null_counts = [
        F.count_if(F.isnull(column)).alias(f"not_null_{column}") for column in not_null
    ]
    if unique is None:
        return _unpivot_check_results(df.agg(*null_counts), checks)
    value_counts_df = df.groupBy(unique).agg(
        F.count(unique).alias("_rows"), *null_counts
    )
    totals_df = value_counts_df.agg(
        F.expr(f"count_if(_rows > 1) AS unique_{unique}"),
        *(
            F.sum(f"not_null_{column}").alias(f"not_null_{column}")
            for column in not_null
        ),
    )
    return _unpivot_check_results(totals_df, [*checks, ("unique", unique)])


@dataclass(frozen=True)
class Relationship:
    """A foreign key: non-null ``child_column`` values should be in the parent's ``parent_column``."""

    child_column: str
    parent_table: str
    parent: DataFrame
    parent_column: str


def check_relationships(
    child_df: DataFrame, relationships: Sequence[Relationship]
) -> DataFrame:
    """Check foreign keys in one pass, pre-aggregating so that only distinct values are joined."""
    stack_args = ", ".join(
        f"{i}, string({rel.child_column})" for i, rel in enumerate(relationships)
    )
    child_counts_df = (
        child_df.selectExpr(
            f"stack({len(relationships)}, {stack_args}) AS (test, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("test", "value")
        .agg(F.count("*").alias("uses"))
    )
    check_ids_by_parent: dict[tuple[str, str], list[int]] = {}
    for i, rel in enumerate(relationships):
        check_ids_by_parent.setdefault(
            (rel.parent_table, rel.parent_column), []
        ).append(i)
    parent_keys_df = reduce(
        DataFrame.union,
        (
            relationships[check_ids[0]]
            .parent.selectExpr(f"string({column}) AS value")
            .distinct()
            .select(
                F.explode(F.lit(check_ids)).alias("test"),
                "value",
                F.lit(True).alias("known"),
            )
            for (_, column), check_ids in check_ids_by_parent.items()
        ),
    )
    result_structs = ", ".join(
        f"""struct('{rel.child_column}' AS child_column, '{rel.parent_table}' AS parent_table,
                   coalesce(sum(if(test = {i}, uses, 0)), 0) AS checked_rows,
                   coalesce(sum(if(test = {i} AND known IS NULL, uses, 0)), 0) AS failures,
                   count_if(test = {i} AND known IS NULL) AS missing_values)"""
        for i, rel in enumerate(relationships)
    )
    return (
        child_counts_df.join(parent_keys_df, ["test", "value"], "left")
        .selectExpr(f"array({result_structs}) AS results")
        .selectExpr("inline(results)")
        .selectExpr("*", "failures = 0 AS passed")
    )
