"""Exact quantiles per group, without collecting a group's values in a single task.

Rows are counted per distinct value. A cumulative sum then gives each value's index range within
the sorted group, and a regular aggregate selects the value at any index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.operators.ordered import group_sum, order_groups, sum_before
from airside.sources.scratch import materialize


def histogram(
    df: DataFrame, key: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and value with its count ``n`` and any additional ``aggregates``.

    ``below`` counts the group's rows with a smaller value, and ``size`` is its total row count.
    """
    counts_df = df.groupBy(*key, F.col(value_column).alias("value")).agg(
        F.count("*").alias("n"), *aggregates
    )
    groups = order_groups(materialize(counts_df), key, ["value"])
    return groups.scan(below=sum_before("n"), size=group_sum("n")).rows


def value_at(index_expr: str) -> Column:
    """Aggregate a histogram to the value at a zero-based index, given as SQL in terms of ``size``."""
    return F.expr(
        f"max(if(({index_expr}) BETWEEN below AND below + n - 1, value, NULL))"
    )


def nearest_rank_quantile(quantile: float) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative share is at least ``quantile``."""
    return value_at(f"greatest(ceil({quantile}BD * size) - 1, 0)")


def interpolated_quantile(quantile: float) -> Column:
    """Aggregate a histogram to the quantile, interpolating linearly between adjacent values."""
    index_expr = f"{quantile}BD * (size - 1)"
    lower = value_at(f"floor({index_expr})")
    upper = value_at(f"ceil({index_expr})")
    return lower + F.expr(f"max({index_expr} % 1)") * (upper - lower)
