"""Top-N selection, deduplication and lookup joins by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit inside every map task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(f"{rank_column} <= {limit}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on shared key columns using null-safe equality.

    Adaptive query execution broadcasts a side that is small at runtime and otherwise splits skewed
    partitions. It can only split when both sides come directly from a shuffle, which a lookup just
    aggregated by the join key would not. Null-safe equality hashes differently from a plain
    grouping, so it forces that shuffle on the lookup.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
