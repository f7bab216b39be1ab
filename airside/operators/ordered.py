"""Skew-tolerant window functions over ordered groups.

A plain window sends each group to one task, which fails when one airline, airport or aircraft
accounts for a large share of the rows. ``order_groups`` first estimates the largest group's size,
without shuffling the rows. If every group fits in a task, the scans below use plain windows.
Otherwise, the rows are range-partitioned into equally sized slices; each scan runs within the
slices, and a one-row summary of each slice propagates its result to the others. Both strategies
return the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airside.functions.times import as_column
from airside.operators.keyed import join_lookup
from airside.sources.scratch import materialize

# Groups up to this many rows never trigger slicing, regardless of their share of the data.
UNSLICED_ROWS_SETTING = "spark.airside.unslicedGroupRows"
_UNSLICED_ROWS = 100_000

_SLICE_COLUMN = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function and the logic to combine its results across slices.

    ``over(value, window)`` is the function itself. ``summary(value, sort_key)`` aggregates a slice
    to a single value. ``merge(local, carry)`` combines the result within a slice with the result
    of the same function over the summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(*columns: Column | str) -> Scan:
    """Build a lag scan: a struct of the previous row's columns, null on a group's first row."""
    return Scan(
        F.struct(*columns),
        lambda col, window: F.lag(col).over(window),
        F.max_by,
        F.coalesce,
    )


def following(*columns: Column | str) -> Scan:
    """Build a lead scan: a struct of the next row's columns, null on a group's last row."""
    return Scan(
        F.struct(*columns),
        lambda col, window: F.lead(col).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over the group's preceding rows, or 0 if there are none."""
    return Scan(
        as_column(value),
        over=lambda col, window: F.coalesce(
            F.sum(col).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
        ),
        summary=lambda col, _: F.sum(col),
        merge=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def rows_before() -> Scan:
    """Build a scan for the row's zero-based index within its group."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum non-null value over the group's preceding rows."""
    return Scan(
        as_column(value),
        over=lambda col, window: F.max(col).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda col, _: F.max(col),
        merge=F.greatest,
    )


def group_max(value: Column | str) -> Scan:
    """Build a scan for the maximum non-null value in the whole group."""
    return _whole_group_scan(F.max, as_column(value))


def group_sum(value: Column | str) -> Scan:
    """Build a scan for the sum over the whole group."""
    return _whole_group_scan(F.sum, as_column(value))


def group_size() -> Scan:
    """Build a scan for the group's row count."""
    return group_sum(F.lit(1))


def _whole_group_scan(aggregate: Callable[[Column], Column], value: Column) -> Scan:
    return Scan(
        value,
        over=lambda col, window: aggregate(col).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda col, _: aggregate(col),
        merge=lambda local, carry: F.coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``. Create with ``order_groups``.

    ``cut_groups`` is None unless the rows are sliced. It then lists the first and last group of
    every slice, the only ones that can span slices: at most two rows per shuffle partition.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    cut_groups: DataFrame | None = None

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows; subsequent scans see only those matching ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def derive(self, **columns: Column) -> OrderedGroups:
        """Add columns from row-level expressions."""
        return replace(self, rows=self.rows.withColumns(columns))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add a new column for each scan."""
        partition_key = (
            self.key if self.cut_groups is None else [_SLICE_COLUMN, *self.key]
        )
        window = Window.partitionBy(*partition_key).orderBy(*self.order)
        local_result = self.derive(
            **{name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        if self.cut_groups is None:
            return local_result
        merged_columns = {
            name: scan.merge(F.col(name), F.col(f"_carry.{name}"))
            for name, scan in scans.items()
        }
        joined_df = join_lookup(
            local_result.rows, F.broadcast(self._carries(scans)), partition_key
        )
        return replace(self, rows=joined_df.withColumns(merged_columns).drop("_carry"))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the carry values for each slice of a boundary group from its other slices."""
        slice_key = [_SLICE_COLUMN, *self.key]
        sort_key = F.struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN)
        carry_columns = [
            scan.over(F.col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
        return (
            join_lookup(self.rows, F.broadcast(self.cut_groups), slice_key, "left_semi")
            .groupBy(*slice_key)
            .agg(
                *(
                    scan.summary(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(*slice_key, F.struct(*carry_columns).alias("_carry"))
        )


def order_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    census: DataFrame | None = None,
    drop_copies: bool = False,
) -> OrderedGroups:
    """Group ``df`` by ``key``, sorted by ``order_by``, which must be unique within each group.

    Group sizes are estimated from ``census`` if provided, to avoid computing an expensive ``df``
    twice. It can be any table that has only grouping columns and whose groups are at least as
    large. ``drop_copies`` removes exact duplicates, reusing the same shuffle where possible.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not _has_hot_group(
        df.select(*key) if census is None else census, num_partitions
    ):
        return OrderedGroups(
            df.repartition(*key).distinct() if drop_copies else df, key, order_by
        )

    # Range boundaries come from sampling, so materialize the slices before reading them twice.
    sliced_df = materialize(
        (df.distinct() if drop_copies else df)
        .repartitionByRange(num_partitions, *key, *order_by)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    slice_key = F.struct(_SLICE_COLUMN, *key)
    boundaries_df = sliced_df.groupBy(_SLICE_COLUMN).agg(
        F.array(F.min(slice_key), F.max(slice_key)).alias("ends")
    )
    # Use one task per slice; hash partitioning could assign several full slices to the same task.
    repartitioned_df = sliced_df.repartitionById(num_partitions, _SLICE_COLUMN)
    return OrderedGroups(
        repartitioned_df,
        key,
        order_by,
        cut_groups=boundaries_df.select(F.inline("ends")),
    )


def _has_hot_group(census: DataFrame, num_partitions: int) -> bool:
    """Return whether a group may exceed both the slicing threshold and twice the average task size.

    Groups are counted in hash buckets, so each task emits a bounded number of counters regardless
    of key cardinality. The largest bucket is an upper bound on the largest group.
    """
    bucket = F.pmod(F.xxhash64(*census.columns), F.lit(4 * num_partitions))
    max_bucket_rows, total_rows = (
        census.groupBy(bucket).count().agg(F.max("count"), F.sum("count")).first()
    )
    max_unsliced_rows = int(
        census.sparkSession.conf.get(UNSLICED_ROWS_SETTING, str(_UNSLICED_ROWS))
    )
    return bool(total_rows) and max_bucket_rows > max(
        max_unsliced_rows, 2 * total_rows / num_partitions
    )
