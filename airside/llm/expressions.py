"""Array expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.binding import bind_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array. ``combine`` must have 0 as its identity.

    The stride doubles on each pass, so the scan takes O(n log n) steps; appending takes O(n^2).
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(elements: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(elements), F.lit(1))).cast("int")
        initial = F.transform(elements, lambda element: F.coalesce(element, F.lit(0)))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return bind_once(values, scan)


def running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda left, right: left + right)
