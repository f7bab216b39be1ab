"""Approximate aggregations using bounded-size sketches, where exact results are expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.traffic import ROUTE_KEY
from airside.functions.flights import arrival_delay
from airside.functions.times import week_start
from airside.models.legs import latest_legs

# Maps each distinct-count metric to its source column in the reports.
_DISTINCT_COUNT_COLUMNS = {
    "flight_codes": "flight_iata",
    "aircraft": "aircraft_registration",
}
# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14


def weekly_traffic_sketches(reports: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of flight codes and aircraft per airport and week.

    Sketches can be merged across weeks or loads and are unaffected by duplicate reports.
    """
    # Values are hashed first because the sketch would skip the empty string.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        reports.where("dep_iata IS NOT NULL AND dep_scheduled IS NOT NULL")
        .groupBy("dep_iata", week_start("dep_scheduled").alias("week_start"))
        .agg(*sketches)
    )


def estimate_distinct_traffic(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate distinct counts per airport, by week and for ``all``."""
    return (
        sketches.withColumn(
            "period", F.expr("explode(array(string(week_start), 'all'))")
        )
        .groupBy("dep_iata", "period")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            )
        )
    )


def estimate_delay_percentiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate arrival delay percentiles per airline, with relative rank error 1 / ``accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx("delay", [p / 100 for p in percentiles], accuracy)
    return (
        latest_legs(reports)
        .select("airline_iata", arrival_delay().alias("delay"))
        .where("delay IS NOT NULL")
        .groupBy("airline_iata")
        .agg(
            F.count("*").alias("legs"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_routes(reports: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all rows, including duplicates.

    The counts are exact: partial aggregation already reduces each task's rows to one counter per
    route, which is as small as a sketch and faster to compute.
    """
    counts = (
        reports.where("dep_iata IS NOT NULL AND arr_iata IS NOT NULL")
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("estimated_reports"))
    )
    total = counts.agg(F.sum("estimated_reports")).scalar()
    return counts.withColumn("total_reports", total).where(
        F.col("estimated_reports") >= min_share * F.col("total_reports")
    )
