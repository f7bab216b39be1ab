"""Delay metrics by airline, airport and route, using the latest report for each leg."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.analytics.traffic import ROUTE_KEY
from airside.functions.flights import (
    LATE_THRESHOLD_MINUTES,
    arrival_delay,
    departure_delay,
    has_status,
    is_operated,
)
from airside.functions.times import (
    interval_literal,
    hours_between,
    seconds_to_minutes,
    seconds_between,
)
from airside.models.airports import join_departure_regions
from airside.models.legs import LEG_KEY, latest_legs
from airside.operators.keyed import join_lookup
from airside.operators.ordered import order_groups, sum_before
from airside.operators.quantiles import (
    histogram,
    interpolated_quantile,
    nearest_rank_quantile,
)
from airside.sources.scratch import materialize


def rank_airline_punctuality(reports: DataFrame) -> DataFrame:
    """Rank airlines by on-time arrival rate. Ties share the same rank."""
    airline_stats = materialize(
        latest_legs(reports)
        .withColumn("arrival_delay", arrival_delay())
        .groupBy("airline_iata")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(has_status("cancelled")).alias("cancelled"),
            F.count_if(has_status("diverted")).alias("diverted"),
            F.count("arrival_delay").alias("measured"),
            F.count_if(F.col("arrival_delay") < LATE_THRESHOLD_MINUTES).alias(
                "on_time"
            ),
            F.expr(
                f"avg(int(arrival_delay < {LATE_THRESHOLD_MINUTES})) AS on_time_rate"
            ),
            F.avg(departure_delay()).alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
    )
    return join_lookup(airline_stats, _ranks(airline_stats), ["on_time_rate"])


def _ranks(airline_stats: DataFrame) -> DataFrame:
    """Rank the distinct on-time rates without a single-partition sort.

    Rates are ranked within one-percent buckets, then offset by the airline count in higher buckets.
    """
    rate_counts = (
        airline_stats.where("on_time_rate IS NOT NULL")
        .groupBy("on_time_rate", F.expr("floor(100 * on_time_rate) AS band"))
        .agg(F.count("*").alias("n"))
    )
    bucket_offsets = (
        rate_counts.where("band > 0")
        .selectExpr("explode(sequence(0, band - 1)) AS band", "n")
        .groupBy("band")
        .agg(F.sum("n").alias("in_higher_bands"))
    )
    bucket_window = Window.partitionBy("band").orderBy(F.desc("on_time_rate"))
    return (
        rate_counts.withColumn(
            "ahead_in_band", F.sum("n").over(bucket_window) - F.col("n")
        )
        .join(bucket_offsets, "band", "left")
        .selectExpr(
            "on_time_rate",
            "int(1 + ahead_in_band + coalesce(in_higher_bands, 0)) AS punctuality_rank",
        )
    )


def compute_airport_daily_performance(reports: DataFrame) -> DataFrame:
    """Compute daily departures, arrivals, cancellations and mean delays per airport."""
    unpivot_expr = """stack(2, true, dep_iata, to_date(dep_scheduled), departure_delay,
                       false, arr_iata, to_date(arr_scheduled), arrival_delay)
              AS (departs, airport_iata, flight_date, delay)"""
    return (
        latest_legs(reports)
        .withColumns(
            {"departure_delay": departure_delay(), "arrival_delay": arrival_delay()}
        )
        .selectExpr("flight_status", unpivot_expr)
        .dropna(subset=["airport_iata", "flight_date"])
        .groupBy("airport_iata", "flight_date")
        .agg(
            F.count_if("departs").alias("departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
            F.count_if(F.col("departs") & has_status("cancelled")).alias(
                "cancelled_departures"
            ),
            F.expr("avg(delay) FILTER (WHERE departs) AS avg_departure_delay"),
            F.expr("avg(delay) FILTER (WHERE NOT departs) AS avg_arrival_delay"),
        )
    )


def route_block_times(reports: DataFrame) -> DataFrame:
    """Compare scheduled and actual durations per route, with exact median and 90th percentile."""
    legs = (
        latest_legs(reports)
        .select(
            *ROUTE_KEY,
            seconds_between("dep_scheduled", "arr_scheduled").alias("planned"),
            seconds_between("dep_actual", "arr_actual").alias("flown"),
        )
        .dropna(subset=ROUTE_KEY)
        .where("planned > 0 AND flown > 0")
    )
    aggregations = [
        F.sum("planned").alias("planned"),
        F.expr("count_if(flown > planned) AS overruns"),
    ]
    return (
        histogram(legs, ROUTE_KEY, "flown", *aggregations)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("n").alias("legs"),
            (seconds_to_minutes(F.sum("planned")) / F.sum("n")).alias(
                "avg_scheduled_minutes"
            ),
            seconds_to_minutes(interpolated_quantile(0.5)).alias(
                "median_actual_minutes"
            ),
            seconds_to_minutes(interpolated_quantile(0.9)).alias("p90_actual_minutes"),
            F.sum("overruns").alias("overruns"),
        )
    )


def delay_outliers(
    reports: DataFrame, min_legs: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Find legs with arrival delays over ``iqr_multiplier`` IQRs outside their route's quartiles."""
    delay_seconds = seconds_between("arr_scheduled", "arr_actual").alias("delay")
    legs = materialize(
        latest_legs(reports).select(*LEG_KEY, *ROUTE_KEY, delay_seconds).dropna()
    )
    quartiles = materialize(
        histogram(legs, ROUTE_KEY, "delay")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("n").alias("route_legs"),
            nearest_rank_quantile(0.25).alias("q1"),
            nearest_rank_quantile(0.75).alias("q3"),
        )
        .where(F.col("route_legs") >= min_legs)
    )
    return (
        legs.join(quartiles, list(ROUTE_KEY))
        .where(f"greatest(delay - q3, q1 - delay) > {iqr_multiplier} * (q3 - q1)")
        .select(
            *LEG_KEY,
            *ROUTE_KEY,
            seconds_to_minutes("delay").alias("arrival_delay"),
            "route_legs",
            seconds_to_minutes("q1").alias("q1"),
            seconds_to_minutes("q3").alias("q3"),
        )
    )


def congestion_delay(
    reports: DataFrame, half_window: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute mean departure delay by the number of other departures within ``half_window``.

    Departures are counted per airport and scheduled time. The nearby count is the difference
    between the airport's running totals at the window boundaries, which avoids a self-join.
    """
    departure_totals = (
        latest_legs(reports)
        .where(is_operated() & F.isnotnull("dep_iata"))
        .groupBy("dep_iata", "dep_scheduled")
        .agg(
            F.count("*").alias("n"),
            F.count("dep_actual").alias("delays"),
            F.sum(departure_delay()).alias("delay_sum"),
        )
    )
    # Side -1 is the window start, 0 is the scheduled departure and 1 is the window end.
    events = departure_totals.withColumn(
        "side", F.explode(F.lit([-1, 0, 1]))
    ).withColumn(
        "time", F.col("dep_scheduled") + interval_literal(half_window) * F.col("side")
    )
    timeline = order_groups(
        events, ["dep_iata"], ["time", "side"], census=reports.select("dep_iata")
    ).scan(earlier=sum_before(F.when(F.col("side") == 0, F.col("n"))))
    return (
        timeline.rows.groupBy(*departure_totals.columns)
        .agg(F.expr("sum(side * earlier) - 1 AS nearby_departures"))
        .groupBy("dep_iata", "nearby_departures")
        .agg(
            F.sum("n").alias("legs"),
            F.sum("delays").alias("measured"),
            F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias(
                "avg_departure_delay"
            ),
        )
    )


def compute_regional_correlations(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute Pearson correlations between delays, departure hour and duration per region."""
    variables = {
        "arrival_delay": arrival_delay(),
        "departure_delay": departure_delay(),
        "departure_hour": F.hour("dep_scheduled").cast("double"),
        "scheduled_hours": hours_between("dep_scheduled", "arr_scheduled"),
    }

    def build_correlation_expr(a: str, b: str) -> str:
        # Rounding can give a constant column a tiny nonzero variance, so check min < max instead.
        non_null_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        has_variance = " AND ".join(
            f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
            for name in (a, b)
        )
        denominator = f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))"
        coefficient = f"greatest(-1, least(1, regr_sxy({a}, {b}) / {denominator}))"
        return f"""struct('{a}' AS variable_a, '{b}' AS variable_b, regr_count({a}, {b}) AS legs,
                          if({has_variance}, {coefficient}, NULL) AS correlation)"""

    correlation_exprs = ", ".join(
        build_correlation_expr(a, b) for a, b in combinations(variables, 2)
    )
    return (
        join_departure_regions(latest_legs(reports).withColumns(variables), regions)
        .groupBy("region_name")
        .agg(F.expr(f"array({correlation_exprs}) AS pairs"))
        .selectExpr("region_name", "inline(pairs)")
    )
