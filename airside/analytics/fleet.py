"""Aircraft analytics: turnarounds, utilization and delay propagation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import (
    LATE_THRESHOLD_MINUTES,
    departure_delay,
    has_status,
    is_operated,
)
from airside.functions.times import (
    interval_literal,
    seconds_to_hours,
    seconds_to_minutes,
    minutes_between,
    seconds_between,
    start_of_day,
)
from airside.models.legs import LEG_KEY, latest_legs
from airside.operators.ordered import (
    OrderedGroups,
    following,
    max_before,
    order_groups,
    previous,
    rows_before,
    sum_before,
)

AIRCRAFT_COLUMN = "aircraft_registration"
_DAY = timedelta(days=1)


def _build_rotations(legs: DataFrame, reports: DataFrame) -> OrderedGroups:
    """Order each aircraft's operated legs by schedule and add the previous leg as ``inbound``."""
    inbound_columns = ("flight_iata", "arr_iata", "arr_scheduled", "arr_actual")
    operated_legs = legs.where(is_operated() & F.isnotnull(AIRCRAFT_COLUMN)).select(
        AIRCRAFT_COLUMN, "dep_iata", "dep_scheduled", "dep_actual", *inbound_columns
    )
    group_keys = reports.select(AIRCRAFT_COLUMN).dropna()
    rotations = order_groups(
        operated_legs,
        [AIRCRAFT_COLUMN],
        ["dep_scheduled", "flight_iata"],
        census=group_keys,
    )
    return rotations.scan(inbound=previous(*inbound_columns))


def compute_turnarounds(
    reports: DataFrame, max_ground_time: timedelta = _DAY
) -> DataFrame:
    """Compute planned and actual ground time between an aircraft's arrival and next departure."""
    rotations = _build_rotations(
        latest_legs(reports).where(~has_status("cancelled")), reports
    )
    planned_seconds = seconds_between("inbound.arr_scheduled", "dep_scheduled")
    return rotations.rows.where(
        F.expr("inbound.arr_iata = dep_iata")
        & planned_seconds.between(0, max_ground_time.total_seconds())
    ).select(
        *LEG_KEY,
        AIRCRAFT_COLUMN,
        "dep_iata",
        F.col("inbound.flight_iata").alias("inbound_flight_iata"),
        seconds_to_minutes(planned_seconds).alias("planned_ground_minutes"),
        minutes_between("inbound.arr_actual", "dep_actual").alias(
            "actual_ground_minutes"
        ),
        minutes_between("inbound.arr_scheduled", "inbound.arr_actual").alias(
            "inbound_delay"
        ),
        departure_delay().alias("outbound_delay"),
    )


def compute_daily_utilization(reports: DataFrame) -> DataFrame:
    """Compute daily flight hours per aircraft, counting overlapping time once.

    Legs longer than a day are dropped as invalid, so splitting a leg at midnight yields at most
    two segments.
    """
    flight_seconds = seconds_between("dep_actual", "arr_actual")
    segments_expr = """stack(2, dep_actual, least(arr_actual, midnight), midnight, arr_actual)
                AS (piece_start, piece_end)"""
    distinct_segments = (
        latest_legs(reports)
        .where(
            F.isnotnull(AIRCRAFT_COLUMN)
            & (flight_seconds > 0)
            & (flight_seconds <= _DAY.total_seconds())
        )
        .withColumn("midnight", start_of_day("dep_actual") + interval_literal(_DAY))
        .selectExpr(AIRCRAFT_COLUMN, segments_expr)
        .where("piece_start < piece_end")
        .groupBy(AIRCRAFT_COLUMN, "piece_start", "piece_end")
        .agg(F.count("*").alias("n"))
        .withColumn("flight_date", F.to_date("piece_start"))
    )
    aircraft_day_key = [AIRCRAFT_COLUMN, "flight_date"]
    group_keys = reports.select(
        AIRCRAFT_COLUMN, F.to_date("dep_actual").alias("flight_date")
    ).dropna()
    daily_segments = order_groups(
        distinct_segments,
        aircraft_day_key,
        ["piece_start", "piece_end"],
        census=group_keys,
    ).scan(covered_until=max_before("piece_end"))
    incremental_seconds = seconds_between(
        F.greatest("piece_start", "covered_until"), "piece_end"
    )
    return daily_segments.rows.groupBy(*aircraft_day_key).agg(
        F.sum("n").alias("legs"),
        seconds_to_hours(F.sum(F.greatest(incremental_seconds, F.lit(0)))).alias(
            "flown_hours"
        ),
    )


def delay_chains(
    reports: DataFrame, max_ground_time: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Trace chains of late departures that follow late inbound arrivals back to their root leg.

    A chain consists of consecutive legs of one aircraft, so its root is the most recent unlinked
    leg and its totals are differences of running totals. Chains of any length are resolved
    without iteration.
    """
    threshold_seconds = LATE_THRESHOLD_MINUTES * 60
    delay_seconds = seconds_between("dep_scheduled", "dep_actual")
    ground_seconds = seconds_between("inbound.arr_scheduled", "dep_scheduled")
    is_linked = (
        (delay_seconds >= threshold_seconds)
        & (
            seconds_between("inbound.arr_scheduled", "inbound.arr_actual")
            >= threshold_seconds
        )
        & F.expr("inbound.arr_iata = dep_iata")
        & (ground_seconds <= max_ground_time.total_seconds())
    )
    root_expr = (
        "if(linked, NULL, struct(position, delay_before, flight_iata, dep_scheduled))"
    )
    rotations = (
        _build_rotations(latest_legs(reports).where("dep_actual IS NOT NULL"), reports)
        .derive(delay=delay_seconds, linked=F.coalesce(is_linked, F.lit(False)))
        .scan(
            position=rows_before(),
            delay_before=sum_before("delay"),
            next=following("linked"),
        )
        .where("linked OR next.linked")
        .derive(own_root=F.expr(root_expr))
        .scan(earlier_root=max_before("own_root"))
    )
    return rotations.rows.withColumn(
        "root", F.coalesce("own_root", "earlier_root")
    ).select(
        *LEG_KEY,
        AIRCRAFT_COLUMN,
        F.col("root.flight_iata").alias("root_flight_iata"),
        F.col("root.dep_scheduled").alias("root_dep_scheduled"),
        F.expr("int(position - root.position) AS depth"),
        seconds_to_minutes(F.expr("delay_before + delay - root.delay_before")).alias(
            "cumulative_delay"
        ),
    )
