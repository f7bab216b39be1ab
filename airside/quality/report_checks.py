"""Consistency and accuracy checks on the feed's successive reports for each flight leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.flights import LATE_THRESHOLD_MINUTES
from airside.functions.times import seconds_to_minutes, minutes_between, seconds_between
from airside.models.legs import LEG_KEY, REPORT_ORDER, latest_legs, group_reports_by_leg
from airside.operators.ordered import following, group_max, max_before, previous


def stale_reports(reports_df: DataFrame) -> DataFrame:
    """Find out-of-order reports. One that arrives last would overwrite newer data in an upsert."""
    history = group_reports_by_leg(reports_df, "flight_status", "flight_updated").scan(
        newest_known=max_before("flight_updated"), next=following("report_id")
    )
    return history.rows.where("flight_updated < newest_known").select(
        "report_id",
        *LEG_KEY,
        "flight_status",
        "flight_updated",
        "newest_known",
        minutes_between("flight_updated", "newest_known").alias("minutes_behind"),
        F.isnull("next").alias("is_last"),
    )


def status_transitions(reports_df: DataFrame) -> DataFrame:
    """Aggregate status transitions between a leg's consecutive reports, including unchanged ones."""
    history = group_reports_by_leg(
        reports_df.where("flight_status IS NOT NULL"), "flight_status"
    ).scan(before=previous("flight_status", "data_retrieved_at"))
    transitions_df = (
        history.rows.where("before IS NOT NULL")
        .groupBy(
            F.col("before.flight_status").alias("from_status"),
            F.col("flight_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*LEG_KEY).alias("legs"),
            F.avg(
                minutes_between("before.data_retrieved_at", "data_retrieved_at")
            ).alias("avg_minutes"),
        )
    )
    # Each window partition has only one row per target status.
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return transitions_df.select(
        "from_status",
        "to_status",
        "transitions",
        "legs",
        share.alias("share"),
        "avg_minutes",
    )


def reported_delay_mismatch(
    reports_df: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Compare reported and timestamp-derived departure and arrival delays for each airline."""
    delay_differences = {
        flight_end: F.abs(
            seconds_between(f"{prefix}_scheduled", f"{prefix}_actual")
            - F.expr(f"{prefix}_delay * 60L")
        )
        for prefix, flight_end in (("dep", "departure"), ("arr", "arrival"))
    }
    return (
        latest_legs(reports_df.withColumns(delay_differences))
        .unpivot("airline_iata", list(delay_differences), "flight_end", "seconds")
        .where("seconds IS NOT NULL")
        .groupBy("airline_iata", "flight_end")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(F.col("seconds") > tolerance_seconds).alias("mismatches"),
            F.avg(seconds_to_minutes("seconds")).alias("mean_abs_difference"),
            seconds_to_minutes(F.max("seconds")).alias("max_abs_difference"),
        )
    )


def estimate_accuracy(reports_df: DataFrame) -> DataFrame:
    """Compute arrival estimate error by airline and lead time in whole hours before landing."""
    arrival_reports_df = reports_df.where(
        "arr_actual IS NOT NULL OR arr_estimated IS NOT NULL"
    )
    actual_arrival = F.when(
        F.isnotnull("arr_actual"), F.struct(*REPORT_ORDER, "arr_actual")
    )
    history = group_reports_by_leg(
        arrival_reports_df, "airline_iata", "arr_estimated", "arr_actual"
    ).scan(landing=group_max(actual_arrival))
    lead_hours = F.floor(
        seconds_between("data_retrieved_at", "landing.arr_actual") / 3600
    )
    error_minutes = minutes_between("landing.arr_actual", "arr_estimated")
    return (
        history.rows.where(
            "arr_estimated IS NOT NULL AND data_retrieved_at < landing.arr_actual"
        )
        .select(
            "airline_iata",
            lead_hours.cast("long").alias("lead_hours"),
            error_minutes.alias("error"),
        )
        .groupBy("airline_iata", "lead_hours")
        .agg(
            F.count("*").alias("estimates"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
            F.count_if(F.abs("error") <= LATE_THRESHOLD_MINUTES).alias("within_15"),
        )
    )
