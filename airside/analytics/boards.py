"""Point-in-time passenger information: departure boards and gate changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.times import minutes_between, start_of_hour
from airside.models.legs import LEG_KEY, latest_legs, group_reports_by_leg
from airside.operators.ordered import order_groups, previous, rows_before


def build_departure_boards(reports: DataFrame) -> DataFrame:
    """Build each airport's hourly departure board as of the start of that hour."""
    board_key = ["dep_iata", "board_time"]
    as_of_reports = reports.withColumn(
        "board_time", start_of_hour("dep_scheduled")
    ).where("data_retrieved_at <= board_time")
    boards = order_groups(
        latest_legs(as_of_reports)
        .where("dep_iata IS NOT NULL")
        .select(
            *LEG_KEY,
            *board_key,
            "arr_iata",
            "dep_gate",
            "dep_estimated",
            "flight_status",
            F.col("data_retrieved_at").alias("known_at"),
        ),
        board_key,
        ["dep_scheduled", "flight_iata"],
        census=as_of_reports.select(*board_key).dropna(),
    ).scan(listed_above=rows_before())
    return boards.rows.selectExpr(
        *LEG_KEY,
        *board_key,
        "int(listed_above + 1) AS board_position",
        "arr_iata",
        "dep_gate",
        "dep_estimated",
        "flight_status",
        "known_at",
    )


def gate_changes(reports: DataFrame) -> DataFrame:
    """Return each leg's departure gate changes and minutes of notice, ignoring missing gates."""
    history = group_reports_by_leg(
        reports.where("dep_gate != ''"), "dep_iata", "dep_gate"
    ).scan(before=previous("dep_gate"))
    return history.rows.where("dep_gate != before.dep_gate").select(
        "report_id",
        *LEG_KEY,
        "dep_iata",
        F.col("before.dep_gate").alias("old_gate"),
        F.col("dep_gate").alias("new_gate"),
        minutes_between("data_retrieved_at", "dep_scheduled").alias("notice_minutes"),
    )
