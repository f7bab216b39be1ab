"""Flight leg models built from the report archive.

A leg is keyed by flight code and scheduled departure. The feed reports each leg several times as
the flight progresses, and the archive retains every report, including duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import arrival_delay, departure_delay, is_operated
from airside.functions.times import hours_between, timestamp_ntz_literal
from airside.operators.keyed import first_per_key
from airside.operators.ordered import OrderedGroups, order_groups
from airside.sources.partitioned import PartitionedTable

LEG_KEY = ("flight_iata", "dep_scheduled")
REPORT_ORDER = ("data_retrieved_at", "report_id")


def filter_leg_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null in either leg key column."""
    return reports.where("flight_iata IS NOT NULL AND dep_scheduled IS NOT NULL")


def latest_legs(reports: DataFrame) -> DataFrame:
    """Return the latest report for each leg. Columns unused downstream are pruned from the scan."""
    return first_per_key(
        filter_leg_reports(reports), LEG_KEY, [F.desc(name) for name in REPORT_ORDER]
    )


def group_reports_by_leg(reports: DataFrame, *columns: str) -> OrderedGroups:
    """Group deduplicated reports by leg in retrieval order, keeping the given columns."""
    leg_reports = filter_leg_reports(reports).select(*LEG_KEY, *REPORT_ORDER, *columns)
    return order_groups(leg_reports, LEG_KEY, REPORT_ORDER, drop_copies=True)


def fct_flight_legs(reports: DataFrame) -> DataFrame:
    """Build one fact row per leg with its latest state, report count and first/last seen times."""
    derived_columns = {
        "is_codeshare": ~is_operated(),
        "scheduled_hours": hours_between("dep_scheduled", "arr_scheduled"),
        "departure_delay": departure_delay(),
        "arrival_delay": arrival_delay(),
    }
    state_columns = [
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "flight_status",
        *derived_columns,
    ]
    return (
        group_reports_by_leg(reports.withColumns(derived_columns), *state_columns)
        .rows.groupBy(*LEG_KEY)
        .agg(
            F.max_by(F.struct(*state_columns), F.struct(*REPORT_ORDER)).alias("last"),
            F.count("*").alias("reports"),
            F.min("data_retrieved_at").alias("first_seen"),
            F.max("data_retrieved_at").alias("last_seen"),
        )
        .selectExpr(
            *LEG_KEY,
            "to_date(dep_scheduled) AS flight_date",
            "last.*",
            "reports",
            "first_seen",
            "last_seen",
        )
    )


def refresh_flight_legs(
    reports: DataFrame, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write the leg facts partitioned by ``flight_date`` and return the full table.

    If ``dates`` is given, only those dates are read and overwritten; other partitions are left
    untouched. An overwritten partition that no longer has any legs is left empty.
    """
    if dates is not None:
        reports = _filter_scheduled_dates(reports, dates)
    facts = fct_flight_legs(reports)
    table = PartitionedTable(reports.sparkSession, path, facts.schema, "flight_date")
    table.rewrite_parts(facts, dates)
    return table.read()


def _filter_scheduled_dates(reports: DataFrame, dates: Sequence[date]) -> DataFrame:
    filtered = reports.where(F.to_date("dep_scheduled").isin(list(dates)))
    if not dates:
        return filtered
    # The redundant range filter enables predicate pushdown, skipping row groups for other dates.
    start = datetime.combine(min(dates), time.min)
    end = datetime.combine(max(dates), time.min) + timedelta(days=1)
    return filtered.where(
        F.col("dep_scheduled").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
