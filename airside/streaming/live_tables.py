"""Tables updated incrementally from a stream of reports.

Each function defines one table, and ``LiveTable.start`` runs the query that maintains it. Final
results do not depend on arrival order, micro-batch size, duplicate reports or restarts. Each
micro-batch writes only the rows for the keys it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airside.functions.flights import (
    LATE_THRESHOLD_MINUTES,
    arrival_delay,
    departure_delay,
    has_status,
)
from airside.functions.times import interval_literal, minutes_between, start_of_hour
from airside.models.airports import join_departure_regions
from airside.models.legs import LEG_KEY, REPORT_ORDER, filter_leg_reports
from airside.models.staging import filter_valid_rows
from airside.operators.keyed import join_lookup
from airside.sources.scratch import Scratch, scratch_space
from airside.sources.tables import Table, create_empty_df
from airside.sources.warehouse import Warehouse
from airside.streaming import deliveries
from airside.streaming.sightings import Deduplicator

_REPORT_DEDUP = Deduplicator(["report_id"], "data_retrieved_at")


@dataclass(frozen=True)
class AggregationSpec:
    """The functions that incrementally aggregate reports into a table.

    ``summarize`` turns new reports into partial aggregates, ``affected(existing_df, partial_df)``
    selects the existing rows they affect, and ``combine`` merges the union of the two.
    """

    summarize: Callable[[DataFrame], DataFrame]
    affected: Callable[[DataFrame, DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A table in the ``live`` layer and the change stream that feeds it.

    By default, each micro-batch is upserted by ``key``. If ``once`` is set, rows are deduplicated
    across batches, then either appended or aggregated by ``totals`` and merged with existing rows.
    """

    name: str
    changes: DataFrame
    key: Sequence[str] = ()
    once: Deduplicator | None = None
    totals: AggregationSpec | None = None

    def table(self, warehouse: Warehouse) -> Table:
        empty_df = create_empty_df(warehouse.spark, self.changes.schema)
        schema = (self.totals.summarize(empty_df) if self.totals else empty_df).schema
        return warehouse.table("live", self.name, schema)

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query; see ``deliveries.start`` for ``every``.

        Writes are idempotent: the table records each batch ID with its rows, so a batch replayed
        after a restart is not applied twice. The checkpoint is stored in the table's directory
        because the two are only valid together.
        """
        table = self.table(warehouse)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == table.progress():
                # Already committed, but the batch must be consumed for streaming state to advance.
                batch_df.write.format("noop").mode("append").save()
            elif self.once:
                with scratch_space(table.spark) as scratch:
                    deduplicated_df = self.once.first(
                        batch_df, batch_id, f"{table.path}/seen", scratch
                    )
                    self._add(table, deduplicated_df, batch_id, scratch)
            else:
                table.upsert(batch_df, self.key, batch_id)

        return deliveries.start(
            self.changes, f"{table.path}/_checkpoint", write_batch, every
        )

    def _add(
        self, table: Table, deduplicated_df: DataFrame, batch_id: int, scratch: Scratch
    ) -> None:
        if not self.totals:
            table.append(deduplicated_df, batch_id)
            return
        aggregated_df = self.totals.summarize(deduplicated_df)
        affected_df = None
        if table.exists():
            partial_df = scratch.keep(aggregated_df)
            affected_df = scratch.keep(self.totals.affected(table.read(), partial_df))
            aggregated_df = self.totals.combine(partial_df.unionByName(affected_df))
        table.upsert(aggregated_df, self.key, batch_id, remove=affected_df)

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available input, then return the table's current rows."""
        self.start(warehouse).awaitTermination()
        return self.table(warehouse).read()


def latest_flights(reports: DataFrame) -> LiveTable:
    """Track each flight code's latest report that has both airport codes, with its delays."""
    order_columns = ("data_retrieved_at", "dep_scheduled", "arr_scheduled", "report_id")
    value_columns = (
        "airline_iata",
        "dep_iata",
        "arr_iata",
        "flight_status",
        "dep_actual",
        "arr_actual",
    )
    changes_df = (
        filter_valid_rows(reports.withColumn("flight_id", F.col("flight_iata")))
        .groupBy("flight_iata")
        .agg(F.max(F.struct(*order_columns, *value_columns)).alias("latest"))
        .select("flight_iata", "latest.*")
        .select(
            "flight_iata",
            "report_id",
            "data_retrieved_at",
            "airline_iata",
            "dep_iata",
            "arr_iata",
            "dep_scheduled",
            "flight_status",
            departure_delay().alias("departure_delay"),
            arrival_delay().alias("arrival_delay"),
        )
    )
    return LiveTable("latest_flights", changes_df, ["flight_iata"])


def distinct_updates(reports: DataFrame) -> LiveTable:
    """Define an append-only table of leg updates, deduplicated across polls."""
    updates_df = filter_leg_reports(reports).where("flight_updated IS NOT NULL")
    changes_df = updates_df.select(*LEG_KEY, "flight_updated", "flight_status")
    return LiveTable(
        "distinct_updates",
        changes_df,
        once=Deduplicator(changes_df.columns, "flight_updated"),
    )


def _first_report(*columns: str, having: str | None = None) -> Column:
    """Aggregate to the earliest report's columns, requiring a non-null ``having`` if given."""
    report_struct = F.struct(*REPORT_ORDER, *columns)
    return F.min(
        F.when(F.isnotnull(having), report_struct) if having else report_struct
    )


def disruption_alerts(reports: DataFrame, delay_minutes: int = 60) -> LiveTable:
    """Track one alert per leg and kind: cancelled, diverted or at least ``delay_minutes`` late."""
    alert_kinds_sql = f"""array(if(flight_status IN ('cancelled', 'diverted'), flight_status, NULL),
                      if(dep_delay >= {delay_minutes}, 'delayed', NULL))"""
    key = [*LEG_KEY, "alert_kind"]
    changes_df = (
        filter_leg_reports(reports)
        .withColumn("alert_kind", F.explode(F.expr(alert_kinds_sql)))
        .where("alert_kind IS NOT NULL")
        .groupBy(*key)
        .agg(
            _first_report("dep_iata", "dep_delay").alias("raised"),
            F.max("data_retrieved_at").alias("last_seen_at"),
        )
        .selectExpr(
            *key,
            "raised.report_id",
            "raised.data_retrieved_at AS raised_at",
            "raised.dep_iata",
            "raised.dep_delay",
            "last_seen_at",
        )
    )
    return LiveTable("disruption_alerts", changes_df, key)


def takeoffs_and_landings(reports: DataFrame) -> LiveTable:
    """Pair each leg's first takeoff report with its first landing report, null until one arrives.

    A single aggregation tracks both, so a landing report that arrives first is buffered in state.
    """
    changes_df = (
        filter_leg_reports(reports)
        .where("dep_actual IS NOT NULL OR arr_actual IS NOT NULL")
        .groupBy(*LEG_KEY)
        .agg(
            _first_report("dep_actual", having="dep_actual").alias("takeoff"),
            _first_report("arr_actual", having="arr_actual").alias("landing"),
        )
        .where("takeoff IS NOT NULL")
        .selectExpr(
            *LEG_KEY,
            "takeoff.report_id AS takeoff_report_id",
            "takeoff.dep_actual",
            "landing.report_id AS landing_report_id",
            "landing.arr_actual",
        )
        .withColumn("flown_minutes", minutes_between("dep_actual", "arr_actual"))
    )
    return LiveTable("takeoffs_and_landings", changes_df, LEG_KEY)


def regional_windows(
    reports: DataFrame, regions: DataFrame, hours: int = 3
) -> LiveTable:
    """Aggregate reports and reported delays per region over windows of ``hours``, sliding hourly.

    The table stores additive sums and counts; ``with_mean_delay`` derives the mean from them.
    """
    hour = start_of_hour(F.coalesce("flight_updated", "data_retrieved_at")).alias(
        "hour"
    )
    valid_df = reports.where("dep_iata IS NOT NULL")
    changes_df = valid_df.select(
        "report_id", "data_retrieved_at", "dep_iata", hour, "dep_delay"
    )
    key = ["region_name", "window_start", "window_end"]

    def merge_aggregates(partial_df: DataFrame) -> DataFrame:
        additive_columns = ("reports", "delayed_reports", "delays", "delay_sum")
        return partial_df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in additive_columns),
            F.max("max_dep_delay").alias("max_dep_delay"),
        )

    def aggregate_reports(new_reports_df: DataFrame) -> DataFrame:
        hourly_df = (
            join_departure_regions(new_reports_df, regions)
            .groupBy("region_name", "hour")
            .agg(
                F.count("*").alias("reports"),
                F.count_if(F.col("dep_delay") >= LATE_THRESHOLD_MINUTES).alias(
                    "delayed_reports"
                ),
                F.count("dep_delay").alias("delays"),
                F.sum("dep_delay").alias("delay_sum"),
                F.max("dep_delay").alias("max_dep_delay"),
            )
        )
        windowed_df = hourly_df.withColumn(
            "span", F.window("hour", f"{hours} hours", "1 hour")
        )
        return merge_aggregates(
            windowed_df.selectExpr(
                "*", "span.start AS window_start", "span.end AS window_end"
            )
        )

    def find_affected_windows(
        existing_df: DataFrame, partial_df: DataFrame
    ) -> DataFrame:
        return existing_df.join(partial_df, key, "left_semi")

    aggregation = AggregationSpec(
        aggregate_reports, find_affected_windows, merge_aggregates
    )
    return LiveTable("regional_windows", changes_df, key, _REPORT_DEDUP, aggregation)


def with_mean_delay(windows_df: DataFrame) -> DataFrame:
    """Replace the delay sum and count in ``regional_windows`` rows with the mean delay."""
    return windows_df.selectExpr(
        "region_name",
        "window_start",
        "window_end",
        "reports",
        "delayed_reports",
        "try_divide(delay_sum, delays) AS avg_dep_delay",
        "max_dep_delay",
    )


def tracking_sessions(
    reports: DataFrame, silence: timedelta = timedelta(hours=6)
) -> LiveTable:
    """Sessionize each aircraft's reports, splitting on inactivity gaps longer than ``silence``.

    Reports are pre-aggregated in tumbling windows of length ``silence``, which cannot contain a
    session gap. An aircraft thus has at most one new interval and one stored session per window,
    regardless of report count. A late report can bridge two stored sessions, which are then merged.
    """
    aircraft_column = "aircraft_registration"
    changes_df = reports.where(F.isnotnull(aircraft_column)).select(
        "report_id",
        aircraft_column,
        "data_retrieved_at",
        has_status("active").alias("active"),
    )

    def aggregate_intervals(intervals_df: DataFrame, group_key: Column) -> DataFrame:
        return (
            intervals_df.withColumn("group", group_key)
            .groupBy(aircraft_column, "group")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("reports").alias("reports"),
                F.sum("active_reports").alias("active_reports"),
            )
            .drop("group")
        )

    def merge_intervals(intervals_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(aircraft_column).orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") > max_previous_end + interval_literal(
            silence
        )
        return aggregate_intervals(
            intervals_df.withColumn("opens", is_new_session),
            F.count_if("opens").over(window_spec),
        )

    def sessionize_reports(new_reports_df: DataFrame) -> DataFrame:
        intervals_df = new_reports_df.selectExpr(
            aircraft_column,
            "data_retrieved_at AS session_start",
            "data_retrieved_at AS session_end",
            "1 AS reports",
            "int(active) AS active_reports",
        )
        tumbling_window = F.window(
            "session_start", f"{silence // timedelta(microseconds=1)} microseconds"
        )
        return merge_intervals(aggregate_intervals(intervals_df, tumbling_window))

    def find_affected_sessions(
        existing_df: DataFrame, partial_df: DataFrame
    ) -> DataFrame:
        time_bounds_df = partial_df.groupBy(aircraft_column).agg(
            (F.min("session_start") - interval_literal(silence)).alias("earliest"),
            (F.max("session_end") + interval_literal(silence)).alias("latest"),
        )
        return (
            join_lookup(existing_df, time_bounds_df, [aircraft_column], "inner")
            .where("session_end >= earliest AND session_start <= latest")
            .drop("earliest", "latest")
        )

    key = [aircraft_column, "session_start"]
    aggregation = AggregationSpec(
        sessionize_reports, find_affected_sessions, merge_intervals
    )
    return LiveTable("tracking_sessions", changes_df, key, _REPORT_DEDUP, aggregation)
