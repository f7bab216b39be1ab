"""Route network analytics: connections, earliest arrivals, hop counts and centrality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.analytics.traffic import ROUTE_KEY
from airside.functions.flights import HOME_AIRPORTS, has_status, is_operated
from airside.functions.times import interval_literal, start_of_day
from airside.models.legs import LEG_KEY, latest_legs
from airside.operators.graphs import shortest_path_costs, page_rank
from airside.operators.keyed import first_per_key
from airside.operators.ordered import order_groups, sum_before
from airside.sources.scratch import materialize, scratch_space

MIN_CONNECTION_TIME = timedelta(minutes=45)
MAX_CONNECTION_TIME = timedelta(hours=4)


def connection_options(
    reports: DataFrame,
    min_layover: timedelta = MIN_CONNECTION_TIME,
    max_layover: timedelta = MAX_CONNECTION_TIME,
) -> DataFrame:
    """Count each arrival's onward connections and how many are missed because of its delay.

    Joining arrivals to departures would be quadratic in a hub's traffic. Instead, this builds one
    departure timeline per airport and one per airport and airline. Each arrival adds marker events
    for the start and end of its connection window and for when its passengers are actually ready.
    The number of departures between two markers is the difference of their running counts.

    Timelines are partitioned by window start date to spread a hub across many tasks. A departure
    shortly after midnight therefore also appears in the previous day's timeline.
    """
    scheduled_arrival = F.when(
        F.expr("arr_scheduled > dep_scheduled"), F.col("arr_scheduled")
    )
    window_start = scheduled_arrival + interval_literal(min_layover)
    window_end = scheduled_arrival + interval_literal(
        max_layover + timedelta(microseconds=1)
    )
    actual_arrival = F.col("arr_actual")
    ready_time = F.when(
        actual_arrival > scheduled_arrival,
        F.least(actual_arrival + interval_literal(min_layover), window_end),
    )
    events_expr = """stack(7, 'leaves', dep_iata, NULL, dep_scheduled,
                         'opens', arr_iata, NULL, opens,
                         'closes', arr_iata, NULL, closes,
                         'ready', arr_iata, NULL, ready,
                         'own_leaves', dep_iata, airline_iata, dep_scheduled,
                         'own_opens', arr_iata, airline_iata, opens,
                         'own_closes', arr_iata, airline_iata, closes)
                AS (event, airport, airline, instant)"""
    event_time = F.col("instant")
    first_day, last_day = (
        F.unix_date(
            F.to_date(
                F.when(F.col("departs") == 1, timestamp).otherwise(F.col("opens"))
            )
        )
        for timestamp in (
            event_time - interval_literal(max_layover - min_layover),
            event_time,
        )
    )
    events = (
        latest_legs(reports)
        .where(is_operated() & ~has_status("cancelled"))
        .withColumns({"opens": window_start, "closes": window_end, "ready": ready_time})
        .selectExpr(*LEG_KEY, "opens", "arr_actual IS NOT NULL AS landed", events_expr)
        .dropna(subset=["airport", "instant"])
        .where("airline IS NOT NULL OR NOT startswith(event, 'own')")
        .withColumn("departs", F.expr("int(endswith(event, 'leaves'))"))
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .drop("opens")
    )
    airport_dates_expr = (
        "stack(2, dep_iata, to_date(dep_scheduled), arr_iata, to_date(arr_scheduled))"
    )
    # Markers sort first on timestamp ties, so each counts only strictly earlier departures.
    timelines = order_groups(
        events,
        ["airport", "day", "airline"],
        ["instant", "departs", *LEG_KEY, "event"],
        census=reports.selectExpr(airport_dates_expr).dropna(),
    ).scan(gone=sum_before("departs"))
    markers = ("opens", "closes", "ready", "own_opens", "own_closes")
    return (
        timelines.rows.where("departs = 0")
        .groupBy(*LEG_KEY, "airport", "landed")
        .agg(
            *(
                F.expr(f"max(if(event = '{marker}', gone, NULL)) AS {marker}")
                for marker in markers
            )
        )
        .selectExpr(
            *LEG_KEY,
            "airport AS arr_iata",
            "closes - opens AS connections",
            "coalesce(own_closes - own_opens, 0) AS same_airline",
            "if(landed, coalesce(ready - opens, 0), NULL) AS missed",
        )
    )


def find_earliest_arrivals(
    reports: DataFrame,
    origins: Sequence[str] = HOME_AIRPORTS,
    max_days: int = 2,
    min_layover: timedelta = MIN_CONNECTION_TIME,
) -> DataFrame:
    """Find the earliest scheduled arrival within ``max_days`` per origin, date and destination.

    A leg is usable only for the ``max_days`` travel dates ending on its arrival date, so it is
    exploded to those dates. Each iteration joins on date and airport and is linear in the number
    of legs.
    """
    flights = (
        latest_legs(reports)
        .dropna(subset=ROUTE_KEY)
        .where(F.expr("arr_scheduled > dep_scheduled") & ~has_status("cancelled"))
        .groupBy(*ROUTE_KEY, "dep_scheduled")
        .agg(F.min("arr_scheduled").alias("arr_scheduled"))
    )
    journey_key = ["origin_iata", "travel_date"]
    with scratch_space(reports.sparkSession) as scratch:
        flights = scratch.keep(flights)
        travel_dates = F.array(
            *(
                F.date_sub(F.to_date("arr_scheduled"), offset)
                for offset in range(max_days)
            )
        )
        timetable = (
            flights.withColumn("travel_date", F.explode(travel_dates))
            .withColumn(
                "ready_there", F.col("arr_scheduled") + interval_literal(min_layover)
            )
            .withColumnRenamed("dep_iata", "airport_iata")
        )
        source_nodes = (
            flights.where(F.col("dep_iata").isin(list(origins)))
            .selectExpr(
                "dep_iata AS origin_iata", "to_date(dep_scheduled) AS travel_date"
            )
            .distinct()
            .withColumns(
                {
                    "airport_iata": F.col("origin_iata"),
                    "ready_at": start_of_day("travel_date"),
                }
            )
        )

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            return (
                timetable.join(frontier, ["travel_date", "airport_iata"])
                .where("dep_scheduled >= ready_at")
                .selectExpr(
                    *journey_key, "arr_iata AS airport_iata", "ready_there AS ready_at"
                )
            )

        reachable = shortest_path_costs(
            source_nodes,
            [*journey_key, "airport_iata"],
            "ready_at",
            expand_frontier,
            scratch,
        )
        earliest_arrival = (F.col("ready_at") - interval_literal(min_layover)).alias(
            "earliest_arrival"
        )
        return materialize(
            reachable.where("airport_iata != origin_iata").select(
                *journey_key, "airport_iata", earliest_arrival
            )
        )


def find_min_legs_from_hub(reports: DataFrame) -> DataFrame:
    """Find the minimum leg count from each airline's main hub to every airport in its network."""
    node_key = ["airline_iata", "airport_iata"]
    with scratch_space(reports.sparkSession) as scratch:
        routes = scratch.keep(
            latest_legs(reports)
            .where("airline_iata IS NOT NULL AND dep_iata != arr_iata")
            .groupBy(
                "airline_iata", F.col("dep_iata").alias("airport_iata"), "arr_iata"
            )
            .count()
        )
        departures = routes.groupBy(*node_key).agg(F.sum("count").alias("legs"))
        hubs = scratch.keep(
            first_per_key(
                departures, ["airline_iata"], [F.desc("legs"), "airport_iata"]
            )
        )

        def expand_frontier(frontier: DataFrame) -> DataFrame:
            return routes.join(frontier, node_key).selectExpr(
                "airline_iata", "arr_iata AS airport_iata", "min_legs + 1 AS min_legs"
            )

        source_nodes = hubs.withColumn("min_legs", F.lit(0))
        reachable = shortest_path_costs(
            source_nodes, node_key, "min_legs", expand_frontier, scratch
        )
        served_airports = routes.selectExpr(
            "airline_iata", "explode(array(airport_iata, arr_iata)) AS airport_iata"
        ).distinct()
        return materialize(
            served_airports.join(reachable, node_key, "left")
            .join(
                hubs.selectExpr("airline_iata", "airport_iata AS hub_iata"),
                "airline_iata",
            )
            .select(*node_key, "hub_iata", "min_legs")
        )


def airport_rank(reports: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route network, weighting edges by leg count."""
    routes = (
        latest_legs(reports).where("dep_iata != arr_iata").groupBy(*ROUTE_KEY).count()
    )
    with scratch_space(reports.sparkSession) as scratch:
        ranked = page_rank(routes, scratch)
        return materialize(
            ranked.toDF("airport_iata", "departures", "arrivals", "score")
        )
