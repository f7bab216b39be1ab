"""Traffic volume by location and time, using the latest report for each leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airside.functions.flights import departure_delay, is_operated
from airside.functions.times import week_start
from airside.models.airports import airport_countries, join_departure_regions
from airside.models.legs import latest_legs
from airside.operators.keyed import join_lookup, top_per_key
from airside.operators.ordered import order_groups, sum_before

ROUTE_KEY = ("dep_iata", "arr_iata")


def compute_regional_trend(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute daily departures per region, with a 7-day average and week-over-week change."""
    airport_counts = (
        latest_legs(reports)
        .groupBy("dep_iata", F.to_date("dep_scheduled").alias("flight_date"))
        .count()
    )
    region_counts = (
        join_departure_regions(airport_counts, regions)
        .groupBy("region_name", "flight_date")
        .agg(F.sum("count").alias("departures"))
    )
    # Each window partition has at most one row per calendar day.
    region_window = Window.partitionBy("region_name").orderBy(
        F.unix_date("flight_date")
    )
    rolling_7d_total = F.sum("departures").over(region_window.rangeBetween(-6, 0))
    departures_7d_ago = F.sum("departures").over(region_window.rangeBetween(-7, -7))
    return region_counts.withColumns(
        {
            "avg_7d": rolling_7d_total / 7,
            "week_change": F.col("departures") / departures_7d_ago - 1,
        }
    )


def compute_country_flows(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Count legs between and within countries, with each destination's share of the origin total."""
    flows = latest_legs(reports).groupBy(*ROUTE_KEY, "airline_iata").count()
    for join_key, country_column in (
        ("dep_iata", "from_country"),
        ("arr_iata", "to_country"),
    ):
        flows = join_lookup(
            flows, airport_countries(regions).toDF(join_key, country_column), [join_key]
        )
    # Each window partition has one row per destination country in the lookup table.
    origin_total = F.sum("legs").over(Window.partitionBy("from_country"))
    return (
        flows.groupBy("from_country", "to_country")
        .agg(
            F.sum("count").alias("legs"),
            F.count_distinct("airline_iata").alias("airlines"),
        )
        .withColumn("origin_share", F.col("legs") / origin_total)
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return UTC and the IANA area/location time zones that Spark supports."""
    jvm = spark._jvm
    zone_ids = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return [
        "UTC",
        *(name for name in zone_ids if "/" in name and not name.startswith("SystemV/")),
    ]


def compute_local_hour_profile(reports: DataFrame) -> DataFrame:
    """Compute each airport's departures and mean delay by local weekday (1 is Monday) and hour.

    Weekday and hour are null when the time zone is invalid.
    """
    timezones_sql = ", ".join(
        f"'{name}'" for name in _get_supported_timezones(reports.sparkSession)
    )
    valid_timezone = F.expr(
        f"if(dep_timezone IN ({timezones_sql}), dep_timezone, NULL)"
    )
    return (
        latest_legs(reports)
        .where("dep_iata IS NOT NULL")
        .withColumn(
            "local_time",
            F.convert_timezone(F.lit("UTC"), valid_timezone, "dep_scheduled"),
        )
        .groupBy(
            "dep_iata",
            F.expr("weekday(local_time) + 1 AS local_weekday"),
            F.hour("local_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("departures"),
            F.avg(departure_delay()).alias("avg_departure_delay"),
        )
    )


def busiest_routes(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the weekly ``top_n`` directed routes by leg count, breaking ties alphabetically."""
    weekly_counts = (
        latest_legs(reports)
        .dropna(subset=ROUTE_KEY)
        .groupBy(week_start("dep_scheduled").alias("week_start"), *ROUTE_KEY)
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct("airline_iata").alias("airlines"),
        )
    )
    ranked = top_per_key(
        weekly_counts, ["week_start"], [F.desc("legs"), *ROUTE_KEY], top_n, "route_rank"
    )
    return ranked.select("week_start", "route_rank", *ROUTE_KEY, "legs", "airlines")


def compute_airline_shares(reports: DataFrame) -> DataFrame:
    """Compute each airport's top airline and the Herfindahl-Hirschman index of departure shares."""
    return (
        latest_legs(reports)
        .where(is_operated())
        .dropna(subset=["dep_iata", "airline_iata"])
        .groupBy("dep_iata", "airline_iata")
        .agg(F.count("*").alias("legs"))
        .groupBy("dep_iata")
        .agg(
            F.sum("legs").alias("departures"),
            F.count("*").alias("airlines"),
            F.expr("min_by(airline_iata, struct(-legs, airline_iata)) AS top_airline"),
            F.expr("max(legs) / sum(legs) AS top_share"),
            F.expr("sum(pow(legs, 2)) / pow(sum(legs), 2) AS concentration"),
        )
    )


def peak_airborne(reports: DataFrame) -> DataFrame:
    """Find each airline's peak number of concurrent flights and when it first occurred.

    Takeoffs (+1) and landings (-1) are summed per timestamp, then accumulated into a running total
    per airline.
    """
    deltas = (
        latest_legs(reports)
        .where(is_operated() & F.expr("arr_actual > dep_actual"))
        .selectExpr(
            "airline_iata", "stack(2, dep_actual, 1, arr_actual, -1) AS (instant, step)"
        )
        .groupBy("airline_iata", "instant")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS takeoffs"))
    )
    timeline = order_groups(
        deltas, ["airline_iata"], ["instant"], census=reports.select("airline_iata")
    ).scan(already_up=sum_before("change"))
    return (
        timeline.rows.withColumn("airborne", F.expr("already_up + change"))
        .groupBy("airline_iata")
        .agg(
            F.sum("takeoffs").alias("legs"),
            F.max("airborne").alias("peak_flights"),
            F.expr("min_by(instant, struct(-airborne, instant)) AS peak_at"),
        )
    )
