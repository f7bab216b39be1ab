"""Airport reference data, derived from the report archive or the regional airport lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.keyed import join_lookup, first_per_key


def count_airport_occurrences(reports: DataFrame, *fields: str) -> DataFrame:
    """Count each combination of ``fields`` across departures and arrivals of distinct reports."""
    columns = [f"{role}_{field}" for role in ("dep", "arr") for field in fields]
    return (
        reports.select("report_id", *columns)
        .distinct()
        .selectExpr(f"stack(2, {', '.join(columns)}) AS ({', '.join(fields)})")
        .groupBy(*fields)
        .agg(F.count("*").alias("mentions"))
    )


def canonical_airports(reports: DataFrame) -> DataFrame:
    """Return exactly one row per IATA code, with its most frequent name and time zone.

    Ties resolve to the value that sorts first.
    """
    value_counts = (
        count_airport_occurrences(reports, "iata", "airport", "timezone")
        .where("iata IS NOT NULL")
        .unpivot(["iata", "mentions"], ["airport", "timezone"], "field", "value")
        .groupBy("iata", "field", "value")
        .agg(F.sum("mentions").alias("votes"))
    )
    mode_expr = "min(struct(-votes AS negated_votes, value))"
    name_filter, timezone_filter = (
        f"FILTER (WHERE field = '{field}' AND value IS NOT NULL)"
        for field in ("airport", "timezone")
    )
    return (
        value_counts.groupBy("iata")
        .agg(
            F.expr(f"{mode_expr} {name_filter} AS name"),
            F.expr(f"{mode_expr} {timezone_filter} AS zone"),
            F.expr("sum(votes) FILTER (WHERE field = 'airport') AS mentions"),
            F.expr(f"count(*) {name_filter} AS spellings"),
        )
        .selectExpr(
            "iata AS airport_iata",
            "name.value AS airport_name",
            "zone.value AS airport_timezone",
            "mentions",
            "coalesce(-name.negated_votes, 0) AS name_mentions",
            "spellings",
        )
    )


def iata_by_icao(reports: DataFrame) -> DataFrame:
    """Map each ICAO airport code to its most frequent IATA code, breaking ties alphabetically."""
    pair_counts = count_airport_occurrences(reports, "icao", "iata").where(
        "icao != '' AND iata != ''"
    )
    return first_per_key(pair_counts, ["icao"], [F.desc("mentions"), "iata"]).select(
        "icao", "iata"
    )


def repair_airport_codes(staging: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Return each flight's airport IATA codes, filling nulls from ``code_mapping`` (icao, iata)."""
    roles = ("departure", "arrival")
    for role in roles:
        lookup = code_mapping.selectExpr(
            f"icao AS {role}_airport_icao", f"iata AS {role}_mapped"
        )
        staging = join_lookup(staging, lookup, [f"{role}_airport_icao"])
    return staging.selectExpr(
        "flight_id",
        *(
            f"coalesce({role}_airport_iata, {role}_mapped) AS {role}_airport_iata"
            for role in roles
        ),
        *(
            f"{role}_airport_iata IS NULL AND {role}_mapped IS NOT NULL AS {role}_repaired"
            for role in roles
        ),
    )


def join_departure_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join to regions on ``dep_iata``, producing one row per matching ``region_name``."""
    lookup = (
        regions.selectExpr("airport_iata AS dep_iata", "region_name")
        .dropna()
        .distinct()
    )
    return join_lookup(df, lookup, ["dep_iata"], "inner")


def airport_countries(regions: DataFrame) -> DataFrame:
    """Return one country per airport, taking the name that sorts first if the lists conflict."""
    by_airport = regions.dropna(subset=["airport_iata"]).groupBy("airport_iata")
    return by_airport.agg(F.min("country_name").alias("country_name"))
