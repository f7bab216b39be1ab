"""Entity resolution for codeshare flights and airline identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import normalize_code
from airside.operators.graphs import connected_components
from airside.operators.keyed import join_lookup
from airside.sources.scratch import materialize, scratch_space


def group_codeshares(reports: DataFrame) -> DataFrame:
    """Group flight codes linked directly or transitively by codeshares, across all dates."""
    with scratch_space(reports.sparkSession) as scratch:
        edges = scratch.keep(
            reports.where("codeshare_flight_iata IS NOT NULL")
            .select(
                normalize_code("flight_iata").alias("reseller"),
                normalize_code("codeshare_flight_iata").alias("resold"),
            )
            .where("reseller != resold")
            .distinct()
        )
        resellers = edges.selectExpr("reseller AS node", "true AS resells").distinct()
        components = connected_components(edges, scratch).join(
            resellers, "node", "left"
        )
        return materialize(
            components.selectExpr(
                "node AS flight_code",
                "component AS family_id",
                "size AS family_size",
                "resells IS NOT NULL AS is_reseller",
            )
        )


def resolve_airline_identities(reports: DataFrame) -> DataFrame:
    """Group airline IDs, IATA codes and ICAO codes into carriers by co-occurrence in reports."""
    identifiers = {
        "id": F.col("airline_id").cast("string"),
        "iata": normalize_code("airline_iata"),
        "icao": normalize_code("airline_icao"),
    }
    prefixed_ids = F.array(
        *(F.concat(F.lit(f"{id_type}:"), code) for id_type, code in identifiers.items())
    )
    with scratch_space(reports.sparkSession) as scratch:
        cooccurrences = scratch.keep(
            reports.groupBy("airline_id", "airline_iata", "airline_icao")
            .agg(F.count_distinct("report_id").alias("reports"))
            .select(F.array_compact(prefixed_ids).alias("identifiers"), "reports")
            .where("size(identifiers) > 0")
            .selectExpr("identifiers[0] AS node", "identifiers", "reports")
        )
        carriers = connected_components(
            cooccurrences.select("node", F.explode("identifiers")), scratch
        )
        # All identifiers in a report resolve to one carrier, so the first is enough as a join key.
        report_counts = (
            cooccurrences.join(carriers, "node")
            .groupBy("component")
            .agg(F.sum("reports").alias("carrier_reports"))
        )
        return materialize(
            join_lookup(carriers, report_counts, ["component"]).selectExpr(
                "node AS identifier",
                "component AS carrier_id",
                "size AS carrier_size",
                "carrier_reports",
            )
        )
