"""Freshness and completeness checks for the flight feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.times import interval_literal, hours_between, start_of_hour
from airside.ingest.flatten import TARGET_TYPES
from airside.schemas import FEED_COLUMNS

KEY_FIELDS = ("flight_iata", "dep_iata", "arr_iata", "flight_status")


def column_completeness(reports_df: DataFrame) -> DataFrame:
    """Return null counts, blank counts and fill rates per airline and feed column.

    Each report is reduced to two bitmasks before deduplication to avoid shuffling its string
    values. The masks are aggregated before being unpivoted to a row for each of the 38 columns.
    """
    column_bits = {name: 1 << index for index, name in enumerate(FEED_COLUMNS)}
    null_mask = " | ".join(
        f"if({name} IS NULL, {bit}L, 0)" for name, bit in column_bits.items()
    )
    blank_mask = " | ".join(
        f"if(trim({name}) = '', {bit}L, 0)"
        for name, bit in column_bits.items()
        if name not in TARGET_TYPES
    )
    stack_args = ", ".join(f"'{name}', {bit}L" for name, bit in column_bits.items())
    return (
        reports_df.selectExpr(
            "report_id",
            "airline_iata",
            f"{null_mask} AS null_mask",
            f"{blank_mask} AS blank_mask",
        )
        .distinct()
        .groupBy("airline_iata", "null_mask", "blank_mask")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*", f"stack({len(column_bits)}, {stack_args}) AS (column_name, bit)"
        )
        .groupBy("airline_iata", "column_name")
        .agg(
            F.sum("n").alias("reports"),
            F.expr("sum(if(null_mask & bit = 0, 0, n)) AS null_values"),
            F.expr("sum(if(blank_mask & bit = 0, 0, n)) AS blank_values"),
        )
        .selectExpr(
            "*", "(reports - null_values - blank_values) / reports AS filled_rate"
        )
    )


def null_rate_alerts(
    reports_df: DataFrame, baseline_days: int = 7, factor: int = 2
) -> DataFrame:
    """Return daily null rates per key field, flagging those above ``factor`` times the baseline."""
    stack_args = ", ".join(f"'{name}', {name}" for name in KEY_FIELDS)
    daily_df = (
        reports_df.selectExpr(
            "report_id",
            "to_date(data_retrieved_at) AS report_date",
            *(f"{name} IS NULL AS {name}" for name in KEY_FIELDS),
        )
        .distinct()
        .groupBy("report_date")
        .agg(
            F.count("*").alias("reports"),
            *(F.count_if(name).alias(name) for name in KEY_FIELDS),
        )
        .selectExpr(
            "report_date",
            "reports",
            f"stack({len(KEY_FIELDS)}, {stack_args}) AS (column_name, null_values)",
        )
    )
    # Each window partition has one row per day. Decimals keep the cross-multiplication exact.
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_totals = {
        f"earlier_{name}": F.sum(name).over(baseline_window).cast("decimal(19, 0)")
        for name in ("reports", "null_values")
    }
    return daily_df.withColumns(baseline_totals).selectExpr(
        "report_date",
        "column_name",
        "reports",
        "null_values",
        "null_values / reports AS null_rate",
        "double(earlier_null_values) / double(earlier_reports) AS baseline_rate",
        f"""coalesce(null_values * earlier_reports > {factor} * earlier_null_values * reports,
                     false) AS alert""",
    )


def source_freshness(
    bronze_df: DataFrame, stale_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Measure how far each airline's flights lag behind the table's latest retrieval time.

    Bronze retains a flight until a poll replaces it, so an airline that drops out of the feed
    still appears in the marts with stale data. A flight with no retrieval time counts as stale.
    """
    max_retrieved_at = bronze_df.agg(F.max("data_retrieved_at")).scalar()
    is_fresh = F.col("retrieved_at") + interval_literal(stale_after) >= F.col("newest")
    return (
        bronze_df.groupBy("airline_iata", "flight_id")
        .agg(F.max("data_retrieved_at").alias("retrieved_at"))
        .withColumn("newest", max_retrieved_at)
        .groupBy("airline_iata")
        .agg(
            F.count("*").alias("flights"),
            (F.count("*") - F.count_if(is_fresh)).alias("stale_flights"),
            F.max("retrieved_at").alias("last_retrieved_at"),
            hours_between(F.max("retrieved_at"), F.max("newest")).alias("hours_behind"),
        )
    )


def poll_gaps(responses_df: DataFrame) -> DataFrame:
    """Find gaps of consecutive clock hours with no successful poll and count failures in each."""
    hourly_df = responses_df.groupBy(start_of_hour("retrieved_at").alias("hour")).agg(
        F.expr("bool_or(http_status <=> 200) AS covered"),
        F.expr("count(DISTINCT if(http_status <=> 200, NULL, poll_id)) AS failed"),
    )
    # The window is partitioned by year; each year's last covered hour handles cross-year gaps.
    max_covered_hour = F.max(F.expr("if(covered, hour, NULL)"))
    year_ends_df = hourly_df.groupBy(F.year("hour")).agg(max_covered_hour.alias("end"))
    year_to_date_window = (
        Window.partitionBy(F.year("hour"))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_years_max = F.expr("array_max(filter(year_ends, end -> end < hour))")
    # Group by the previous covered hour, so each group is a gap plus the covered hour ending it.
    return (
        hourly_df.withColumn("year_ends", year_ends_df.agg(F.array_agg("end")).scalar())
        .withColumn(
            "last_covered",
            F.coalesce(max_covered_hour.over(year_to_date_window), prior_years_max),
        )
        .groupBy(F.expr("last_covered + INTERVAL 1 HOUR AS gap_start"))
        .agg(
            F.expr("max(if(covered, hour, NULL)) AS gap_end"),
            F.expr("sum(if(covered, 0, failed)) AS failed_polls"),
        )
        .where("gap_start < gap_end")
        .select(
            "gap_start",
            "gap_end",
            hours_between("gap_start", "gap_end").cast("long").alias("missed_hours"),
            "failed_polls",
        )
    )
