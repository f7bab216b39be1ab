"""Machine learning jobs over the tables in a data directory.

Prediction jobs write their metrics to ``runs/model_metrics``, in a trial warehouse by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airside.learning import airports, delays
from airside.sources.inputs import InputTables
from airside.sources.warehouse import Warehouse

# By default, models are trained on flights before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 3, 31)


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = HOLDOUT_START,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict each held-out flight's arrival delay as of take-off."""
    result = delays.predict_arrival_delays(
        InputTables(spark, data_dir).reports, test_from
    )
    return result.reported("arrival_delay", Warehouse.at(spark, warehouse_dir))


def late_departure_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = HOLDOUT_START,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict from the schedule each held-out flight's probability of leaving 15+ minutes late."""
    result = delays.predict_late_departures(
        InputTables(spark, data_dir).reports, test_from
    )
    return result.reported("late_departure", Warehouse.at(spark, warehouse_dir))


def airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by daily traffic profile, such as morning, evening or night peaks."""
    return airports.cluster_airports(InputTables(spark, data_dir).reports)


def airport_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    week_from: date = HOLDOUT_START,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast a week of daily departures for each airport from the preceding four weeks."""
    result = airports.forecast_departures(
        InputTables(spark, data_dir).reports, week_from
    )
    return result.reported("traffic_forecast", Warehouse.at(spark, warehouse_dir))
