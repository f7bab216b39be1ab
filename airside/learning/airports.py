"""Airport models: clustering by daily traffic profile and forecasting next week's departures."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.learning.results import Scored
from airside.models.legs import latest_legs
from airside.sources.scratch import materialize, scratch_space

_BLOCK_HOURS = 4
_KMEANS_SEEDS = range(1, 6)

# Training legs at which an airport's own weekday seasonality or trend gets 50% of the weight.
_SEASONALITY_SHRINKAGE_LEGS = 2_000
_TREND_SHRINKAGE_LEGS = 20_000


def cluster_airports(
    reports: DataFrame, num_clusters: int = 4, min_legs: int = 20
) -> DataFrame:
    """Cluster airports by k-means on their share of departures in each four-hour block of the day.

    ``distance`` is the Euclidean distance from an airport's shares to its cluster centroid.
    """
    feature_blocks = {f"share_{block}": block for block in range(24 // _BLOCK_HOURS)}
    shares = [
        F.expr(f"avg(int(hour(dep_scheduled) DIV {_BLOCK_HOURS} = {block})) AS {name}")
        for name, block in feature_blocks.items()
    ]
    profiles = materialize(
        latest_legs(reports)
        .where("dep_iata IS NOT NULL")
        .groupBy("dep_iata")
        .agg(F.count("*").alias("departures"), *shares)
        .where(F.col("departures") >= min_legs)
    )
    # K-means needs at least two distinct points.
    if not profiles.select(
        F.min(F.struct(*feature_blocks)) < F.max(F.struct(*feature_blocks))
    ).first()[0]:
        return profiles.selectExpr(
            "dep_iata", "departures", "0 AS cluster", "0D AS distance"
        )

    vectors = VectorAssembler(
        inputCols=list(feature_blocks), outputCol="features"
    ).transform(profiles)
    clustered = _fit_kmeans(vectors, num_clusters).transform(vectors)
    # One row per cluster, so this is small enough to broadcast.
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in feature_blocks)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in feature_blocks
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "dep_iata", "departures", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in _KMEANS_SEEDS:
        estimator = KMeans(
            k=num_clusters, predictionCol="cluster", seed=seed, maxIter=200, tol=1e-6
        )
        model = estimator.fit(vectors)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_count == len(model.clusterCenters()):
            break
    return model


def forecast_departures(
    reports: DataFrame, week_from: date, training_weeks: int = 4
) -> Scored:
    """Forecast each airport's daily departures for the seven days starting at ``week_from``.

    The forecast is the airport's weekly mean, extrapolated with a linear trend and distributed by
    weekday seasonality. Trend and seasonality are noisy for small airports, so both are shrunk
    towards the network-wide estimates based on airport size. Only the preceding
    ``training_weeks`` are used for training.
    """
    if training_weeks < 2:
        raise ValueError("A trend needs at least two training weeks.")

    def shrink_to_network(column: str, prior_weight: int) -> str:
        return (
            f"({column} + {prior_weight} * network.{column}) / (legs + {prior_weight})"
        )

    weekly_forecast = f"legs * greatest(0, 1 / {training_weeks} + {shrink_to_network('growth', _TREND_SHRINKAGE_LEGS)})"
    weekday_shares = ", ".join(f"sum(pattern[{day}]) / sum(legs)" for day in range(7))
    with scratch_space(reports.sparkSession) as scratch:
        counts = scratch.keep(
            _compute_weekly_counts(reports, week_from, training_weeks)
        )
        network_stats = counts.selectExpr(
            f"struct(sum(growth) / sum(legs) AS growth, array({weekday_shares}) AS pattern)"
        )
        forecasts = materialize(
            counts.withColumn("network", network_stats.scalar())
            .selectExpr("*", "posexplode(actual) AS (day, departures)")
            .selectExpr(
                "dep_iata",
                f"date_add(DATE '{week_from}', day) AS flight_date",
                "departures",
                f"{weekly_forecast} * {shrink_to_network('pattern[day]', _SEASONALITY_SHRINKAGE_LEGS)} AS forecast",
                "last_week[day] AS last_week",
                f"legs / {7 * training_weeks} AS daily_mean",
            )
        )
    baselines = ("last_week", "daily_mean")
    errors = forecasts.selectExpr(
        *(
            f"sum(pow({name} - departures, 2)) AS {name}_squared_error"
            for name in ("forecast", *baselines)
        )
    )
    return Scored(forecasts.drop(*baselines), errors.first().asDict())


def _compute_weekly_counts(
    reports: DataFrame, week_from: date, training_weeks: int
) -> DataFrame:
    """Compute each airport's training leg count, trend, and training and holdout weekday counts.

    ``growth`` is the least-squares trend extrapolated to the forecast week, minus the mean of the
    training weeks.
    """
    midpoint = (training_weeks - 1) / 2
    trend_scale = (training_weeks - midpoint) / sum(
        (week - midpoint) ** 2 for week in range(training_weeks)
    )
    is_training = f"week < {training_weeks}"

    def count_by_weekday(condition: str) -> str:
        count_exprs = ", ".join(
            f"count_if({condition} AND weekday = {day})" for day in range(7)
        )
        return f"array({count_exprs})"

    day_offset = F.date_diff(
        F.to_date("dep_scheduled"), F.lit(week_from - timedelta(weeks=training_weeks))
    )
    return (
        latest_legs(reports.where(day_offset.between(0, 7 * training_weeks + 6)))
        .where("dep_iata IS NOT NULL")
        .select(
            "dep_iata",
            F.floor(day_offset / 7).alias("week"),
            (day_offset % 7).alias("weekday"),
        )
        .groupBy("dep_iata")
        .agg(
            F.expr(f"count_if({is_training}) AS legs"),
            F.expr(
                f"sum(if({is_training}, (week - {midpoint}D) * {trend_scale}D, 0)) AS growth"
            ),
            F.expr(f"{count_by_weekday(is_training)} AS pattern"),
            F.expr(f"{count_by_weekday(f'week = {training_weeks - 1}')} AS last_week"),
            F.expr(f"{count_by_weekday(f'week = {training_weeks}')} AS actual"),
        )
        .where("legs > 0")
    )
