"""Delay models, trained on legs before a cutoff date and evaluated on legs from that date on.

Categorical codes use feature hashing, so the models need no vocabulary, have a fixed size
regardless of data volume, and handle null and unseen codes.
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.flights import (
    LATE_THRESHOLD_MINUTES,
    arrival_delay,
    departure_delay,
)
from airside.functions.times import hours_between
from airside.learning.results import Scored
from airside.models.legs import LEG_KEY, latest_legs
from airside.sources.scratch import Scratch, materialize, scratch_space

log = logging.getLogger(__name__)

# Gains are clipped to this limit, as timestamps off by a day would dominate a least-squares fit.
MAX_GAIN_MINUTES = 30

_NUM_HASHED_FEATURES = 2**15
_TOLERANCE = 1e-4
# Fits normally converge well before this limit; reaching it logs a warning.
_MAX_ITERATIONS = 1000


def _clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the given bounds. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _train_test_split(
    legs: DataFrame, test_from: date, scratch: Scratch
) -> tuple[DataFrame, DataFrame, int]:
    """Materialize the legs once and return the training set, test set and training row count."""
    is_training = F.to_date("dep_scheduled") < F.lit(test_from)
    legs = scratch.keep(legs)
    return (
        legs.where(is_training),
        legs.where(~is_training),
        legs.where(is_training).count(),
    )


def _fit_pipeline(
    estimator: LinearRegression | LogisticRegression,
    feature_columns: list[str],
    train_df: DataFrame,
    reg_param: float,
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=feature_columns,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    # Disable standardization so regularization shrinks rare codes but barely affects common ones.
    estimator.setParams(
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "%s did not converge in %d iterations",
            type(estimator).__name__,
            _MAX_ITERATIONS,
        )
    return model


def predict_arrival_delays(
    reports: DataFrame, test_from: date, largest_gain: float = MAX_GAIN_MINUTES
) -> Scored:
    """Predict each leg's arrival delay at take-off, using its departure delay as the baseline.

    A ridge regression predicts the minutes gained or lost in flight from the airline, destination,
    scheduled duration and departure delay. Training labels are clipped to ``largest_gain`` minutes
    in either direction.
    """
    legs = (
        latest_legs(reports)
        .dropna(subset=["dep_actual", "arr_scheduled", "arr_actual"])
        .withColumns(
            {"departure_delay": departure_delay(), "arrival_delay": arrival_delay()}
        )
    )
    delay_change = F.col("arrival_delay") - F.col("departure_delay")
    feature_columns = ["airline_iata", "arr_iata", "hours", "hours_late"]
    output_columns = [*LEG_KEY, "departure_delay", "arrival_delay"]
    legs = legs.withColumns(
        {
            "hours": _clip(hours_between("dep_scheduled", "arr_scheduled"), 0, 20),
            "hours_late": _clip(F.col("departure_delay") / 60, 0, 3),
            "label": _clip(delay_change, -largest_gain, largest_gain),
        }
    ).select(*output_columns, *feature_columns, "label")

    with scratch_space(reports.sparkSession) as scratch:
        train_df, test_df, train_count = _train_test_split(legs, test_from, scratch)
        model = (
            _fit_pipeline(
                LinearRegression(), feature_columns, train_df, 10 / train_count
            )
            if train_count
            else None
        )
        scored = (
            model.transform(test_df)
            if model
            else test_df.withColumn("prediction", F.lit(0.0))
        )
        predictions = materialize(
            scored.selectExpr(
                *output_columns, "departure_delay + prediction AS predicted_delay"
            )
        )
    errors = predictions.selectExpr(
        "avg(abs(predicted_delay - arrival_delay)) AS model_mean_abs_error",
        "avg(abs(departure_delay - arrival_delay)) AS baseline_mean_abs_error",
    )
    return Scored(predictions, errors.first().asDict(), model)


def predict_late_departures(reports: DataFrame, test_from: date) -> Scored:
    """Predict each leg's probability of departing late from schedule data alone.

    Uses logistic regression on the airline, departure airport and time of day.
    """
    angle = F.hour("dep_scheduled") * (2 * math.pi / 24)
    cyclical_features = {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for trig_fn in (F.sin, F.cos)
        for harmonic in (1, 2)
    }
    feature_columns = ["airline_iata", "dep_iata", *cyclical_features]
    legs = (
        latest_legs(reports)
        .where("dep_actual IS NOT NULL")
        .withColumns(
            cyclical_features
            | {"label": (departure_delay() >= LATE_THRESHOLD_MINUTES).cast("double")}
        )
        .select(*LEG_KEY, *feature_columns, "label")
    )

    with scratch_space(reports.sparkSession) as scratch:
        train_df, test_df, train_count = _train_test_split(legs, test_from, scratch)
        estimator = LogisticRegression(family="binomial")
        model = (
            _fit_pipeline(estimator, feature_columns, train_df, 5 / train_count)
            if train_count
            else None
        )
        probability = vector_to_array(F.col("probability"))[1] if model else F.lit(0.5)
        scored = model.transform(test_df) if model else test_df
        predictions = materialize(
            scored.select(
                *LEG_KEY,
                F.expr("label = 1 AS is_late"),
                probability.alias("late_probability"),
            )
        )
    return Scored(predictions, {"area_under_roc": _area_under_roc(predictions)}, model)


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both late and on-time legs are present."""
    if not predictions.selectExpr("min(is_late) < max(is_late)").first()[0]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    return evaluator.evaluate(
        predictions.withColumn("label", F.col("is_late").cast("double"))
    )
