"""Result type for prediction jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.functions.times import timestamp_ntz_literal, utc_now
from airside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scored:
    """Predictions, their evaluation metrics, and the fitted MLlib model, if any."""

    predictions: DataFrame
    metrics: dict[str, float | None]
    model: Model | None = None

    def reported(self, model_name: str, warehouse: Warehouse) -> DataFrame:
        """Log the metrics, append them to ``runs/model_metrics`` and return the predictions."""
        metric_structs = []
        for metric, value in self.metrics.items():
            log.info("%s: %s = %s", model_name, metric, value)
            metric_structs.append(
                F.struct(F.lit(model_name), F.lit(metric), F.lit(value).cast("double"))
            )
        single_row_df = warehouse.spark.range(1, numPartitions=1)
        metrics = single_row_df.select(F.inline(F.array(*metric_structs))).toDF(
            "model", "metric", "value"
        )
        timestamped = metrics.withColumn(
            "measured_at", timestamp_ntz_literal(utc_now())
        )
        warehouse.table("runs", "model_metrics").append(timestamped)
        return self.predictions
