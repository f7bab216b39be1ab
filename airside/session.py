"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied only when not already set in the cluster configuration.
_SQL_DEFAULTS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No job depends on the time zone; UTC only keeps user SQL consistent with the data.
    "spark.sql.session.timeZone": "UTC",
}

# This logger emits a warning with a long stack trace for every glob path, which the views use.
_FILE_STREAM_SINK_LOGGER = (
    "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"
)


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism come from ``spark-submit``."""
    config = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("airside").config(map=config).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS)
    log_configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    log_configurator.setLevel(_FILE_STREAM_SINK_LOGGER, "ERROR")
    return spark
