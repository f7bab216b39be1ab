"""Shared file source and checkpoint recovery helpers for streaming jobs.

A *delivery* is one micro-batch. No job sets a watermark, because late-arriving rows must still be
included. Aggregation state therefore has one entry per result row and is stored on disk in RocksDB.
State that grows with the number of reports is stored in files instead; see ``sightings``.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airside.session import set_defaults
from airside.sources import files

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Serializes query startup, which temporarily modifies the session config.
_STREAM_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_delivery: int = 10_000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_delivery
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to ``batch_handler``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query keeps running;
    otherwise it stops after processing all available files. An interrupted micro-batch is replayed
    on restart.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the config at startup, so the session config can be restored immediately.
    with _STREAM_START_LOCK:
        applied_config_keys = set_defaults(
            stream_df.sparkSession, _STATE_STORE_DEFAULTS
        )
        try:
            return writer.foreachBatch(batch_handler).start()
        finally:
            for config_key in applied_config_keys:
                stream_df.sparkSession.conf.unset(config_key)
