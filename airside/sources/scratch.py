"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
Spark the size statistics it needs to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airside.sources import files

_LOCAL_FOLDER_LOCK = threading.Lock()


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory[str]:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="airside-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _LOCAL_FOLDER_LOCK:
        return f"file:{_get_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/airside-{label}-{uuid.uuid4().hex}"


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new directory and read it back, so it is computed only once.

    The caller may read the result at any time, so the directory is kept until the application exits.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "result")
    materialized_df = _write_and_read(spark, df, folder)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


class Scratch:
    """Stores intermediate results for the duration of a ``with scratch_space(spark)`` block."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result must not be read after the ``with`` block exits."""
        return _write_and_read(self._spark, df, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Create a temporary directory for intermediate results and delete it when the block exits."""
    folder = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield Scratch(spark, folder)
    finally:
        file_system.delete(hadoop_path, True)
