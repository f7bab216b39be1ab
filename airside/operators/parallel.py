"""Concurrency and repartitioning helpers that improve cluster utilization for small workloads."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 256 << 10


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run the jobs concurrently, so that each can use executors the others leave idle.

    Each job inherits the caller's job group and scheduler pool. All jobs run to completion; then
    the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` across the available cores only if it is small enough to broadcast.

    Such a small input is read by only one or two tasks and is cheap to shuffle.
    """
    if not fits_broadcast(df):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, _estimated_bytes(df) // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions, key) if num_partitions > 1 else df
