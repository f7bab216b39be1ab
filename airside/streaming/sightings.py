"""Streaming deduplication that emits each row once, however late its duplicates arrive.

Seen keys are stored as Parquet, partitioned by day. Duplicates share the same day, so a
micro-batch is compared only with the partitions it touches, and its cost does not grow with the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.keyed import join_lookup
from airside.sources import files
from airside.sources.scratch import Scratch

_SEEN_DAY_COLUMN = "seen_day"


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates rows on ``key``. Duplicates must share the same non-null ``time`` value."""

    key: Sequence[str]
    time: str

    def first(
        self, df: DataFrame, batch_id: int, state_dir: str, scratch: Scratch
    ) -> DataFrame:
        """Return distinct rows not seen in earlier batches and append their keys to ``state_dir``.

        Keys are stored with their micro-batch ID, so a batch replayed after a restart returns the
        same rows, even if some or all of its keys were already written.
        """
        dated_df = df.distinct().withColumn(
            _SEEN_DAY_COLUMN, F.unix_date(F.to_date(self.time))
        )
        new_df = scratch.keep(dated_df)
        if partition_paths := self._stored_days(new_df, state_dir):
            reader = new_df.sparkSession.read.schema(
                self._entries(new_df, batch_id).drop(_SEEN_DAY_COLUMN).schema
            )
            seen_keys_df = reader.parquet(*partition_paths).where(
                F.col("delivery") < batch_id
            )
            new_df = scratch.keep(
                join_lookup(new_df, seen_keys_df, self.key, "left_anti")
            )
        new_keys_df = self._entries(new_df, batch_id).hint(
            "rebalance", _SEEN_DAY_COLUMN
        )
        new_keys_df.write.partitionBy(_SEEN_DAY_COLUMN).mode("append").parquet(
            state_dir
        )
        return new_df.drop(_SEEN_DAY_COLUMN)

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(
            *self.key, F.lit(batch_id).cast("long").alias("delivery"), _SEEN_DAY_COLUMN
        )

    @staticmethod
    def _stored_days(df: DataFrame, state_dir: str) -> list[str]:
        """List existing partition paths for the days in ``df``. Collects at most one value per day."""
        if not (stored_partitions := set(files.list_names(df.sparkSession, state_dir))):
            return []
        batch_partitions = {
            f"{_SEEN_DAY_COLUMN}={day}"
            for (day,) in df.select(_SEEN_DAY_COLUMN).distinct().collect()
        }
        return [
            f"{state_dir}/{name}"
            for name in sorted(batch_partitions & stored_partitions)
        ]
