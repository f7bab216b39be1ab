"""A Parquet table partitioned by one column, with support for overwriting individual partitions.

Each write goes to a new directory and becomes visible only once it is committed:

    write=1/flight_date=2025-03-01/
    write=1/flight_date=2025-03-02/
    write=2/flight_date=2025-03-02/

Each partition is read from the latest write that contains it. This needs no join or compaction, so
it suits a long history in which only recent days change. This module never deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.sources import files
from airside.sources.tables import create_empty_df

_WRITE_FOLDER_PATTERN = re.compile(r"write=(\d+)")


def _list_writes(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Map each non-empty write's id to its entry names, oldest first, using a single listing."""
    writes: dict[int, list[str]] = {}
    for write_dir, name in files.list_subfolder_entries(spark, path):
        if match := _WRITE_FOLDER_PATTERN.fullmatch(write_dir):
            writes.setdefault(int(match[1]), []).append(name)
    return dict(sorted(writes.items()))


def _classify_folders(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return current partition paths, and paths of superseded partitions and abandoned writes."""
    current: dict[str, str] = {}
    obsolete, uncommitted = [], []
    for write_id, names in _list_writes(spark, path).items():
        write_dir = f"{path}/write={write_id}"
        if files.SUCCESS_MARKER not in names:
            uncommitted.append(write_dir)
            continue
        partitions = {name: f"{write_dir}/{name}" for name in names if "=" in name}
        obsolete += uncommitted + [
            current[name] for name in sorted(partitions.keys() & current.keys())
        ]
        current, uncommitted = current | partitions, []
    return list(current.values()), obsolete


def list_obsolete_partitions(spark: SparkSession, path: str) -> list[str]:
    """Return the obsolete directories under ``path``; empty if it is not a partitioned table."""
    is_partitioned = any(
        map(_WRITE_FOLDER_PATTERN.fullmatch, files.list_names(spark, path))
    )
    return _classify_folders(spark, path)[1] if is_partitioned else []


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` partitioned by ``column``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def rewrite_parts(
        self, df: DataFrame, partition_values: Iterable[object] | None = None
    ) -> None:
        """Overwrite the partitions in ``partition_values`` (default: all) and any others in ``df``.

        A partition with no rows in ``df`` becomes empty. Values must be path-safe, such as dates.
        """
        matches = map(
            _WRITE_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        write_dir = f"{self.path}/write={1 + max((int(match[1]) for match in matches if match), default=0)}"
        if partition_values is None:
            partition_paths, _ = _classify_folders(self.spark, self.path)
            partition_values = [path.rpartition("=")[2] for path in partition_paths]
        for value in partition_values:
            files.make_folder(self.spark, f"{write_dir}/{self.column}={value}")
        # Rebalance to avoid small files while still splitting partitions too large for one task.
        rebalanced_df = df.select(*self.schema.fieldNames()).hint(
            "rebalance", self.column
        )
        files.write_with_success_marker(
            rebalanced_df.write.partitionBy(self.column).mode("append"), write_dir
        )

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on the partition column enables partition pruning."""
        partition_paths, _ = _classify_folders(self.spark, self.path)
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.fieldNames())
