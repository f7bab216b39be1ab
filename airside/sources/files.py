"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Convert a ``FileStatus`` array to path strings, fetched from the JVM in a single transfer."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _paths(spark, file_system.listStatus(hadoop_path))
    ]


def list_subfolder_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return a (subdirectory, name) pair for each direct child of each immediate subdirectory."""
    file_system, glob_path = resolve_hadoop_path(
        spark, re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", folder) + "/*/*"
    )
    return [
        tuple(path.split("/")[-2:])
        for path in _paths(spark, file_system.globStatus(glob_path))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def write_with_success_marker(writer: DataFrameWriter, folder: str) -> None:
    """Write Parquet to a new directory with a ``_SUCCESS`` marker, regardless of cluster config."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")
