"""Shared column expressions and helpers for operators on document tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from airside.operators.keyed import first_per_key
from airside.session import set_defaults
from airside.sources.scratch import Scratch, materialize, scratch_space

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# These apply only to an operator's own steps and never override explicit session settings.
_DEFAULT_STEP_CONF = {
    # Free a step's shuffle files as soon as its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each Arrow batch has several off-heap copies, and tasks only process 1 MB at a time anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_key() -> Column:
    """Build the ``doc`` join key, which identifies a document even with a null or duplicate id."""
    return (
        F.struct(doc_id(), F.xxhash64(doc_text()).alias("text_hash"))
        .cast(KEY_TYPE)
        .alias("doc")
    )


def _key_by_doc(docs: DataFrame) -> DataFrame:
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``doc`` column of ``excluded_df``."""
    return (
        _key_by_doc(docs)
        .join(excluded_df.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def apply_dedup_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row per retained document, given (doc, kept) for every row that has duplicates.

    If a document has several rows, the one whose JSON sorts first is kept; only those rows are
    grouped. The keys are materialized first, so that Spark knows whether it can broadcast them and
    avoid shuffling all other texts.
    """
    counts_df = decisions_df.where("doc IS NOT NULL").groupBy("doc", "kept").count()
    affected_df = materialize(counts_df.where("NOT kept OR count > 1").drop("count"))
    unaffected_df = exclude_docs(docs, affected_df)
    duplicate_keys_df = affected_df.where("kept").select("doc")
    if duplicate_keys_df.isEmpty():
        return unaffected_df
    duplicates_df = _key_by_doc(docs).join(
        materialize(duplicate_keys_df), "doc", "left_semi"
    )
    deduped_df = first_per_key(
        duplicates_df, ["doc"], [F.to_json(F.col("row").dropFields("text"))]
    )
    return unaffected_df.union(deduped_df.select("row.*"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by an int column, assigning groups to partitions round-robin to avoid hash skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch space, with temporary Spark defaults that limit disk and memory usage."""
    applied_keys = set_defaults(spark, _DEFAULT_STEP_CONF)
    try:
        with scratch_space(spark) as scratch:
            yield scratch
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
