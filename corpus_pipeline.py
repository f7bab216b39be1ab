"""Pipeline that turns raw documents into token IDs for training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last is a filter that
returns rows unchanged and preserves all columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airside.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    quality,
    sentence_pieces,
)
from airside.llm.documents import workspace
from airside.llm.queries import PIECE_MODEL_FILE, read_table, train_quality_model
from airside.llm.vocabularies import tokenizer_file
from airside.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts.

    The classifier is trained on the labelled documents in ``sf_dir``. If the labels do not cover
    both classes, only null, empty and blank texts are dropped.
    """
    return quality.drop_low_quality(docs, train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest ID."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per near-duplicate group. Texts with no words are kept."""
    return jaccard_join.drop_near_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts and null items never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's best SentencePiece segmentations. A null text yields no pieces."""
    return sentence_pieces.encode(docs, tokenizer_file(PIECE_MODEL_FILE))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
