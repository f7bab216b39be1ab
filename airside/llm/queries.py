"""Queries that run each corpus operator with its standard settings on a data folder's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_templates,
    personal_data,
    quality,
    sentence_pieces,
    substring_dedup,
    token_counts,
)
from airside.llm.documents import doc_text
from airside.llm.vocabularies import tokenizer_file

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train a model on four fifths of the folder's labels, holding out the rest for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_is_holdout())
    return quality.fit_on_labels(read_table(spark, folder, "documents"), labels)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document and the text hash."""
    digest = F.lower(F.hex(exact_dedup.ascii_lower_sha256(doc_text())))
    docs = read_table(spark, folder, "documents")
    return exact_dedup.find_copies(docs, carry={"text_sha256": digest}).drop("doc")


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations, with a round-trip check."""
    docs = read_table(spark, folder, "documents")
    return sentence_pieces.encode(docs, tokenizer_file(PIECE_MODEL_FILE))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    return quality.classify(docs, train_quality_model(spark, folder)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= quality.LOW_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "kept",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and spans of personal data (PII) in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.find_near_copies(read_table(spark, folder, "documents")).drop(
        "doc"
    )


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines whose template recurs across documents."""
    return line_templates.drop_template_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, and where."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.build_contamination_report(*tables)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and per line."""
    docs = read_table(spark, folder, "documents")
    sections = token_counts.split_line_sections(doc_text())
    return token_counts.count_tokens(docs, sections, tokenizer_file(BYTE_RANKS_FILE))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document repeats an earlier one, and hash the remaining text."""
    docs = read_table(spark, folder, "documents")
    return substring_dedup.remove_repeats(docs, keep_spacing=False).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "repeats",
    )
