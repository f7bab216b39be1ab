"""Test every operator on malformed and edge-case input tables. All test text is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airside.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_templates,
    personal_data,
    quality,
    queries,
    sentence_pieces,
    substring_dedup,
    token_counts,
)
from airside.llm.documents import doc_text
from airside.llm.vocabularies import tokenizer_file
from tests.compare import collect_sorted_rows, settings
from tests.llm.corpus import table, random_text


def benchmark(docs):
    return table(docs.sparkSession, [(1, random_text("item", 20))], "item_id")


REPORTS = {
    "exact": exact_dedup.find_copies,
    "pieces": lambda docs: sentence_pieces.encode(
        docs, tokenizer_file(queries.PIECE_MODEL_FILE)
    ),
    "quality": lambda docs: quality.classify(docs, quality.QualityModel()),
    "personal": personal_data.find_personal_data,
    "near": jaccard_join.find_near_copies,
    "lines": line_templates.drop_template_lines,
    "leaks": lambda docs: decontamination.build_contamination_report(
        docs, benchmark(docs)
    ),
    "tokens": lambda docs: token_counts.count_tokens(
        docs,
        token_counts.split_line_sections(doc_text()),
        tokenizer_file(queries.BYTE_RANKS_FILE),
    ),
    "repeats": substring_dedup.remove_repeats,
}
FILTERS = {
    "quality": lambda docs: quality.drop_low_quality(docs, quality.QualityModel()),
    "exact": exact_dedup.drop_copies,
    "near": jaccard_join.drop_near_copies,
    "leaks": lambda docs: decontamination.drop_contaminated(docs, benchmark(docs)),
}


@pytest.fixture(scope="module")
def broken(spark):
    """Return documents with extreme IDs, invalid UTF-8, and unusual extra column names and types."""
    suffixes = [
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80 a@b.example",
        b"\0",
        "İß ǅ".encode(),
    ]
    ids = [-(2**63), 2**63 - 1, -1, 0, None]
    rows = [
        (n, random_text(str(n), 30).encode() + suffix)
        for n, suffix in zip(ids, suffixes)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text binary")
    return df.selectExpr(
        "doc_id",
        "string(text) AS text",
        "map('a', 1) AS `doc.doc_id`",
        "parse_json('1') AS `two words`",
        "named_struct('text', 1) AS `ROW`",
        "double('NaN') AS `back``tick`",
        "NULL AS nothing",
    )


def evaluate_and_collect_ids(df):
    return collect_sorted_rows(df.where(F.xxhash64(*df.columns) != 0), "doc_id")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_include_every_malformed_row(spark, broken, name):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert evaluate_and_collect_ids(REPORTS[name](broken)) == collect_sorted_rows(
            broken, "doc_id"
        )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_accept_null_type_columns(spark, name):
    null_type_df = spark.range(2).selectExpr("NULL AS doc_id", "NULL AS text")
    assert evaluate_and_collect_ids(REPORTS[name](null_type_df)) == [(None,), (None,)]


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_malformed_rows(broken, name):
    filtered_df = FILTERS[name](broken)
    assert filtered_df.dtypes == broken.dtypes
    assert collect_sorted_rows(
        filtered_df, "doc_id", F.hex("text")
    ) == collect_sorted_rows(broken, "doc_id", F.hex("text"))
