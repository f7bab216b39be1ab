"""Test the quality classifier on held-out documents. The spam examples are synthetic."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from airside.llm import quality, queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import random_words, table, random_text


def spoiled(seed, spam_fraction):
    """Generate text with the given fraction of words uppercased and suffixed with "!!"."""
    words = enumerate(random_words(seed, 100))
    return " ".join(
        word.upper() + "!!" if n < 100 * spam_fraction else word for n, word in words
    )


@pytest.fixture(scope="module")
def graded(spark):
    return table(spark, [(n, spoiled(n, n / 20)) for n in range(20)])


@pytest.fixture(scope="module")
def ranker(spark, graded):
    pairs = [(n, n + 2) for n in range(0, 18, 2)] + [(0, 2), (None, 1), (99, 1)]
    return quality.fit_on_pairs(
        graded, spark.createDataFrame(pairs, "winner_id int, loser_id int")
    )


def test_pairwise_model_ranks_unseen_documents(graded, ranker):
    scores = dict(
        collect_sorted_rows(quality.classify(graded, ranker), "doc_id", "score")
    )
    unseen_scores = [scores[n] for n in range(1, 20, 4)]
    assert unseen_scores == sorted(set(unseen_scores), reverse=True)


@pytest.mark.parametrize(("quantile", "kept"), [(0, 20), (0.35, 13), (1, 0)])
def test_quantile_controls_fraction_of_rows_dropped(graded, ranker, quantile, kept):
    rows = sorted(
        quality.classify(graded, ranker, quantile).collect(), key=lambda row: -row.score
    )
    assert [row.kept for row in rows] == [True] * kept + [False] * (20 - kept)
    filtered_df = quality.drop_low_quality(graded, ranker, quantile)
    assert filtered_df.columns == graded.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        row.doc_id for row in rows[:kept]
    }


def test_keeps_all_rows_tied_at_threshold(spark, ranker):
    docs = table(spark, [(1, random_text(1, 50))] * 4)
    assert (
        collect_sorted_rows(quality.classify(docs, ranker, 0.5), "kept")
        == [(True,)] * 4
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(n, spoiled(n, n % 2)) for n in range(40)]
    rows += [(40, None), (41, ""), (42, " \n"), (None, random_text(1, 100)), rows[0]]
    rows += [(43, random_text(2, 2000) + f" {spoiled(3, 1)}" * 3000)]
    label_rows = [(n, 1 - n % 2) for n in range(30)] + [
        (0, 1),
        (30, None),
        (None, 0),
        (40, 1),
        (99, 7),
    ]
    docs = table(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id int, quality int")
    scored_rows = quality.classify(
        docs, quality.fit_on_labels(docs, labels_df, max_rows=20)
    ).collect()
    assert len(scored_rows) == len(rows)
    assert {row.doc_id for row in scored_rows if row.kept} == {*range(0, 40, 2), None}
    assert {row.score for row in scored_rows if row.doc_id in (40, 41, 42)} == {0.0}


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, graded, marks):
    model = quality.fit_on_labels(
        graded, spark.createDataFrame(marks, "doc_id int, quality int")
    )
    assert set(
        collect_sorted_rows(quality.classify(graded, model), "score", "kept")
    ) == {(0.5, True)}


def test_empty_input_returns_no_scores(spark, ranker):
    assert quality.classify(table(spark, []), ranker).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    docs, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored_rows = (
        queries.quality_scores(spark, folder).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out]
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in held_out if row.quality == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out]).cast("int")
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(is_held_out - F.col("quality"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    models = [
        queries.train_quality_model(spark, input_folder)
        for input_folder in (folder, str(tmp_path))
    ]
    assert models[0] == models[1]
