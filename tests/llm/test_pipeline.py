"""Test the corpus pipeline end to end. The documents, spam and benchmark item are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, get_executed_plan, table, random_text


def write_data_folder(spark, folder, docs, labels, benchmark_items):
    table(spark, docs).write.parquet(f"{folder}/documents.parquet")
    table(spark, benchmark_items, "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    clean_rows = [(n, random_text(n, 80 + n)) for n in range(10, 40)] + [
        (None, random_text("no id", 90))
    ]
    removed_by_stage = {
        "quality": [(50 + n, "BUY!! NOW$$$ " * (40 + n)) for n in range(10)]
        + [(1, None), (2, "")],
        "exact_dedup": [(3, "W" + clean_rows[0][1][1:]), clean_rows[1]],
        "near_dedup": [
            (70, clean_rows[2][1] + " wend"),
            (71, "wstart " + clean_rows[2][1]),
        ],
        "decontamination": [
            (80, f"{random_text(80, 40)} {benchmark_text} {random_text(81, 30)}")
        ],
    }
    labels = [(n, 1) for n in range(10, 35)] + [(50 + n, 0) for n in range(8)]
    rows = clean_rows + sum(removed_by_stage.values(), [])
    folder = write_data_folder(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (2, None)]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert output_df.schema == docs.schema and collect_sorted_rows(
            output_df, "doc_id", "text"
        ) == ordered(rows)
        docs = output_df
    encoded_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip") == ordered(
        (n, True) for n, _ in clean_rows
    )


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup"])
def test_deduplication_avoids_corpus_shuffle_with_few_duplicates(spark, tmp_path, name):
    rows = [(n, random_text(n % 20, 50)) for n in range(25)]
    folder = write_data_folder(spark, tmp_path, rows, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    deduplicated_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert (
        "hashpartitioning" not in get_executed_plan(deduplicated_df)
        and deduplicated_df.count() == 20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
