"""Tests for exact deduplication against a reference that groups by full text."""

from __future__ import annotations

import pytest

from airside.llm import queries
from airside.llm.exact_dedup import BITMAP_BITS, drop_copies, find_copies
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import ordered, run_expected_sql, table

LONG_TEXT = "x" * 2_000_000
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "É",
            "é",
            None,
            "",
            LONG_TEXT + "a",
            LONG_TEXT + "b",
            LONG_TEXT + "A",
        ]
    ),
    *[
        (20, "twice"),
        (20, "twice"),
        (21, "one id"),
        (21, "two texts"),
        (22, "two texts"),
    ],
    *[(None, "no id at all"), (None, "same"), (30, "ß"), (31, "ss")],
    *((100 + n, "hot") for n in range(40)),
]


@pytest.mark.parametrize("bitmap_bits", [BITMAP_BITS, 1])
def test_duplicate_groups_match_grouping_by_lowercased_text(spark, bitmap_bits):
    def normalize_text(text):
        return (text or "").encode().lower()

    def build_expected_row(doc_id, text):
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if normalize_text(other_text) == normalize_text(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        return doc_id, keep_id, len(group_ids), doc_id == keep_id

    result_df = find_copies(table(spark, ROWS), bitmap_bits=bitmap_bits)
    assert collect_sorted_rows(result_df.drop("doc")) == ordered(
        build_expected_row(*row) for row in ROWS
    )


def test_only_texts_that_share_length_and_prefix_are_read_in_full(spark):
    rows = enumerate(["its own length", "abcd", "wxyz", "p" * 70 + "1", "p" * 70 + "2"])
    candidates_df = find_copies(table(spark, rows)).where("doc IS NOT NULL")
    assert collect_sorted_rows(candidates_df, "doc_id", "group_size") == [
        (3, 1),
        (4, 1),
    ]


def test_deduplication_keeps_one_row_per_text_and_all_columns(spark):
    docs = table(spark, ROWS)
    deduplicated_df = drop_copies(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [1, 2, 3, 4, 6, 8, 9, 20, 21, 22, None, 30, 31, 139]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "doc") == ordered(
        (doc_id, "doc") for doc_id in expected_ids
    )


def test_empty_table_has_no_duplicates(spark):
    assert find_copies(table(spark, [])).collect() == []


def test_query_matches_expected_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.exact_copies(spark, data_dir).toArrow(),
        run_expected_sql(data_dir, "exact_copies"),
    )
