"""Test substring deduplication against a brute-force index of all sliding word windows."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airside.llm import queries, substring_dedup
from airside.llm.documents import doc_key
from airside.llm.repeat_sieve import find_candidate_passages
from airside.llm.substring_dedup import remove_repeats
from airside.llm.suffix_trees import partition_prefixes
from airside.llm.words import split_words, window_starts
from airside.sources.scratch import scratch_space
from tests.compare import assert_same_rows, collect_sorted_rows, settings
from tests.llm.corpus import ordered, random_words, run_expected_sql, table, random_text


def brute_force(rows, window_size):
    docs = [
        (doc_id, [w.decode() for w in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    min_rank_by_window = {}

    def iter_windows(doc_id, words):
        rank = math.inf if doc_id is None else doc_id
        return (
            (start, tuple(words[start : start + window_size]), rank)
            for start in range(len(words) - window_size + 1)
        )

    for doc in docs:
        for _, window, rank in iter_windows(*doc):
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, words in docs:
        drop_mask = [False] * len(words)
        for start, window, rank in iter_windows(doc_id, words):
            if min_rank_by_window[window] < rank:
                drop_mask[start : start + window_size] = [True] * window_size
        dropped_runs = [
            list(run)
            for dropped, run in groupby(range(len(words)), drop_mask.__getitem__)
            if dropped
        ]
        cleaned_text = " ".join(
            word for word, dropped in zip(words, drop_mask) if not dropped
        )
        yield doc_id, len(words), sum(drop_mask), [
            (run[0], run[-1] + 1) for run in dropped_runs
        ], cleaned_text


def assert_matches_brute_force(spark, rows, window_size, **options):
    # Disable coalescing to keep passages in separate partitions, so duplicates must be matched in the subtrees.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_rows = remove_repeats(
            table(spark, rows), window_size, keep_spacing=False, **options
        ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.repeats)), row.text) for row in result_rows
    ]
    assert ordered(actual) == ordered(brute_force(rows, window_size))


def test_edge_case_rows_and_frequent_passage_match_brute_force(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, random_text(1, 12)),
        (5, long_text),
        (6, long_text[-5000:]),
    ]
    rows += [
        (7, "a " * 3000),
        (8, "a " * 14),
        (9, random_text(3, 20) + " " + random_text(3, 20)),
    ]
    rows += [(10, random_text(4, 30))] * 2 + [
        (10, random_text(4, 40)),
        (None, random_text(4, 50)),
    ]
    rows += [
        (11, passage.upper()),
        (300, "\t\r\n".join(random_words(1, 13))),
        (301, "é 🛫 " * 20),
    ]
    rows += [
        (n, f"{random_text(n, n % 7)} {passage} {random_text(-n, n % 5)}")
        for n in range(100, 160)
    ]
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize("max_prefixes", [substring_dedup.MAX_PREFIXES, 100])
def test_small_vocabulary_and_suffix_groups_match_brute_force(spark, max_prefixes):
    rng = random.Random(5)
    rows = [(n, random_text(n, rng.randrange(60), vocabulary=4)) for n in range(80)]
    assert_matches_brute_force(
        spark, rows, 6, group_suffixes=20, max_prefixes=max_prefixes
    )


def test_skewed_prefix_is_extended_until_partitions_are_balanced(spark):
    texts = [
        " ".join(f"of the {word}" for word in random_words(n, 300)) for n in range(40)
    ]
    passages_df = table(spark, enumerate(texts)).select(
        doc_key(), "text", F.lit(0).alias("start"), F.lit(888).alias("windows")
    )
    plan = substring_dedup._plan_partitions(
        passages_df, 13, 1000, substring_dedup.MAX_PREFIXES
    )
    words = split_words(pa.array(texts))
    starts, _ = window_starts(words.bounds, 13)
    prefixes, _ = partition_prefixes(words.hashes(), starts, 13, plan.crowded)
    assert max(Counter(prefixes % plan.groups).values()) < 1500


def test_long_duplicates_split_into_matching_bounded_chunks(spark):
    long_text = random_text(1, 30_000)
    rows = [
        (1, long_text),
        (2, f"{random_text(2, 77)} {long_text}"),
        (3, "a " * 9000),
        (4, "a " * 20),
    ]
    with scratch_space(spark) as scratch:
        docs = table(spark, rows).select(doc_key(), "text")
        chunks = find_candidate_passages(docs, 13, scratch).collect()
    first_chunks, second_chunks = (
        {row.text for row in chunks if row.doc.doc_id == n} for n in (1, 2)
    )
    assert len(first_chunks) > 50 and len(first_chunks - second_chunks) <= 1
    assert max(row.windows for row in chunks) == 4096


def test_preserves_whitespace_between_retained_words(spark):
    docs = table(spark, [(1, "x y z"), (2, "One\n\ntwo x y z\tthree  four\n")])
    assert collect_sorted_rows(remove_repeats(docs, 3), "text") == [
        ("One\n\ntwo three  four",),
        ("x y z",),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_with_no_complete_windows(spark, rows):
    assert_matches_brute_force(spark, rows, 13)


def test_query_matches_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    actual = queries.repeated_passages(spark, folder).toArrow()
    assert_same_rows(actual, run_expected_sql(folder, "repeated_passages"))
