"""Tests for decontamination against a brute-force window search. Benchmark items are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from airside.llm import queries, simhash
from airside.llm.decontamination import (
    LeakOptions,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, random_words, table, random_text


def weighted_shingles(words):
    weights = Counter()
    for start in range(len(words) - 4):
        weights[tuple(words[start : start + 5])] += len(
            "".join(words[start : start + 5])
        )
    return weights


def similarity(left, right):
    left = weighted_shingles(left)
    right = weighted_shingles(right)
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_hamming_index_matches_brute_force_search(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 13)) for n in range(4000)
    ]
    probes = np.array(
        [rng.choice(fingerprints) ^ mask for mask in flip_masks], np.uint64
    )
    fingerprints = np.array(fingerprints, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        simhash.HammingIndex(fingerprints, radius).search(probes), expected
    )


@pytest.mark.parametrize("size", [5, simhash.MAX_WINDOW])
def test_fingerprint_is_bitwise_majority_vote(size):
    hashes = np.random.default_rng(1).integers(2**64, size=900, dtype=np.uint64)
    hashes[600:] = hashes[0]
    prefix_sums = simhash.cumulative_bit_counts(hashes)
    fingerprints = simhash.compute_fingerprints(
        prefix_sums[:-size], prefix_sums[size:], size
    )
    for bit in range(64):
        votes = np.convolve(hashes >> bit & 1, np.ones(size), "valid")
        assert np.array_equal(fingerprints >> bit & 1, 2 * votes > size)


@pytest.mark.parametrize("options", [LeakOptions(), LeakOptions(block_bytes=6000)])
def test_finds_items_of_varying_length_at_correct_offsets(spark, options):
    lengths = [*range(5, 40), 59, 100, 255, 700]
    items = [(length, random_text(length, length)) for length in lengths]
    offsets = [n % 4 * 11 for n in lengths[:-2]] + [16_300, 200_000]
    rows = [
        (n, f"{random_text(-1, offset, 10**6)} {text} {random_text(-2, n % 3, 10**6)}")
        for (n, text), offset in zip(items, offsets)
    ]
    leaks_df = find_leaks(table(spark, rows), table(spark, items, "item_id"), options)
    assert collect_sorted_rows(
        leaks_df, "doc.doc_id", "item_id", "start", "end", "similarity"
    ) == ordered((n, n, offset, offset + n, 1.0) for n, offset in zip(lengths, offsets))


def test_edited_items_are_scored_by_exact_similarity(spark):
    rng, items, docs = random.Random(4), {}, {}
    for n in range(150):
        items[n] = random_words(n, rng.randrange(30, 130))
        docs[n] = random_words(1000 + n, 10) + items[n] + random_words(2000 + n, 10)
        for _ in range(rng.randrange(1, 4)):
            docs[n][10 + rng.randrange(len(items[n]))] = "other"
    best_scores = {
        n: max(
            similarity(item, docs[n][start : start + len(item)]) for start in range(21)
        )
        for n, item in items.items()
    }
    texts = [
        [(n, " ".join(words)) for n, words in corpus.items()]
        for corpus in (docs, items)
    ]
    leaks = find_leaks(
        table(spark, texts[0]), table(spark, texts[1], "item_id")
    ).collect()
    for leak in leaks:
        window = docs[leak.doc.doc_id][leak.start : leak.end]
        assert (
            0.8
            <= leak.similarity
            == pytest.approx(similarity(items[leak.item_id], window))
        )
    assert len(leaks) >= 0.98 * sum(score >= 0.8 for score in best_scores.values()) > 40


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(1, 20)
    items = [(1, item), (1, item), (None, random_text(2, 9)), (3, None)]
    items += [(4, "too short"), (5, "é " * 8)]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, random_text(1, 12)),
        (4, "É " * 5000),
    ]
    rows += [(5, item.upper().replace(" ", ",\n"))] * 2 + [
        (None, f"{item} {random_text(2, 9)} {item}")
    ]
    docs = table(spark, rows)
    benchmark = table(spark, items, "item_id")
    expected_counts = [0, 0, 0, 0, 1, 1, 1, 2]
    assert collect_sorted_rows(
        build_contamination_report(docs, benchmark).drop("leaks")
    ) == ordered(
        (doc_id, count > 0, count) for (doc_id, _), count in zip(rows, expected_counts)
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == ordered(rows[:4])


def test_empty_tables_have_no_leaks(spark):
    rows = [(1, random_text(1, 20))]
    assert find_leaks(table(spark, rows), table(spark, [], "item_id")).collect() == []
    assert (
        build_contamination_report(
            table(spark, []), table(spark, rows, "item_id")
        ).collect()
        == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    report = queries.benchmark_leaks(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        len(report) == len(docs)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
