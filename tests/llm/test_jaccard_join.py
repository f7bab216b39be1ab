"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airside.llm import jaccard_join, minhash, queries
from airside.llm.jaccard_join import JoinOptions, drop_near_copies, find_near_copies
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, random_words, table, random_text

COLUMNS = ("doc_id", "class_id", "class_size", "n_links")


def brute_force(rows):
    def build_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for (doc_id, _), members, link_count in zip(rows, clusters, link_counts):
        ids = [rows[member][0] for member in members]
        yield doc_id, None if None in ids else min(ids), len(members), link_count


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def corpus():
    rng = random.Random(3)
    long_doc_words = random_words(9, 100_000)
    texts = [
        apply_random_edits(random_words(1, 120), rng.randrange(5), rng)
        for _ in range(70)
    ]
    texts += [" ".join(random_words(2, 400)[8 * step :][:100]) for step in range(20)]
    texts += [
        random_text(3, 44),
        random_text(3, 54),
        random_text(3, 35),
        random_text(3, 54).upper(),
    ]
    texts += [f"{random_text(4, 40)} {random_text(n, 25)}" for n in range(10, 40)]
    texts += [None, "", " ", "two words", "Two\nwords", "two", "a " * 9, "a " * 90]
    texts += [
        apply_random_edits(long_doc_words, 0, rng),
        apply_random_edits(long_doc_words, 900, rng),
        " ".join(long_doc_words[:70_000]),
    ]
    return [
        *enumerate(texts),
        *[(500, random_text(5, 30))] * 2,
        (0, random_text(6, 30)),
        (None, "two"),
    ]


@pytest.mark.parametrize("options", [JoinOptions(), JoinOptions(block_nodes=8)])
def test_links_and_clusters_match_brute_force(spark, options):
    rows = corpus()
    result_df = find_near_copies(table(spark, rows), options)
    assert collect_sorted_rows(result_df, *COLUMNS) == ordered(brute_force(rows))


def test_clusters_match_brute_force_without_link_counts(spark):
    rows = corpus()
    result_df = find_near_copies(
        table(spark, rows), JoinOptions(block_nodes=8), count_links=False
    )
    assert "n_links" not in result_df.columns
    assert collect_sorted_rows(result_df, *COLUMNS[:3]) == ordered(
        row[:3] for row in brute_force(rows)
    )


@pytest.mark.parametrize(("edits", "count_links"), [(1, True), (3, False)])
def test_tile_replication_is_bounded_for_large_cluster(
    spark, monkeypatch, edits, count_links
):
    rng = random.Random(5)
    words = random_words(1, 300)
    tile_row_counts = []
    texts = [apply_random_edits(words, edits, rng) for _ in range(600)]
    rows = list(
        enumerate(texts + [apply_random_edits(words, 6, rng) for _ in range(3)])
    )
    original_tile_links = jaccard_join._tile_links
    monkeypatch.setattr(
        jaccard_join,
        "_tile_links",
        lambda *args: tile_row_counts.append(args[0].count())
        or original_tile_links(*args),
    )
    result_df = find_near_copies(
        table(spark, rows), JoinOptions(block_nodes=8), count_links
    )
    columns = COLUMNS if count_links else COLUMNS[:3]
    assert collect_sorted_rows(result_df, *columns) == ordered(
        row[: len(columns)] for row in brute_force(rows)
    )
    # Comparing all block pairs would replicate each text 75 times for each of its leaders.
    assert tile_row_counts[0] < 10 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, random_text(1, 50)),
        (2, random_text(1, 51)),
        (2, random_text(1, 51)),
        (3, "other"),
        (4, None),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == ordered(rows[2:])


def test_empty_input_returns_no_clusters(spark):
    assert find_near_copies(table(spark, [])).collect() == []


def test_posterior_matches_normalized_likelihood_tail():
    similarity = np.linspace(0, 1, 200_001)
    likelihood = similarity**24 * (1 - similarity) ** 8
    expected = likelihood[similarity >= 0.8].sum() / likelihood.sum()
    assert minhash.compute_posterior(24, 32, 0.8) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 300), (29, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    texts = [
        random_text(seed, count) for seed in range(300) for count in (104, shared_words)
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingle_hashes(pa.array(texts), 5), 160
    )
    schedule = minhash.build_pruning_schedule(160, 0.8, JoinOptions.tolerance)
    left, _ = minhash.prune_candidate_pairs(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2), schedule
    )
    assert len(left) == survivors


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = collect_sorted_rows(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.near_copies(spark, folder), *COLUMNS) == ordered(
        brute_force(rows)
    )
