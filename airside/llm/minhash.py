"""Task-local shingling, MinHash signatures, candidate pruning and exact Jaccard similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import (
    changes,
    factorize,
    counts_to_offsets,
    counts_to_parent_indices,
)
from airside.llm.words import (
    GOLDEN_GAMMA,
    ngram_hashes,
    mix64,
    split_words,
    window_starts,
)

SIGNATURE_TYPE = np.dtype("<u2")
HASHES_PER_STEP = 32

_COLUMNS_PER_SLICE = 2048


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lower-cased word n-grams, and each text's offsets into them.

    A text with fewer than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.utf8_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    starts, counts = window_starts(
        counts_to_offsets(words.counts + padding), shingle_size
    )
    return ngram_hashes(word_hashes, shingle_size)[starts], counts_to_offsets(counts)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the low 16 bits of each text's minimum shingle under ``num_hashes`` permutations."""
    multipliers = mix64(
        np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint32)
    values = shingles.astype(np.uint32)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, num_hashes), SIGNATURE_TYPE)
    permuted = np.empty_like(values)
    for column, multiplier in enumerate(multipliers | 1):
        np.multiply(values, multiplier, out=permuted)
        signatures[nonempty_idx, column] = np.minimum.reduceat(
            permuted, offsets[nonempty_idx]
        )
    return signatures


def compute_posterior(num_matches: int, num_compared: int, threshold: float) -> float:
    """Return the posterior probability that a pair reaches the threshold, under a uniform prior.

    The similarity follows Beta(matches + 1, mismatches + 1), whose tail is a binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


def build_pruning_schedule(
    num_hashes: int, threshold: float, tolerance: float
) -> list[tuple[slice, int]]:
    """Return each step's signature slice and the minimum cumulative matches needed to pass it."""
    schedule = []
    for start in range(0, num_hashes, HASHES_PER_STEP):
        stop = min(start + HASHES_PER_STEP, num_hashes)
        passing_counts = (
            m for m in range(stop) if compute_posterior(m, stop, threshold) >= tolerance
        )
        schedule.append((slice(start, stop), next(passing_counts, stop)))
    return schedule


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every step; pruned pairs are skipped in later steps."""
    match_counts = np.zeros(len(left), np.int64)
    for columns, min_matches in schedule:
        match_counts += (signatures[left, columns] == signatures[right, columns]).sum(
            axis=1
        )
        keep_mask = match_counts >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        match_counts = match_counts[keep_mask]
    return left, right


def jaccard_similarity(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs using an incidence matrix product."""
    num_texts = len(offsets) - 1
    cells = np.sort(
        factorize(shingles) * num_texts + counts_to_parent_indices(np.diff(offsets))
    )
    shingle_idx, text_idx = np.divmod(cells[changes(cells)], num_texts)
    set_sizes = np.bincount(text_idx, minlength=num_texts)
    is_shared = np.bincount(shingle_idx)[shingle_idx] > 1
    column_idx = np.cumsum(changes(shingle_idx[is_shared])) - 1
    text_idx = text_idx[is_shared]

    intersection_sizes = np.zeros(len(left))
    for start in range(0, column_idx.max(initial=-1) + 1, _COLUMNS_PER_SLICE):
        chunk = slice(*np.searchsorted(column_idx, [start, start + _COLUMNS_PER_SLICE]))
        incidence = np.zeros((num_texts, column_idx[chunk][-1] - start + 1), np.float32)
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
