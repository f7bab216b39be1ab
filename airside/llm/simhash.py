"""SimHash fingerprints of sliding windows, and an index for exact Hamming radius search."""

from __future__ import annotations

import numpy as np

from airside.llm.arrays import counts_to_offsets, concat_ranges

# Bit counts use one-byte counters, packed eight per uint64, which limits the window size.
MAX_WINDOW = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums for each of the hashes' 64 bits, packed as one-byte counters.

    The counters overflow into each other, but the difference over a window of at most
    ``MAX_WINDOW`` hashes is exact.
    """
    prefix_sums = np.zeros((len(hashes) + 1, 8), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    return prefix_sums


def compute_fingerprints(
    start_counts: np.ndarray, end_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each window's bitwise majority from the ``cumulative_bit_counts`` rows at its ends."""
    return np.packbits(
        (end_counts - start_counts).view(np.uint8) > window_size // 2
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space", 2012).

    A fingerprint is split into four blocks whose radii sum to ``radius - 3``. Two fingerprints that
    exceed the radius in every block differ in more than ``radius`` bits, so there are no false
    negatives. Each block's table indexes an entry under every value within the block's radius.
    """

    def __init__(self, entries: np.ndarray, radius: int):
        self._entries = entries
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(min(_NUM_BLOCKS, radius + 1)):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block) // _NUM_BLOCKS
            ]
            keys = (
                entries.view(np.uint16)[block::_NUM_BLOCKS, None] ^ flip_masks
            ).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all distinct (query, entry) pairs within the Hamming radius."""
        matches = []
        for block, (has_postings, offsets, postings) in enumerate(self._tables):
            keys = queries.view(np.uint16)[block::_NUM_BLOCKS].astype(np.int64)
            hits = np.flatnonzero(has_postings[keys])
            starts = offsets[keys[hits]]
            counts = offsets[keys[hits] + 1] - starts
            query_indices = np.repeat(hits, counts)
            entry_indices = postings[concat_ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_indices] ^ self._entries[entry_indices])
                <= self._radius
            )
            matches.append(
                query_indices[within_radius] * len(self._entries)
                + entry_indices[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(matches)), len(self._entries))
