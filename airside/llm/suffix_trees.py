"""Helpers for building partitions of a depth-limited, word-level suffix tree within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import factorize
from airside.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64

_NO_ID_SENTINEL = np.iinfo(np.int64).max


def prefix_hashes(
    hashes: np.ndarray, starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the prefix hashes of all suffixes for each prefix length from 1 to ``depth`` words."""
    prefixes = np.zeros(len(starts), np.uint64)
    for level in range(depth):
        prefixes = mix64(prefixes * GOLDEN_GAMMA + hashes[starts + level])
        yield prefixes.view(np.int64)


def partition_prefixes(
    hashes: np.ndarray, starts: np.ndarray, depth: int, hot_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each suffix's shortest non-hot prefix and of its full-depth prefix.

    ``hot_prefixes`` must be sorted.
    """
    partition_keys = np.zeros(len(starts), np.int64)
    active_indices = np.arange(len(starts))
    for prefixes in prefix_hashes(hashes, starts, depth):
        partition_keys[active_indices] = candidates = prefixes[active_indices]
        active_indices = active_indices[
            hot_prefixes.searchsorted(candidates, "right")
            > hot_prefixes.searchsorted(candidates)
        ]
    return partition_keys, prefixes


def assign_suffix_tree_nodes(
    words: TokenizedTexts, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the id of each suffix's node at ``depth``, or of its leaf if that is shallower.

    The tree is built top-down, one level at a time: each internal node partitions its suffixes by
    their next word, and a unique suffix becomes a leaf and is not scanned further (Tata, Hankins
    and Patel, "Practical suffix tree construction", 2004). Words are compared exactly.
    """
    word_ids = factorize(words.strings(np.arange(len(words.starts))))
    active_indices = np.arange(len(starts))
    active_nodes = np.zeros(len(starts), np.int64)
    for level in range(depth):
        children = factorize(
            active_nodes * len(word_ids) + word_ids[starts[active_indices] + level]
        )
        is_internal = np.bincount(children)[children] > 1
        active_indices = active_indices[is_internal]
        active_nodes = children[is_internal]
    node_ids = np.arange(len(starts), 2 * len(starts))
    node_ids[active_indices] = active_nodes
    return node_ids


def shares_node_with_earlier_doc(
    nodes: np.ndarray, docs: pa.Array, row_indices: np.ndarray
) -> np.ndarray:
    """Flag each suffix (from ``docs[row_indices]``) that shares a node with a smaller doc_id."""
    doc_ids = (
        pc.struct_field(docs, "doc_id")
        .fill_null(_NO_ID_SENTINEL)
        .to_numpy()[row_indices]
    )
    min_doc_ids = np.full(2 * len(nodes), _NO_ID_SENTINEL)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    return doc_ids > min_doc_ids[nodes]
