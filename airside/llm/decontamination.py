"""Detect benchmark items that have leaked into documents.

Each item is indexed by the SimHash fingerprints of windows that cover it, each nearly as long as
the item. Window sizes come from a short, roughly geometric series, so a document is fingerprinted
at every word for only a few sizes. A multi-index search finds every window within the Hamming
radius of an index entry. Each hit gives a candidate span in the document, which is verified against
the item by the weighted Jaccard similarity of their shingles. A shingle's weight is the total byte
length of its words.

A verbatim item has distance 0 and is always found. An edited item is found if any of its windows
stays within the radius. Documents are never shuffled: the benchmark is sent to the tasks in blocks
of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.llm.arrays import (
    changes,
    factorize,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    iter_bounded_slices,
    iter_text_chunks,
)
from airside.llm.documents import KEY_TYPE, doc_key, doc_text, exclude_docs
from airside.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    cumulative_bit_counts,
    compute_fingerprints,
)
from airside.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE_AND_PUNCTUATION,
    ngram_hashes,
    split_words,
)
from airside.sources.scratch import materialize

_LEAK_SCHEMA = f"doc {KEY_TYPE}, item_id long, start long, end long, similarity double"

_WINDOW_GROWTH_RATIO = 1.25
_WORDS_PER_SLICE = 1 << 14
_SHINGLES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class LeakOptions:
    """Options for leak detection.

    ``block_bytes`` is the amount of benchmark text collected and sent to the tasks at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 9
    block_bytes: int = 2 << 20


@dataclass(frozen=True)
class _ShingledTexts:
    """Word hashes for a batch of texts, with the shingle hash and weight at each word position."""

    bounds: np.ndarray
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def _shingle_texts(texts: pa.Array, shingle_size: int) -> _ShingledTexts:
    words = split_words(pc.utf8_lower(texts), WHITESPACE_AND_PUNCTUATION)
    hashes = words.hashes()
    cumulative_bytes = counts_to_offsets(words.ends - words.starts)
    weights = cumulative_bytes[shingle_size:] - cumulative_bytes[:-shingle_size]
    return _ShingledTexts(
        words.bounds, hashes, ngram_hashes(hashes, shingle_size), weights
    )


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Return the largest window size that fits each length. Sizes are odd to avoid SimHash ties."""
    sizes = [1]
    while (
        size := max(sizes[-1] + 2, int(sizes[-1] * _WINDOW_GROWTH_RATIO - 1) | 1)
    ) <= MAX_WINDOW:
        sizes.append(size)
    return np.array(sizes)[np.searchsorted(sizes, lengths, "right") - 1]


class _BenchmarkIndex:
    """A task-local SimHash index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, options: LeakOptions):
        self._options = options
        self._items = _shingle_texts(texts, options.shingle_words)
        self._lengths = np.diff(self._items.bounds)
        self._indexes = []
        eligible = np.flatnonzero(self._lengths >= options.shingle_words)
        sizes = _window_sizes(self._lengths[eligible])
        bit_counts = cumulative_bit_counts(self._items.words)
        for size in np.unique(sizes).tolist():
            selected = eligible[sizes == size]
            n_steps = -(-self._lengths[selected] // size)
            parents = counts_to_parent_indices(n_steps + 1)
            item_idx = selected[parents]
            step = concat_ranges(np.zeros_like(n_steps), n_steps + 1)
            offsets = (self._lengths[item_idx] - size) * step // n_steps[parents]
            starts = self._items.bounds[item_idx] + offsets
            fingerprints = compute_fingerprints(
                bit_counts[starts], bit_counts[starts + size], size
            )
            self._indexes.append(
                (size, HammingIndex(fingerprints, options.radius), item_idx, offsets)
            )

    def _candidates(self, texts: _ShingledTexts, slice_start: int) -> np.ndarray:
        """Return candidate (text index, item index, start, end) rows for one slice of words."""
        bit_counts = cumulative_bit_counts(
            texts.words[slice_start : slice_start + _WORDS_PER_SLICE + MAX_WINDOW]
        )
        candidates = [np.empty((0, 4), np.int64)]
        for size, index, items, offsets in self._indexes:
            end_counts = bit_counts[size : size + _WORDS_PER_SLICE]
            window, entry = index.search(
                compute_fingerprints(bit_counts[: len(end_counts)], end_counts, size)
            )
            text_idx = (
                np.searchsorted(texts.bounds, slice_start + window + size // 2, "right")
                - 1
            )
            item_idx = items[entry]
            start = slice_start + window - offsets[entry]
            end = np.minimum(
                start + self._lengths[item_idx], texts.bounds[text_idx + 1]
            )
            candidates.append(
                np.column_stack(
                    [text_idx, item_idx, np.maximum(start, texts.bounds[text_idx]), end]
                )
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def _similarities(
        self, texts: _ShingledTexts, candidates: np.ndarray
    ) -> np.ndarray:
        _, item_idx, start, end = candidates.T
        overlap = self._options.shingle_words - 1
        counts = np.maximum(end - start - overlap, 0), self._lengths[item_idx] - overlap
        text_pos = concat_ranges(start, counts[0])
        item_pos = concat_ranges(self._items.bounds[item_idx], counts[1])
        candidate_idx = np.concatenate(
            [counts_to_parent_indices(side) for side in counts]
        )
        shingles = np.concatenate(
            [texts.shingles[text_pos], self._items.shingles[item_pos]]
        )
        group_ids = factorize(shingles + candidate_idx.view(np.uint64) * GOLDEN_GAMMA)
        candidate_by_group = np.zeros(group_ids.max() + 1, np.int64)
        candidate_by_group[group_ids] = candidate_idx
        text_weights = np.bincount(
            group_ids[: len(text_pos)], texts.weights[text_pos], len(candidate_by_group)
        )
        item_weights = np.bincount(
            group_ids[len(text_pos) :],
            self._items.weights[item_pos],
            len(candidate_by_group),
        )
        intersection = np.bincount(
            candidate_by_group, np.minimum(text_weights, item_weights)
        )
        return intersection / np.bincount(
            candidate_by_group, np.maximum(text_weights, item_weights)
        )

    def best_matches(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the best (text index, item index, start, end) row and similarity for each leak."""
        texts = _shingle_texts(strings, self._options.shingle_words)
        matches = [np.empty((0, 4), np.int64)]
        scores = [np.empty(0)]
        for slice_start in range(0, len(texts.words), _WORDS_PER_SLICE):
            candidates = self._candidates(texts, slice_start)
            for batch in iter_bounded_slices(
                self._lengths[candidates[:, 1]], _SHINGLES_PER_SLICE
            ):
                similarity = self._similarities(texts, candidates[batch])
                is_match = similarity >= self._options.threshold
                matches.append(candidates[batch][is_match])
                scores.append(similarity[is_match])
        rows = np.concatenate(matches)
        similarity = np.concatenate(scores)
        rows[:, 2:] -= texts.bounds[rows[:, :1]]
        text_idx, item_idx, start, end = rows.T
        order = np.lexsort((end, start, -similarity, item_idx, text_idx))
        best_idx = order[changes(text_idx[order], item_idx[order])]
        return rows[best_idx], similarity[best_idx]


def _search_block(docs: DataFrame, items: pa.Table, options: LeakOptions) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(items["text"].combine_chunks(), options)
        item_ids = items["item_id"].combine_chunks()
        for chunk in iter_text_chunks(batches):
            matches, similarity = index.best_matches(chunk["text"])
            text_idx, item_idx, start, end = matches.T
            columns = [
                chunk["doc"].take(text_idx),
                item_ids.take(item_idx),
                start,
                end,
                similarity,
            ]
            yield pa.record_batch(
                columns, ["doc", "item_id", "start", "end", "similarity"]
            )

    return materialize(
        docs.select(doc_key(), doc_text()).mapInArrow(search_partition, _LEAK_SCHEMA)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return (doc, item_id, start, end, similarity) for each benchmark item found in a document.

    ``benchmark`` has columns (item_id, text). Words are compared in lowercase, ignoring ASCII
    punctuation. ``start`` and ``end`` are the word offsets of the most similar span; ties go to the
    earliest. Items shorter than one shingle, including null items, never match. Duplicate rows in
    either input count once. Texts and items are never truncated.
    """
    items_df = benchmark.select(F.col("item_id").cast("long"), doc_text()).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / options.block_bytes)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    leak_dfs = (
        _search_block(docs, items_df.where(block_col == block_id).toArrow(), options)
        for block_id in range(n_blocks)
    )
    return reduce(DataFrame.union, leak_dfs).distinct()


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the ``leaks`` array for each input row."""
    leak_struct = F.struct("item_id", "start", "end", "similarity")
    leaks_df = (
        find_leaks(docs, benchmark, options)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(leak_struct)).alias("found"))
    )
    return (
        docs.select(doc_key())
        .join(leaks_df, "doc", "left")
        .selectExpr(
            "doc.doc_id",
            "found IS NOT NULL AS contaminated",
            "bigint(coalesce(array_size(found), 0)) AS n_items",
            "coalesce(found, array()) AS leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    return exclude_docs(docs, find_leaks(docs, benchmark, options))
