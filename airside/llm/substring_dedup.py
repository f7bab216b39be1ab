"""Substring deduplication across documents, using a prefix-partitioned suffix tree.

The full suffix tree is too large for one machine, so it is partitioned by variable-length prefixes:
a hot prefix, shared by too many suffixes, is extended one word at a time until every subtree fits
in a task (Mansour, Allam, Skiadopoulos and Kalnis, "ERA", 2011). Suffixes are truncated to
``min_words`` words. An internal node at that depth is a repeated window; its occurrences in later
documents are merged into maximal repeats.

Two steps keep the shuffle size close to the input size. First, a prefilter drops suffixes that are
certain to end in a shallow leaf. Second, similar passages are colocated and compared in a per-batch
suffix tree, which resolves all but the earliest as repeats. This is repeated while any passage is
still frequent, so even a window found in a third of the corpus reaches its subtree only a few times.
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
    lists_from_offsets,
    counts_to_parent_indices,
    concat_ranges,
    strings_from_buffers,
    iter_text_chunks,
)
from airside.llm.documents import (
    KEY_TYPE,
    doc_key,
    doc_text,
    group_round_robin,
    get_shuffle_partitions,
    workspace,
)
from airside.llm.repeat_sieve import PASSAGE_SCHEMA, find_candidate_passages
from airside.llm.suffix_trees import (
    assign_suffix_tree_nodes,
    shares_node_with_earlier_doc,
    partition_prefixes,
    prefix_hashes,
)
from airside.llm.words import mix64, split_words, window_starts
from airside.sources.scratch import Scratch, materialize

MIN_WORDS = 13
SUFFIXES_PER_GROUP = 50_000

# Maximum number of hot prefixes (eight bytes each) to collect and send to the tasks.
MAX_PREFIXES = 1 << 21

_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 16
_SUFFIX_SCHEMA = f"group int, doc {KEY_TYPE}, starts array<long>, path string"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>, text string"
)


@dataclass(frozen=True)
class _PartitionPlan:
    """Subtrees are partitioned into ``groups`` by prefix, and each is built in ``parts``.

    There is one part unless the list of hot prefixes, ``crowded``, would exceed its size limit. A
    node at the maximum depth is never split across parts.
    """

    crowded: np.ndarray
    groups: int
    parts: int


def _plan_partitions(
    passages: DataFrame, depth: int, group_suffixes: int, max_prefixes: int
) -> _PartitionPlan:
    """Plan partitions by finding hot prefixes in a sample of suffixes.

    Sampling affects only load balance. A prefix is hot if two suffixes ``_SAMPLES_PER_PREFIX`` rows
    apart in the sorted sample share it.
    """
    total_windows = passages.agg(F.sum("windows")).first()[0] or 1
    num_groups = max(
        4 * get_shuffle_partitions(passages.sparkSession),
        math.ceil(total_windows / group_suffixes),
    )
    num_parts = math.ceil(num_groups * _PREFIXES_PER_GROUP * depth / max_prefixes)
    num_groups = math.ceil(num_groups / num_parts)
    stride = max(
        1, total_windows // (num_groups * _PREFIXES_PER_GROUP * _SAMPLES_PER_PREFIX)
    )

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            starts, counts = window_starts(words.bounds, depth)
            sampling_hashes = mix64(
                concat_ranges(chunk["seed"].to_numpy(), counts).view(np.uint64)
            )
            is_sampled = sampling_hashes % stride == 0
            prefix_matrix = np.column_stack(
                list(prefix_hashes(words.hashes(), starts[is_sampled], depth))
            )
            paths = lists_from_offsets(
                prefix_matrix.ravel(), np.arange(len(prefix_matrix) + 1) * depth
            )
            yield pa.record_batch(
                {"path": paths, "lot": sampling_hashes[is_sampled].view(np.int64)}
            )

    def find_hot_prefixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].flatten().to_numpy().reshape(-1, depth)
            shifted_paths = paths[_SAMPLES_PER_PREFIX:]
            yield pa.record_batch(
                {
                    "prefix": np.unique(
                        shifted_paths[shifted_paths == paths[: len(shifted_paths)]]
                    )
                }
            )

    with workspace(passages.sparkSession) as scratch:
        seeded = passages.select("text", F.xxhash64("doc", "start").alias("seed"))
        sample = scratch.keep(
            seeded.mapInArrow(sample_suffixes, "path array<long>, lot long")
        )
        sorted_sample = sample.orderBy("path", "lot")
        hot_prefixes = sorted_sample.mapInArrow(
            find_hot_prefixes, "prefix long"
        ).toArrow()["prefix"]
    return _PartitionPlan(np.unique(hot_prefixes.to_numpy()), num_groups, num_parts)


def _resolve_batch_repeats(chunk: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Split passages into repeats confirmed within the batch (null text) and unresolved spans."""
    words = split_words(chunk["text"])
    starts, counts = window_starts(words.bounds, depth)
    row_indices = counts_to_parent_indices(counts)
    is_repeat = shares_node_with_earlier_doc(
        assign_suffix_tree_nodes(words, starts, depth), chunk["doc"], row_indices
    )
    run_starts = np.flatnonzero(changes(is_repeat, row_indices))
    window_counts = np.diff(run_starts, append=len(starts))
    run_rows = row_indices[run_starts]
    texts = words.joined(
        starts[run_starts],
        np.where(is_repeat[run_starts], 0, window_counts + depth - 1),
    )
    return pa.record_batch(
        {
            "doc": chunk["doc"].take(run_rows),
            "start": chunk["start"].to_numpy()[run_rows]
            + starts[run_starts]
            - words.bounds[run_rows],
            "text": pc.if_else(is_repeat[run_starts], None, texts),
            "windows": window_counts,
            "anchor": chunk["anchor"].take(run_rows),
        }
    )


def _resolve_duplicate_passages(
    passages: DataFrame, depth: int, max_per_anchor: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Compare similar passages and return the confirmed repeats and the unresolved passages."""

    def resolve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _resolve_batch_repeats(chunk, depth)

    confirmed_repeats = []
    peak_count = math.inf
    prev_peak_count = math.inf
    while max_per_anchor < peak_count <= prev_peak_count / 2:
        # Rebalancing colocates passages with the same anchor, but splits skewed partitions.
        rebalanced = passages.hint("rebalance", "anchor").sortWithinPartitions("anchor")
        classified = scratch.keep(
            rebalanced.mapInArrow(resolve_batches, PASSAGE_SCHEMA)
        )
        confirmed_repeats.append(classified.where("text IS NULL"))
        passages = classified.where("text IS NOT NULL")
        prev_peak_count = peak_count
        peak_count = (
            passages.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
    return reduce(DataFrame.union, confirmed_repeats), passages


def _partition_suffixes(
    chunk: pa.RecordBatch, depth: int, plan: _PartitionPlan
) -> pa.RecordBatch:
    """Assign each suffix to a group by prefix. Identical suffixes within a passage share a row."""
    words = split_words(chunk["text"])
    starts, counts = window_starts(words.bounds, depth)
    row_indices = counts_to_parent_indices(counts)
    positions = concat_ranges(chunk["start"].to_numpy(), counts)
    nodes = assign_suffix_tree_nodes(words, starts, depth)
    order = np.argsort(nodes, kind="stable")
    run_starts = np.flatnonzero(changes(nodes[order], row_indices[order]))
    first_indices = order[run_starts]
    prefixes, window_hashes = partition_prefixes(
        words.hashes(), starts[first_indices], depth, plan.crowded
    )
    group_ids = (
        prefixes % plan.groups * plan.parts + window_hashes // plan.groups % plan.parts
    )
    return pa.record_batch(
        {
            "group": group_ids.astype(np.int32),
            "doc": chunk["doc"].take(row_indices[first_indices]),
            "starts": lists_from_offsets(
                positions[order], np.append(run_starts, len(order))
            ),
            "path": words.joined(
                starts[first_indices], np.full(len(run_starts), depth)
            ),
        }
    )


def _find_subtree_repeats(suffixes: pa.Table, depth: int) -> pa.Table:
    """Build a group's subtrees and keep suffixes that match an earlier document to ``depth``."""
    words = split_words(suffixes["path"].combine_chunks())
    nodes = assign_suffix_tree_nodes(words, words.bounds[:-1], depth)
    is_repeat = shares_node_with_earlier_doc(
        nodes, suffixes["doc"], np.arange(len(suffixes))
    )
    return suffixes.select(["doc", "starts"]).filter(is_repeat)


def _find_repeated_spans(
    texts: DataFrame, depth: int, group_suffixes: int, max_prefixes: int
) -> DataFrame:
    """Return (doc, spans) rows. Spans are (start, length) in words and may overlap."""
    with workspace(texts.sparkSession) as scratch:
        candidates = find_candidate_passages(texts, depth, scratch)
        confirmed_repeats, unresolved = _resolve_duplicate_passages(
            candidates, depth, group_suffixes, scratch
        )
        plan = _plan_partitions(unresolved, depth, group_suffixes, max_prefixes)

        def assign_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                yield _partition_suffixes(chunk, depth, plan)

        def find_group_repeats(group: pa.Table) -> pa.Table:
            return _find_subtree_repeats(group, depth)

        return materialize(
            group_round_robin(
                unresolved.mapInArrow(assign_groups, _SUFFIX_SCHEMA), "group"
            )
            .applyInArrow(find_group_repeats, f"doc {KEY_TYPE}, starts array<long>")
            .selectExpr("doc", "explode(starts) AS start", "1L AS windows")
            .union(confirmed_repeats.select("doc", "start", "windows"))
            .groupBy("doc")
            .agg(
                F.expr(
                    f"collect_set(struct(start, windows + {depth - 1} AS length)) AS spans"
                )
            )
        )


def _remove_spans(chunk: pa.RecordBatch, keep_spacing: bool) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    bounds = words.bounds
    num_words = len(words.starts)
    starts, lengths = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
    starts = starts + bounds[pc.list_parent_indices(chunk["spans"]).to_numpy()]
    start_counts, end_counts = (
        np.bincount(positions, minlength=num_words + 1)
        for positions in (starts, starts + lengths)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    row_indices = counts_to_parent_indices(words.counts)
    run_bounds = np.append(np.flatnonzero(changes(is_removed, row_indices)), num_words)
    removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
    repeat_starts = run_bounds[removed_runs]
    repeat_ends = run_bounds[removed_runs + 1]
    doc_offsets = bounds[row_indices[repeat_starts]]
    repeats = pa.StructArray.from_arrays(
        [repeat_starts - doc_offsets, repeat_ends - doc_offsets], ["start", "end"]
    )

    retained_indices = np.flatnonzero(~is_removed)
    offsets = np.searchsorted(retained_indices, bounds)
    if keep_spacing:
        words_with_spacing = strings_from_buffers(
            words.data, np.append(words.starts, len(words.data))
        ).take(retained_indices)
        text = pc.ascii_rtrim_whitespace(
            pc.binary_join(lists_from_offsets(words_with_spacing, offsets), "")
        )
    else:
        text = pc.binary_join(
            lists_from_offsets(words.strings(retained_indices), offsets), " "
        )
    return pa.record_batch(
        {
            "doc_id": chunk["doc"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "repeats": lists_from_offsets(
                repeats, np.searchsorted(repeat_starts, bounds)
            ),
            "text": text,
        }
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_spacing: bool = True,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    max_prefixes: int = MAX_PREFIXES,
) -> DataFrame:
    """Return doc_id, n_words, n_removed, repeats and the deduplicated text for each input row.

    Text is split on ASCII whitespace, without normalisation. A word is removed if it is part of
    ``min_words`` consecutive words that also occur in the original text of a document with a
    smaller id. A passage is therefore retained in its first document, as are repeats within one
    document or between rows with the same id. Null ids sort last. ``repeats`` lists the maximal
    removed spans as word offsets, end exclusive. Each retained word except the last is followed by
    its original whitespace, or by one space if ``keep_spacing`` is false. A null text has no words.
    """
    texts = docs.select(doc_key(), doc_text())
    spans = _find_repeated_spans(texts, min_words, group_suffixes, max_prefixes)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _remove_spans(chunk, keep_spacing)

    return texts.join(spans, "doc", "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )
