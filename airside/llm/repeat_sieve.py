"""Prefilter for passages that may contain a repeat, so only their suffixes enter the suffix tree.

A window's *anchor* is the minimum hash of its n-grams, where n is half the window size (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor, so a window whose
anchor occurs in no other document cannot be a repeat. Adjacent windows usually share an anchor, so
the filter shuffles about one hash per four words. It only eliminates windows; the suffix tree
verifies the remaining candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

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
    iter_text_chunks,
)
from airside.llm.documents import KEY_TYPE, group_round_robin, get_shuffle_partitions
from airside.llm.words import TokenizedTexts, ngram_hashes, split_words, window_starts
from airside.sources.scratch import Scratch

PASSAGE_SCHEMA = f"doc {KEY_TYPE}, start long, text string, windows long, anchor long"

_ANCHORS_PER_PASSAGE = 64
_MAX_PASSAGE_WINDOWS = 4096
_TEXT_BYTES_PER_GROUP = 16 << 20
_CHUNKS_PER_BLOCK = 16
_BLOCK_SCHEMA = (
    "group int, anchors array<long>, owners array<long>, shared array<boolean>"
)


def _compute_anchors(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, row index and anchor of every window."""
    ngram_size = (window_size + 1) // 2
    min_hashes = ngram_hashes(words.hashes(), ngram_size).view(np.int64)
    for _ in range(window_size - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    starts, counts = window_starts(words.bounds, window_size)
    return starts, counts_to_parent_indices(counts), min_hashes[starts]


def _flag_shared_anchors(
    anchors: np.ndarray, doc_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for entries whose anchor is in multiple documents, and one entry per anchor."""
    order = np.argsort(anchors)
    is_run_start = changes(anchors[order])
    run_ids = np.cumsum(is_run_start) - 1
    is_shared, is_representative = np.zeros((2, len(anchors)), bool)
    is_shared[order] = (
        np.bincount(run_ids, is_run_start | changes(doc_hashes[order])) > 1
    )[run_ids]
    is_representative[order[is_run_start]] = True
    return is_shared, is_representative


def _find_shared_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Return (owner, anchor) rows for the anchors that occur in multiple documents.

    Each block of texts sends one representative entry per anchor to that anchor's group. Other
    entries known to be shared within the block are partitioned by owner (the document hash), so a
    frequently duplicated passage does not become a hot key.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_groups = max(4 * num_partitions, math.ceil(text_bytes / _TEXT_BYTES_PER_GROUP))

    def extract_anchor_entries(chunk: pa.RecordBatch) -> np.ndarray:
        _, row_indices, anchors = _compute_anchors(
            split_words(chunk["text"]), window_size
        )
        is_run_start = changes(anchors, row_indices)
        return np.stack(
            [
                anchors[is_run_start],
                chunk["owner"].to_numpy()[row_indices[is_run_start]],
            ]
        )

    def partition_anchors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batched(
            map(extract_anchor_entries, iter_text_chunks(batches)), _CHUNKS_PER_BLOCK
        ):
            anchors, doc_hashes = np.concatenate(block, axis=1)
            is_shared, is_representative = _flag_shared_anchors(anchors, doc_hashes)
            group_ids = (
                np.where(is_representative, anchors, doc_hashes) % num_groups
            ).astype(np.int32)
            emit_indices = np.flatnonzero(is_shared | is_representative)
            emit_indices = emit_indices[
                np.argsort(
                    group_ids[emit_indices].astype(np.min_scalar_type(num_groups)),
                    kind="stable",
                )
            ]
            group_starts = np.flatnonzero(changes(group_ids[emit_indices]))
            offsets = np.append(group_starts, len(emit_indices))
            list_columns = [
                lists_from_offsets(column[emit_indices], offsets)
                for column in (anchors, doc_hashes, is_shared)
            ]
            column_names = ["group", "anchors", "owners", "shared"]
            yield pa.record_batch(
                [group_ids[emit_indices[group_starts]], *list_columns], column_names
            )

    def filter_shared_anchors(blocks: pa.Table) -> pa.Table:
        anchors, doc_hashes, is_shared_in_block = (
            pc.list_flatten(blocks[i]).to_numpy() for i in (1, 2, 3)
        )
        is_shared = is_shared_in_block | _flag_shared_anchors(anchors, doc_hashes)[0]
        return pa.table({"owner": doc_hashes[is_shared], "anchor": anchors[is_shared]})

    # An entry's group depends on its block, so a retried task must see its texts in the same order.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner")
    grouped = group_round_robin(
        sorted_texts.mapInArrow(partition_anchors, _BLOCK_SCHEMA), "group"
    )
    return grouped.applyInArrow(filter_shared_anchors, "owner long, anchor long")


def _find_passage_starts(
    starts: np.ndarray, row_indices: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the indices of the given windows that start a passage.

    Long runs are split by content-defined chunking on their anchors, so duplicates get the same
    boundaries regardless of position. A run without a boundary anchor is split by length.
    """
    after_gap = changes(starts - np.arange(len(starts)), row_indices)
    boundaries = np.flatnonzero(
        after_gap | changes(anchors) & (anchors % _ANCHORS_PER_PASSAGE == 0)
    )
    positions = concat_ranges(
        np.zeros_like(boundaries), np.diff(boundaries, append=len(starts))
    )
    return np.flatnonzero(positions % _MAX_PASSAGE_WINDOWS == 0)


def find_candidate_passages(
    texts: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Find runs of windows with shared anchors in (doc, text) rows, as passages of bounded length.

    Each output row has the passage's word offset as ``start``, its words joined by single spaces,
    its number of ``windows`` and its minimum ``anchor``, which similar passages tend to share.
    """

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = split_words(chunk["text"])
            starts, row_indices, anchors = _compute_anchors(words, window_size)
            shared_indices = np.flatnonzero(
                pc.is_in(anchors, chunk["anchors"].flatten())
            )
            starts = starts[shared_indices]
            row_indices = row_indices[shared_indices]
            anchors = anchors[shared_indices]
            passage_starts = _find_passage_starts(starts, row_indices, anchors)
            window_counts = np.diff(passage_starts, append=len(starts))
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices[passage_starts]),
                    "start": starts[passage_starts]
                    - words.bounds[row_indices[passage_starts]],
                    "text": words.joined(
                        starts[passage_starts], window_counts + window_size - 1
                    ),
                    "windows": window_counts,
                    "anchor": np.minimum.reduceat(anchors, passage_starts),
                }
            )

    keyed_texts = texts.withColumn("owner", F.xxhash64("doc"))
    shared_anchors = scratch.keep(
        _find_shared_anchors(keyed_texts, window_size)
        .groupBy("owner")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    return scratch.keep(
        keyed_texts.join(shared_anchors, "owner").mapInArrow(
            extract_passages, PASSAGE_SCHEMA
        )
    )
