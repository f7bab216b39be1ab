"""Document-level surface features that apply to any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from airside.llm.arrays import strings_to_buffers, changes, counts_to_parent_indices
from airside.llm.words import ngram_hashes, split_words, window_starts

_PROSE_PUNCTUATION = ".,;:'\"()-"

# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}

# Inclusive upper bounds in bytes. Each bucket is measured as a fraction of the text's words.
_WORD_LENGTH_BUCKETS = {
    "tiny_words": 1,
    "short_words": 3,
    "middle_words": 8,
    "long_words": 20,
}

FEATURES = (
    *_CHARACTER_CLASSES,
    *_WORD_LENGTH_BUCKETS,
    "huge_words",
    "stutter",
    "repeated_words",
    "repeated_phrases",
    "brevity",
    "log_words",
)


def _count_by_category(
    row_indices: np.ndarray, categories: np.ndarray, num_rows: int, num_categories: int
) -> np.ndarray:
    return np.bincount(
        row_indices * num_categories + categories, minlength=num_rows * num_categories
    ).reshape(num_rows, num_categories)


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    class_by_byte = bytearray(256)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        for byte in chars.encode():
            class_by_byte[byte] = class_id
    data, offsets = strings_to_buffers(texts)
    classes = np.frombuffer(data.tobytes().translate(class_by_byte), np.uint8)
    positions = np.flatnonzero(classes > 0)
    row_indices = counts_to_parent_indices(np.diff(np.searchsorted(positions, offsets)))
    counts = _count_by_category(
        row_indices, classes[positions] - 1, len(texts), len(_CHARACTER_CLASSES)
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _count_duplicate_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    row_indices = counts_to_parent_indices(counts)
    index_bits = len(counts).bit_length()
    keys = np.sort(
        row_indices.view(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    return np.bincount(row_indices[~changes(keys)], minlength=len(counts))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. ``log_words`` is 0 iff the text has no words."""
    words = split_words(texts)
    hashes, counts = words.hashes(), words.counts
    row_indices = counts_to_parent_indices(counts)
    upper_bounds = list(_WORD_LENGTH_BUCKETS.values())
    bucket_by_length = np.searchsorted(upper_bounds, np.arange(upper_bounds[-1] + 2))
    buckets = bucket_by_length.take(words.ends - words.starts, mode="clip")
    trigram_starts, trigram_counts = window_starts(words.bounds, 3)
    word_counts = np.column_stack(
        [
            _count_by_category(row_indices, buckets, len(texts), len(upper_bounds) + 1),
            np.bincount(
                row_indices[~changes(hashes, row_indices)], minlength=len(texts)
            ),
            _count_duplicate_hashes(hashes, counts),
            _count_duplicate_hashes(
                ngram_hashes(hashes, 3)[trigram_starts], trigram_counts
            ),
            np.ones(len(texts)),
        ]
    )
    word_ratios = word_counts / np.maximum(counts, 1)[:, None]
    return np.column_stack(
        [
            np.sqrt(_character_class_ratios(texts)),
            np.sqrt(word_ratios),
            np.log1p(counts),
        ]
    )
