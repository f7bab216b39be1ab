"""Words and their hashes for a whole batch of texts at once, inside a task."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airside.llm.arrays import (
    strings_to_buffers,
    lists_from_offsets,
    counts_to_offsets,
    concat_ranges,
    strings_from_buffers,
)

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """The words with the given numbers."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return strings_from_buffers(self.data, edges).take(2 * chosen)

    def joined(self, firsts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """``counts`` words from each of ``firsts``, with single spaces between them."""
        words = self.strings(concat_ranges(firsts, counts))
        return pc.binary_join(lists_from_offsets(words, counts_to_offsets(counts)), " ")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        heads = eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads ^ lengths.view(np.uint64) * GOLDEN_GAMMA)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - done
            part = (
                eights[self.starts[longer] + done]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ part)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """The runs between ASCII ``separators``, which include the space, in texts without nulls."""
    # The padding ends each text's last word and lets eight bytes be read from any word.
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
    )
    in_word = bytes(byte not in separators for byte in range(256))
    inside = np.frombuffer(data.tobytes().translate(in_word), bool)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, also where they run into the next text."""
    count = max(len(hashes) - size + 1, 0)
    grams = hashes[:count].copy()
    for step in range(1, size):
        grams *= GOLDEN_GAMMA
        grams += hashes[step : step + count]
    return mix64(grams)


def window_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every ``size`` words that lie within one text, and their count by text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts
