"""Test batched word splitting and hashing against a pure Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm.arrays import iter_text_chunks
from airside.llm.words import split_words

TEXTS = st.lists(st.text("ab\0é🛫  \t\n\x0b\x1c", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    actual = words.strings(np.arange(len(words.starts))).to_pylist()
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 100


def test_chunking_preserves_row_boundaries():
    texts = ["", "a" * 30, "b" * 4, "c" * 4, "d" * 4]
    chunks = iter_text_chunks([pa.record_batch({"text": texts})], limit=10)
    expected = [[""], texts[1:2], texts[2:4], texts[4:]]
    assert [chunk["text"].to_pylist() for chunk in chunks] == expected
