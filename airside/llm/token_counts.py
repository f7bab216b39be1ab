"""Token counts per document field or section, computed by tokenizing each full text once.

Tokens can span section boundaries, so tokenizing sections separately would not match the tokens a
model receives. Instead, each token's character span is joined to the section intervals by binary
search within the document, and a token that crosses a boundary is allocated by one of these rules:

- ``first``: to the section containing its first character.
- ``last``: to the section containing its last character.
- ``share``: to each section in proportion to the character overlap.

Under every rule, counts for sections that cover a text without gaps or overlaps sum to its total.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.binding import bind_once
from airside.llm.arrays import (
    lists_from_offsets,
    counts_to_offsets,
    counts_to_parent_indices,
    iter_text_chunks,
)
from airside.llm.documents import doc_id, doc_text
from airside.llm.expressions import running_sum
from airside.llm.vocabularies import read_ranks

ALLOCATION_RULES = ("first", "last", "share")

# Pre-tokenization regex used by the published 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a million spaces, so long texts use `regex`.
_LONG_TEXT_CHARS = 500_000

_SECTION_FIELDS = "name: string, start: long, end: long"
_SCHEMA = (
    "doc_id long, n_chars long, n_tokens long, "
    f"sections array<struct<{_SECTION_FIELDS}, tokens: double, crossing: long>>"
)


def _build_contiguous_sections(names: Column, lengths: Column) -> Column:
    """Build an array of contiguous (name, start, end) sections from names and lengths."""

    def build_section(ends: Column, name: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return F.struct(
            name.alias("name"), start.alias("start"), ends[index].alias("end")
        )

    return bind_once(
        running_sum(lengths),
        lambda ends: F.transform(
            names, lambda name, index: build_section(ends, name, index)
        ),
    )


def split_line_sections(text: Column) -> Column:
    """Return one section per line, newline included. The first is ``lead``, the rest ``body``."""
    return bind_once(
        F.split(text, "\n"),
        lambda lines: _build_contiguous_sections(
            F.transform(
                lines, lambda _, index: F.when(index == 0, "lead").otherwise("body")
            ),
            F.transform(lines, lambda line: F.length(line) + 1),
        ),
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    lengths = F.array(*(F.length(value) + len(separator) for value in values))
    return F.concat_ws(separator, *values), _build_contiguous_sections(
        F.lit(list(fields)), lengths
    )


class _Encoder:
    """A byte-level BPE tokenizer that returns the character span of every token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks, self._pattern = ranks, pattern
        self._begun = np.zeros(max(ranks.values()) + 1, np.int64)
        self._touched = np.zeros_like(self._begun)
        for token, rank in ranks.items():
            is_char_start = [byte & 0xC0 != 0x80 for byte in token]
            self._begun[rank], self._touched[rank] = sum(is_char_start), 1 + sum(
                is_char_start[1:]
            )
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "corpus",
                pat_str=pattern,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._encodings[pattern]

    def _ids(self, text: str) -> np.ndarray:
        if len(text) < _LONG_TEXT_CHARS:
            return self._encoding(self._pattern).encode_to_numpy(
                text, disallowed_special=()
            )
        encode = self._encoding(r"[\s\S]+").encode_ordinary
        matches = regex.finditer(self._pattern, text)
        return np.fromiter(
            (rank for match in matches for rank in encode(match[0])), np.uint32
        )

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return token start and end offsets in the concatenated texts, and token counts per text.

        A token containing part of a multi-byte character spans that whole character.
        """
        encoded = [self._ids(text) for text in texts]
        token_ids = np.concatenate(encoded)
        ends = np.cumsum(self._begun[token_ids])
        return ends - self._touched[token_ids], ends, list(map(len, encoded))


def _count_tokens_before(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Count the full and partial tokens before each boundary.

    Also returns the index of the token crossing each boundary, or -1 if there is none.
    """
    full_counts = np.searchsorted(ends, boundaries, "right")
    is_crossed = np.searchsorted(starts, boundaries) > full_counts
    token_idx = full_counts[is_crossed]
    partial_counts = np.zeros(len(boundaries))
    share = (boundaries[is_crossed] - starts[token_idx]) / (
        ends[token_idx] - starts[token_idx]
    )
    partial_counts[is_crossed] = {"first": 1, "last": 0, "share": share}[rule]
    return np.stack([full_counts, partial_counts]), np.where(
        is_crossed, full_counts, -1
    )


def _count_chunk(encoder: _Encoder, chunk: pa.RecordBatch, rule: str) -> pa.RecordBatch:
    token_starts, token_ends, n_tokens = encoder.spans(chunk["text"].to_pylist())
    n_chars = pc.utf8_length(chunk["text"]).to_numpy().astype(np.int64)
    n_sections = pc.list_value_length(chunk["sections"]).fill_null(0).to_numpy()
    doc_idx = counts_to_parent_indices(n_sections)
    names, starts, ends = chunk["sections"].flatten().flatten()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, n_chars[doc_idx])
    ends = np.clip(ends.fill_null(n_chars.max()).to_numpy(), starts, n_chars[doc_idx])

    doc_offsets = counts_to_offsets(n_chars)[doc_idx]
    before_start, start_token = _count_tokens_before(
        token_starts, token_ends, doc_offsets + starts, rule
    )
    before_end, end_token = _count_tokens_before(
        token_starts, token_ends, doc_offsets + ends, rule
    )
    n_crossing = np.sum(
        [start_token >= 0, (end_token >= 0) & (end_token != start_token)], axis=0
    )
    sections = pa.StructArray.from_arrays(
        [
            names,
            starts,
            ends,
            (before_end - before_start).sum(axis=0),
            n_crossing * (ends > starts),
        ],
        ["name", "start", "end", "tokens", "crossing"],
    )
    columns = [
        chunk["doc_id"],
        n_chars,
        n_tokens,
        lists_from_offsets(sections, counts_to_offsets(n_sections)),
    ]
    return pa.record_batch(columns, ["doc_id", "n_chars", "n_tokens", "sections"])


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "first",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return (doc_id, n_chars, n_tokens, sections) for every input row, including duplicates.

    ``sections`` is an array of (name, start, end) in code points, end exclusive. Each is returned
    with its ``tokens`` count and the number of tokens ``crossing`` its boundaries. Sections may
    overlap or leave gaps and are clipped to the text. A null start or end defaults to that of the
    text, and a null array is treated as empty. Null or empty text has no tokens. Special tokens
    are encoded as ordinary text.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}")
    encoder = _Encoder(read_ranks(ranks_path), pattern)

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _count_chunk(encoder, chunk, rule)

    typed_sections = sections.cast(f"array<struct<{_SECTION_FIELDS}>>").alias(
        "sections"
    )
    return docs.select(doc_id(), doc_text(), typed_sections).mapInArrow(
        count_batch_tokens, _SCHEMA
    )


def totals_by_section(token_counts: DataFrame) -> DataFrame:
    """Aggregate ``count_tokens`` output by section name into (name, sections, n_chars, tokens)."""
    return (
        token_counts.select(F.inline("sections"))
        .groupBy("name")
        .agg(
            F.count("*").alias("sections"),
            F.sum(F.col("end") - F.col("start")).alias("n_chars"),
            F.sum("tokens").alias("tokens"),
        )
    )
