"""Test token attribution against a brute-force check of every token and section pair."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
import tiktoken
from pyspark.sql import functions as F

from airside.llm import queries, token_counts
from airside.llm.documents import doc_text
from airside.llm.token_counts import (
    count_tokens,
    concat_fields_with_sections,
    split_line_sections,
    totals_by_section,
)
from airside.llm.vocabularies import read_ranks, tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, table, random_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding(
        "test",
        pat_str=token_counts.SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )


def token_spans(tokenizer, text):
    byte_to_char_index = [
        n for n, character in enumerate(text) for _ in character.encode()
    ]
    byte_lengths = map(
        len, tokenizer.decode_tokens_bytes(tokenizer.encode_ordinary(text))
    )
    byte_spans = pairwise(accumulate(byte_lengths, initial=0))
    return [
        range(byte_to_char_index[start], byte_to_char_index[end - 1] + 1)
        for start, end in byte_spans
    ]


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_random_section_counts_follow_allocation_rule(spark, path, library, rule):
    rng, rows = random.Random(6), []
    fragments = [
        "international",
        " words",
        " ",
        "\n",
        "é",
        "🛫",
        "梦梦",
        "'s",
        "<|endoftext|>",
        "12",
    ]
    for n in range(100):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        section_bounds = [
            sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(5)
        ]
        rows.append((n, text, [("any", *bounds) for bounds in section_bounds]))
    schema = "doc_id int, text string, s array<struct<a string, b int, c int>>"
    docs = spark.createDataFrame(rows, schema)

    for row in count_tokens(docs, F.col("s"), path, rule).collect():
        spans = token_spans(library, rows[row.doc_id][1])
        assert row.n_tokens == len(spans)
        for section in row.sections:
            section_offsets = set(range(section.start, section.end))
            overlap_ratios = [
                len(section_offsets.intersection(span)) / len(span) for span in spans
            ]
            expected = {
                "first": sum(span[0] in section_offsets for span in spans),
                "last": sum(span[-1] in section_offsets for span in spans),
                "share": sum(overlap_ratios),
            }
            assert section.tokens == pytest.approx(expected[rule])
            assert section.crossing == sum(0 < ratio < 1 for ratio in overlap_ratios)


def test_line_token_counts_sum_to_document_total(spark, path, library):
    rows = [(1, None), (2, ""), (None, "a\n\n\nb\n"), (4, "twice"), (4, "twice")]
    rows += [(5, random_text(1, 150_000).replace("a ", "a\n"))]
    counts_df = count_tokens(table(spark, rows), split_line_sections(doc_text()), path)
    total = F.aggregate("sections.tokens", F.lit(0.0), lambda acc, x: acc + x)
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", total.cast("long")
    ) == ordered(
        (doc_id, *[len(library.encode_ordinary(text or ""))] * 2)
        for doc_id, text in rows
    )


def test_handles_long_whitespace_runs_and_malformed_sections(spark, path):
    sections = F.expr(
        """if(doc_id = 1, NULL, array(named_struct('name', 'all', 'start', NULL, 'end', NULL),
           named_struct('name', NULL, 'start', -5, 'end', 3),
           named_struct('name', 'backwards', 'start', 4, 'end', 2)))"""
    )
    docs = table(spark, [(1, " " * 1_100_000 + "a"), (2, "one two")])
    whitespace_row, words_row = sorted(count_tokens(docs, sections, path).collect())
    assert (whitespace_row.n_tokens, whitespace_row.sections) == (1_100_000, [])
    assert list(map(tuple, words_row.sections)) == [
        ("all", 0, 7, 2, 0),
        (None, 0, 3, 1, 0),
        ("backwards", 4, 4, 0, 0),
    ]


def test_token_spanning_two_fields_follows_allocation_rule(spark, path):
    schema = "doc_id int, a string, b string, c int"
    fields_df = spark.createDataFrame([(1, "big", "dog", None)], schema)
    text, sections = concat_fields_with_sections(["a", "b", "c"], " ")
    for rule, expected in (
        ("first", [2, 1, 0]),
        ("last", [1, 2, 0]),
        ("share", [1.25, 1.75, 0]),
    ):
        counts_df = count_tokens(
            fields_df.withColumn("text", text), sections, path, rule
        )
        assert collect_sorted_rows(
            totals_by_section(counts_df), "name", "tokens"
        ) == list(zip("abc", expected))


def test_empty_input_returns_no_counts(spark, path):
    assert (
        count_tokens(table(spark, []), split_line_sections(doc_text()), path).collect()
        == []
    )


def test_query_counts_match_tiktoken_on_sample_data(spark, data_root, library):
    folder = str(data_root / "sf0.001")
    docs = queries.read_table(spark, folder, "documents").collect()
    assert collect_sorted_rows(
        queries.section_token_counts(spark, folder), "doc_id", "n_tokens"
    ) == ordered((doc.doc_id, len(library.encode_ordinary(doc.text))) for doc in docs)
