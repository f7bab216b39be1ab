"""Test template line detection against a pure Python reference. The log lines are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from airside.llm import line_templates
from airside.llm.line_templates import drop_template_lines, find_template_lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import ordered, random_words, table, random_text


def brute_force(rows, min_documents):
    def tokenize_and_mask(line):
        return tuple(
            "<*>" if re.search("[0-9]", token) else token for token in line.split()
        )

    def build_cells(tokens):
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    docs = [(doc_id, text.split("\n") if text else []) for doc_id, text in rows]
    shapes = {tokenize_and_mask(line) for _, lines in docs for line in lines} - {()}
    support_by_cell = Counter(cell for tokens in shapes for cell in build_cells(tokens))
    templates = {}
    for tokens in shapes:
        supports = [support_by_cell[cell] for cell in build_cells(tokens)]
        baseline_support = sorted(supports)[-math.ceil(len(tokens) * 3 / 5)]
        templates[tokens] = tuple(
            t if 2 * s > baseline_support else "<*>" for t, s in zip(tokens, supports)
        )
    docs_by_template = defaultdict(set)
    for doc_id, lines in docs:
        for line in filter(tokenize_and_mask, lines):
            docs_by_template[templates[tokenize_and_mask(line)]].add(
                (doc_id, hash(tuple(lines)))
            )
    for doc_id, lines in docs:
        drop_mask = [
            len(docs_by_template[templates.get(tokenize_and_mask(line))])
            >= min_documents
            for line in lines
        ]
        cleaned_text = "\n".join(
            line for line, dropped in zip(lines, drop_mask) if not dropped
        )
        yield doc_id, len(lines), sum(drop_mask), [
            n for n, dropped in enumerate(drop_mask) if dropped
        ], cleaned_text


def test_variable_fields_are_replaced_with_wildcards(spark):
    footer = "\n\n  All  rights reserved\r"
    rows = [
        (n, f"{random_text(n, 9)}\nPosted by {name} on day {n} in the forum{footer}")
        for n, name in enumerate(random_words(0, 6))
    ]
    result_df = find_template_lines(table(spark, rows))
    assert set(collect_sorted_rows(result_df, "line_no", "template", "documents")) == {
        (1, "Posted by <*> on day <*> in the forum", 6),
        (3, "All rights reserved", 6),
    }
    assert result_df.count() == 12


@pytest.fixture(params=[1, 8, 40], ids=["few slices", "some slices", "many slices"])
def partitions(spark, request):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_unique_tokens_are_pruned_unless_leaf_is_sliced(spark):
    lines_df = spark.range(8).selectExpr(
        "id AS shape_id", "'a b ' || id AS shape", "3 AS length", "id % 2 AS leaf"
    )
    cells_df = line_templates._explode_token_cells(
        lines_df.selectExpr("*", "leaf + 1 AS slices")
    )
    assert collect_sorted_rows(cells_df, "shape_id", "token") == ordered(
        [(n, token) for n in range(8) for token in "ab"]
        + [(n, str(n)) for n in (1, 3, 5, 7)]
    )


def test_leaves_with_skewed_line_or_token_counts_are_sliced(spark):
    sizes = [(0, 500, 500), (1, 5, 9000), *((leaf, 5, 100) for leaf in range(2, 200))]
    leaves_df = spark.createDataFrame(sizes, "leaf long, lines long, tokens long")
    assert collect_sorted_rows(
        leaves_df.where(line_templates._required_slice_count(leaves_df) > 1), "leaf"
    ) == [(0,), (1,)]


def test_skewed_leaf_matches_brute_force(spark, partitions):
    rows = [
        (n, f"Sent from {name} by mail\n{random_text(n, 4, 4)}\n{random_text(n, 6, 3)}")
        for n, name in enumerate(random_words(1, 200, 150))
    ]
    assert collect_sorted_rows(drop_template_lines(table(spark, rows), 3)) == ordered(
        brute_force(rows, 3)
    )


def test_random_and_edge_case_rows_match_brute_force(spark, partitions):
    rng = random.Random(2)

    def generate_line():
        tokens = rng.choices(["a", "a", "a", "b", "c", "é", "7x"], k=rng.randrange(9))
        return rng.choice([" ", " ", "\t", "  "]).join(tokens)

    rows = [
        (n, "\n".join(generate_line() for _ in range(rng.randrange(8))))
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "\n\n"),
        (None, "a\nunheard of"),
        (3, "same id\na"),
    ]
    rows += [
        (203, "only in one document\n" * 9),
        *[(204, "one document in many rows")] * 5,
    ]
    rows += [
        (300 + n, f"{random_text(1, 30_000)} {'z' * (n + 1)}\nend {n}")
        for n in range(3)
    ]
    assert collect_sorted_rows(drop_template_lines(table(spark, rows), 3)) == ordered(
        brute_force(rows, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(table(spark, [])).collect() == []
