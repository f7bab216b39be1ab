"""Test segmentation against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from airside.llm import queries
from airside.llm.piece_lattice import Lattice, PieceTrie
from airside.llm.sentence_pieces import decode, encode, segmentation
from airside.llm.vocabularies import read_piece_model, tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_executed_plan, table, random_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PIECE_MODEL_FILE)


def all_segmentation_scores(model, text):
    """Return the scores of all possible segmentations in descending order."""

    @cache
    def compute_scores(suffix):
        prefixes = (suffix[:n] for n in range(1, len(suffix) + 1))
        pieces = [
            (len(prefix), model.ids[prefix])
            for prefix in prefixes
            if prefix in model.ids
        ]
        if suffix and suffix[0] not in model.ids:
            pieces.append((1, model.unknown_id))
        return [
            model.scores[piece_id] + suffix_score
            for n, piece_id in pieces
            for suffix_score in compute_scores(suffix[n:])
        ] or [0.0]

    return sorted(compute_scores(" " + text), reverse=True)


@pytest.mark.parametrize("stored_scores", [False, True])
@pytest.mark.parametrize("n_best", [1, 4, 12])
def test_n_best_segmentations_match_exhaustive_search(
    spark, path, n_best, stored_scores
):
    rng = random.Random(n_best)
    words = [
        "the",
        "there",
        "in",
        "ing",
        "a",
        "é",
        "12",
        "🛫",
        " ",
        ",",
        "\n",
        "tion",
        "梦",
    ]
    texts = ["a", "international", "aaaaaaaaaa", "the the the"]
    texts += [rng.choice(["", " "]).join(rng.choices(words, k=4)) for _ in range(60)]
    model = read_piece_model(path, stored_scores)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    paths = F.array_compact(F.array(*map(segmentation, range(n_best + 1))))
    encoded_df = encode(table(spark, enumerate(texts)), path, n_best, stored_scores)
    for row in encoded_df.withColumn("paths", paths).collect():
        text = texts[row.doc_id]
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert scores == all_segmentation_scores(model, text)[:n_best]
        assert len(set(map(tuple, row.paths))) == len(scores)
        assert reference_tokenizer.decode(row.paths) == [text] * len(scores)
        if set(text) <= model.ids.keys():
            assert [model.scores[ids].sum() for ids in row.paths] == scores


def test_merge_ranks_are_converted_to_log_probabilities(path):
    model = read_piece_model(path)
    scores = model.scores[list(model.ids.values())]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)
    assert (np.diff(scores) < 0).all() and model.scores[model.unknown_id] < scores.min()


def test_best_path_matches_greedy_bpe_for_common_words(spark, path):
    text = (
        "The international airport published information about delayed departure times."
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    assert encode(
        table(spark, [(1, text)]), path
    ).first().ids == reference_tokenizer.encode(text)


def test_segment_lattice_is_independent_of_batch_size(path):
    rng = random.Random(2)
    trie = PieceTrie(read_piece_model(path))
    for text in ("".join(rng.choices("aeinst🛫", k=300)), "x" * 99, " " * 50):
        single, batched = (
            Lattice(trie, pa.array([text] * batch_size)) for batch_size in (1, 20)
        )
        assert single.best_paths()[0] == batched.best_paths()[0]
        assert list(single.margin) == list(batched.margin[: len(text) + 1])


def test_edge_case_texts_round_trip(spark, path):
    texts = [
        "",
        " ",
        "  two  spaces ",
        "\0\t\r\n",
        "mark ▁ inside",
        "<s><unk><0x41>",
        "🛫́",
    ]
    texts += [random_text(1, 400_000), "ab" * 150_000, " " * 100_000]
    rows = [*enumerate(texts), (None, None), (1, " ")]
    encoded_df = encode(table(spark, rows), path).withColumn(
        "text", decode(F.col("ids"), path)
    )
    assert encoded_df.where("NOT round_trip OR n_pieces != size(ids)").isEmpty()
    assert sorted(
        text for (text,) in collect_sorted_rows(encoded_df, "text")
    ) == sorted([*texts, "", " "])


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    lead_byte_id = reference_tokenizer.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, *reference_tokenizer.encode("Olá, 🛫!"), 2],
        [lead_byte_id],
        [-1],
        [None],
        [10**6],
    ]
    df = spark.createDataFrame(enumerate(id_sequences), "n int, ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_rows(df.select("n", decode(F.col("ids"), path)))
    ]
    assert texts == [None, "", "Olá, 🛫!", "�", "⁇ ", "⁇ ", "⁇ "]


def test_empty_input_returns_no_encodings(spark, path):
    assert encode(table(spark, []), path).collect() == []


def test_query_round_trips_sample_data_without_shuffle(spark, data_root):
    encoded_df = queries.piece_segmentations(spark, str(data_root / "sf0.001"))
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert collect_sorted_rows(encoded_df.groupBy("round_trip").count()) == [
        (True, 200)
    ]
