"""SentencePiece encoding and decoding, with n-best segmentations of each full text.

A segmentation's score is the sum of its pieces' log-probabilities. For a unigram model, the best
segmentation is the standard encoding. A BPE model has only merge ranks, so probabilities are
derived from them using Zipf's law. Its best path decodes to the same text and is about as long as
the result of greedy merging, but may differ from it.

The n-best paths of a text differ from the best path only in the n - 1 segments with the smallest
margin between their top two paths, so the backward search visits only those. Each alternative is
stored as a list of edits to the best segmentation. Encoding takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airside.llm.arrays import (
    lists_from_offsets,
    counts_to_parent_indices,
    iter_text_chunks,
)
from airside.llm.documents import doc_id, doc_text
from airside.llm.piece_lattice import Lattice, PieceTrie
from airside.llm.vocabularies import SPACE_MARK, PieceModel, read_piece_model

N_BEST = 4

_CHUNK_BYTES = 2 << 20
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_OUTPUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_pieces": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": pa.list_(
            pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
        ),
        "round_trip": pa.bool_(),
    }
)


def _normalize_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    if model.normalizer:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.normalizer)
        normalized = pa.array(processor.normalize(texts.to_pylist()), pa.string())
        return pc.replace_substring(normalized, SPACE_MARK, " ")
    prefixed = pc.binary_join_element_wise(model.prefix, texts, "")
    return pc.if_else(pc.equal(texts, ""), texts, prefixed)


def _decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode lists of piece ids to bytes, stripping the leading space that encoding adds."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id
    )
    offsets = id_lists.offsets.to_numpy()
    joined = pc.binary_join(
        lists_from_offsets(model.surfaces.take(valid_ids), offsets - offsets[0]), b""
    )
    stripped = pc.binary_replace_slice(joined, 0, len(model.prefix), b"")
    return pc.if_else(pc.starts_with(joined, model.prefix), stripped, joined)


def _find_alternative_segmentations(
    lattice: Lattice,
    segments: np.ndarray,
    id_offsets: np.ndarray,
    best_score: float,
    max_alternatives: int,
) -> list[dict]:
    """Return the next-best segmentations of the text made up of ``segments``."""
    if not (max_alternatives and len(segments)):
        return []
    low_margin_indices = np.sort(
        np.argsort(lattice.margin[lattice.ends[segments]], kind="stable")[
            :max_alternatives
        ]
    )
    starts = (id_offsets[low_margin_indices] - id_offsets[0]).tolist()
    (_, best_path), *alternatives = lattice.ranked_paths(
        segments[low_margin_indices], max_alternatives + 1
    )
    return [
        {
            "score": best_score - loss,
            "edits": [
                {"start": start, "length": len(old_ids), "ids": new_ids}
                for start, old_ids, new_ids in zip(starts, best_path, path, strict=True)
                if old_ids != new_ids
            ],
        }
        for loss, path in alternatives
    ]


def _encode_chunk(
    trie: PieceTrie, chunk: pa.RecordBatch, n_best: int
) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.string())
    segment_texts, bounds = trie.segments(_normalize_texts(trie.model, texts))
    dict_encoded = segment_texts.dictionary_encode()
    lattice = Lattice(trie, dict_encoded.dictionary)
    segments = dict_encoded.indices.to_numpy()
    paths = lattice.best_paths().take(dict_encoded.indices)
    id_offsets = paths.offsets.to_numpy()
    ids = lists_from_offsets(paths.flatten(), id_offsets[bounds])
    segment_scores = lattice.forward[lattice.ends][segments]
    scores = np.bincount(
        counts_to_parent_indices(np.diff(bounds)), segment_scores, len(texts)
    )
    alternatives = [
        _find_alternative_segmentations(
            lattice, segments[start:end], id_offsets[start:end], score, n_best - 1
        )
        for (start, end), score in zip(pairwise(bounds), scores.tolist(), strict=True)
    ]
    round_trip = pc.equal(_decode_ids(trie.model, ids), texts.cast(pa.binary()))
    columns = [
        chunk["doc_id"],
        np.diff(id_offsets[bounds]),
        ids,
        scores,
        alternatives,
        round_trip,
    ]
    return pa.record_batch(columns, schema=_OUTPUT_SCHEMA)


def encode(
    docs: DataFrame,
    model_path: str,
    n_best: int = N_BEST,
    use_stored_scores: bool = False,
) -> DataFrame:
    """Encode each input row as doc_id, n_pieces, ids, score, alternatives and round_trip.

    ``ids`` is the best segmentation; ties are broken in favour of longer trailing pieces.
    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, each as a score and the
    edits that ``segmentation`` applies. ``round_trip`` is true if ``ids`` decodes to the exact
    input, which is guaranteed if the model has byte pieces and does not normalise. A null or empty
    text has no pieces and scores 0. Duplicate rows get the same result. With ``use_stored_scores``,
    paths are ranked by the scores in the model file, even if those are merge ranks.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    trie = PieceTrie(read_piece_model(model_path, use_stored_scores))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _encode_chunk(trie, chunk, n_best)

    return docs.select(doc_id(), doc_text()).mapInArrow(
        encode_batches, from_arrow_schema(_OUTPUT_SCHEMA)
    )


def segmentation(rank: int) -> Column:
    """Return the piece ids at zero-based ``rank`` in an ``encode`` row, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    if rank == 0:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), F.col("ids"), apply_edit
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces are dropped, out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 bytes become U+FFFD.
    """
    model = read_piece_model(model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = [
            data.decode(errors="replace")
            for data in _decode_ids(model, id_lists).to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(decoded, pa.string()), None)

    return F.arrow_udf(decode_batch, "string")(ids)
