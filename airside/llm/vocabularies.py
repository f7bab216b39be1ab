"""Readers for the vocabulary files of published tokenizers.

Each file is read once on the driver, and its contents are serialized to the executors with the job.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARK = "▁"

# As in SentencePiece, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
# Multiples of this sum without rounding error, so equal-scoring paths tie in any summation order.
_SCORE_UNIT = 2.0**-16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a byte-level BPE file with one Base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with ``SPACE_MARK`` replaced by a plain space."""

    ids: dict[str, int]
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    unknown_id: int
    prefix: str
    normalizer: bytes | None


def _zipf_scores(n_pieces: int) -> np.ndarray:
    """Return Zipf log-probabilities, where the k-th piece is 1/k as likely as the first."""
    weights = 1 / np.arange(1, n_pieces + 1)
    return np.round(np.log(weights / weights.sum()) / _SCORE_UNIT) * _SCORE_UNIT


def read_piece_model(path: str, use_stored_scores: bool = False) -> PieceModel:
    """Load a SentencePiece model.

    ``normalizer`` holds the serialized model only if its normalization modifies text.

    Unigram models store log-probabilities. BPE models store integer merge priorities, which are
    meaningless when summed over a path. Unless ``use_stored_scores`` is set, these are replaced
    with Zipf log-probabilities based on each piece's position in the vocabulary.
    """
    model_proto = Path(path).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    ids, byte_ids, surfaces = {}, {}, []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if model.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes.fromhex(piece[3:-1]))
        elif model.is_unknown(piece_id):
            surfaces.append(_UNKNOWN_SURFACE.encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surfaces.append(b"")
        else:
            ids[piece] = piece_id
            surfaces.append(piece.encode())
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    piece_ids = list(ids.values())
    if not use_stored_scores and (scores[piece_ids] % 1 == 0).all():
        scores[piece_ids] = _zipf_scores(len(piece_ids))
    scores[model.unk_id()] = scores[piece_ids].min() - _UNKNOWN_PENALTY

    prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
    probe = " AＡ\tﬁ  é\n"
    preserves_text = model.normalize(probe).replace(SPACE_MARK, " ") == prefix + probe
    return PieceModel(
        ids,
        scores,
        pa.array(surfaces, pa.binary()),
        (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        ),
        model.unk_id(),
        prefix,
        None if preserves_text else model_proto,
    )
