"""Task-local Viterbi and n-best decoding over a text's subword lattice.

If two adjacent bytes never occur together in a piece, every path has a token boundary between them.
These boundaries split a text into short, independent *segments*. Most segments repeat, so only the
distinct segments of a batch are decoded, in one vectorized pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import (
    strings_to_buffers,
    lists_from_offsets,
    counts_to_offsets,
    strings_from_buffers,
)
from airside.llm.vocabularies import PieceModel

_CODE_BITS = 21
_END_CODE = (1 << _CODE_BITS) - 1
# With fewer active segments than this, a vectorized step is slower than a scalar loop.
_MIN_VECTORIZED_BATCH = 8


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))


class PieceTrie:
    """A trie over a model's pieces. State 0 is the root and also indicates a failed match."""

    def __init__(self, model: PieceModel):
        self.model = model
        transitions: dict[int, int] = {}
        accepting_states = {}
        self._always_cut = np.ones(1 << 16, bool)
        for piece, piece_id in model.ids.items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(character), len(transitions) + 1
                )
            accepting_states[state] = piece_id
            self._always_cut[_byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = (
                False
            )
        # Never split before a UTF-8 continuation byte.
        self._always_cut[0x8000:0xC000] = False
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_of_state = np.full(len(transitions) + 1, model.unknown_id, np.int32)
        self.piece_of_state[list(accepting_states)] = list(accepting_states.values())
        self.longest = max(map(len, model.ids))

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        return self._steps.get_indexer(states << _CODE_BITS | code_points) + 1

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the segments of all texts, and each text's offsets into them."""
        data, offsets = strings_to_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._always_cut[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )


class Lattice:
    """The lattices of a batch of segments after the forward Viterbi pass.

    A node is a position between characters. For each node, ``forward`` is the score of the best
    path from the segment's start, and ``margin`` is the score gap to the second-best path.
    """

    def __init__(self, trie: PieceTrie, segments: pa.Array):
        self._trie, self._model = trie, trie.model
        null_terminated = pc.binary_join_element_wise(segments, "", "\0")
        self._text = strings_to_buffers(null_terminated)[0].tobytes().decode()
        offsets = counts_to_offsets(pc.utf8_length(null_terminated).to_numpy())
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.forward = np.full(offsets[-1], -np.inf)
        self.margin = np.full(offsets[-1], np.inf)
        self._previous = np.arange(offsets[-1])
        self._piece = np.zeros(offsets[-1], np.int32)
        for frontier_node in self._advance_together().tolist():
            self._finish_alone(frontier_node)

    def _advance_together(self) -> np.ndarray:
        """Run the vectorized forward pass, extending all partial matches one character per step.

        Returns the current node of each unfinished segment once too few remain to vectorize.
        """
        code_points = np.frombuffer(self._text.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        code_points[self.ends] = _END_CODE
        self.forward[self.starts] = 0
        frontier = self.starts
        source = node = state = frontier[:0]
        while len(frontier) >= _MIN_VECTORIZED_BATCH:
            source = np.concatenate([source, frontier])
            node = np.concatenate([node, frontier])
            state = self._trie.advance(
                np.concatenate([state, np.zeros_like(frontier)]), code_points[node]
            )
            node += 1
            piece_id = self._trie.piece_of_state[state]
            # A single character is always an edge, falling back to the unknown piece.
            edges = np.flatnonzero(
                (piece_id != self._model.unknown_id) | (node - source == 1)
            )
            self._relax(source[edges], node[edges], piece_id[edges])
            active_idx = np.flatnonzero(state)
            source = source[active_idx]
            node = node[active_idx]
            state = state[active_idx]
            frontier = frontier[code_points[frontier + 1] != _END_CODE] + 1
        return frontier

    def _finish_alone(self, frontier_node: int) -> None:
        """Finish one segment's forward pass in a scalar loop, using the same rule as ``_relax``."""
        segment_idx = self.ends.searchsorted(frontier_node)
        start = self.starts.item(segment_idx)
        for node in range(frontier_node + 1, self.ends.item(segment_idx) + 1):
            (cost, source, piece_id), *other_edges = self._edges_into(node, start)
            self.forward[node], self._previous[node], self._piece[node] = (
                -cost,
                source,
                piece_id,
            )
            edge_margin = other_edges[0][0] - cost if other_edges else np.inf
            self.margin[node] = min(self.margin.item(source), edge_margin)

    def _relax(
        self, source: np.ndarray, node: np.ndarray, piece_id: np.ndarray
    ) -> None:
        """Relax all incoming edges of the nodes, breaking ties in favour of the longest edge."""
        path_score = self.forward[source] + self._model.scores[piece_id]
        np.maximum.at(self.forward, node, path_score)
        loss = self.forward[node] - path_score
        np.minimum.at(self._previous, node, np.where(loss == 0, source, node))
        is_best = self._previous[node] == source
        self._piece[node[is_best]] = piece_id[is_best]
        np.minimum.at(self.margin, node, np.where(is_best, self.margin[source], loss))

    def best_paths(self) -> pa.Array:
        """Return the list of piece ids on each segment's best path."""
        on_path = np.zeros(len(self.forward), bool)
        node = self.ends
        while len(node):
            on_path[node] = True
            node = self._previous[node]
            node = node[self._previous[node] != node]
        nodes = np.flatnonzero(on_path)
        ids = self._piece[nodes]
        is_unknown = ids == self._model.unknown_id
        if is_unknown.any():
            fallback_ids = [
                self._spell(self._text[end - 1]) for end in nodes[is_unknown].tolist()
            ]
            id_counts = np.ones(len(ids), np.int64)
            id_counts[is_unknown] = list(map(len, fallback_ids))
            nodes, ids = np.repeat(nodes, id_counts), np.repeat(ids, id_counts)
            ids[np.repeat(is_unknown, id_counts)] = np.concatenate(fallback_ids)
        return lists_from_offsets(
            ids, np.append(np.searchsorted(nodes, self.starts), len(ids))
        )

    def _spell(self, character: str) -> list[int]:
        if self._model.byte_ids is None:
            return [self._model.unknown_id]
        return self._model.byte_ids[list(character.encode())].tolist()

    def _edges_into(self, node: int, start: int) -> list[tuple[float, int, int]]:
        """Return sorted (cost, source, piece_id) edges; cost is the negated best score via each."""
        edges = []
        vocab = self._model.ids
        text = self._text
        for source in range(max(start, node - self._trie.longest), node):
            piece_id = vocab.get(text[source:node], self._model.unknown_id)
            if piece_id != self._model.unknown_id or source == node - 1:
                path_score = self.forward.item(source) + self._model.scores.item(
                    piece_id
                )
                edges.append((-path_score, source, piece_id))
        return sorted(edges)

    def ranked_paths(
        self, segment_ids: np.ndarray, n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield (loss, piece ids per segment) for the ``n_best`` paths through a segment sequence.

        Uses backward A* search (Nagata, "A stochastic Japanese morphological analyzer using a
        forward-DP backward-A* n-best search algorithm", 1994). A partial path is ranked by its own
        score plus the forward score of its current node, expressed as the loss relative to the best
        path. The heuristic is exact, so only paths that will be yielded are expanded, and the queue
        can be truncated to the number of paths still needed.
        """
        starts = self.starts[segment_ids].tolist()
        ends = self.ends[segment_ids].tolist()
        edges_into = lru_cache(self._edges_into)
        tie_breaker = count()
        queue = [(0.0, len(ends) - 1, ends[-1], next(tie_breaker), None)]
        while queue:
            loss, segment_idx, node, _, suffix = queue.pop(0)
            if node == starts[segment_idx] and segment_idx == 0:
                yield loss, self._ids_along(suffix, len(ends))
                n_best -= 1
                continue
            if node == starts[segment_idx]:
                segment_idx, node = segment_idx - 1, ends[segment_idx - 1]
            edges = edges_into(node, starts[segment_idx])
            for cost, source, piece_id in edges:
                path = (segment_idx, source, piece_id, suffix)
                queue.append(
                    (
                        loss + (cost - edges[0][0]),
                        segment_idx,
                        source,
                        next(tie_breaker),
                        path,
                    )
                )
            queue = sorted(queue)[:n_best]

    def _ids_along(self, path: tuple | None, num_segments: int) -> list[list[int]]:
        ids = [[] for _ in range(num_segments)]
        while path:
            segment_idx, source, piece_id, path = path
            is_known = piece_id != self._model.unknown_id
            ids[segment_idx] += (
                [piece_id] if is_known else self._spell(self._text[source])
            )
        return ids
