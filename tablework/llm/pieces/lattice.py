"""Segmentation lattice for a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tablework.llm import arrays
from tablework.llm.pieces.vocabulary import Vocabulary

NO_EDGE = -1
# Parts are processed byte by byte, so force a split after this many bytes if there is no natural boundary.
MAX_PART_BYTES = 4096


class Lattice:
    """Graph whose nodes are byte positions and whose edges are pieces, weighted by their transition probability.

    Texts are split wherever two adjacent bytes are not adjacent in any piece. The resulting parts, mostly words, are
    segmented independently, so each distinct part is processed once. A path is an array holding the edge that starts
    at each byte of the texts, or :data:`NO_EDGE` for positions inside a piece.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, self.text_offsets = arrays.flatten_bytes(texts)
        part_offsets = _find_part_boundaries(vocabulary, data, self.text_offsets)
        parts = arrays.binary_array(data, part_offsets).dictionary_encode()
        data, offsets = arrays.flatten_bytes(parts.dictionary)
        self._part_places = part_offsets[:-1]
        self._part_nodes = offsets[parts.indices.to_numpy()]
        self.bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )

        nodes = self._lay_out_edges(_match_pieces(vocabulary, data, self.bytes_left))
        self.length = vocabulary.lengths[self.piece]
        self.target = np.where(
            self.bytes_left[self.source] > self.length, self.source + self.length, -1
        )
        self._weigh_edges(alpha * vocabulary.log_probabilities[self.piece], nodes)
        # The trailing sentinel makes indexing with NO_EDGE return False.
        self.has_alternative = np.append(self.degree[self.source] > 1, False)

    def _lay_out_edges(
        self, matches: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Group edges by node, longest first, and return the nodes sorted by distance to the end of their part."""
        self.degree = np.zeros(len(self.bytes_left), np.int64)
        for starts, _ in matches:
            self.degree[starts] += 1
        nodes = np.argsort(
            self.bytes_left.astype(np.min_scalar_type(self.bytes_left.max(initial=0))),
            kind="stable",
        )
        self.first_edge = np.empty_like(self.degree)
        self.first_edge[nodes] = arrays.counts_to_offsets(self.degree[nodes])[:-1]
        self.source = np.repeat(nodes, self.degree[nodes])
        self.piece, next_slot = (
            np.empty(len(self.source), np.int32),
            self.first_edge.copy(),
        )
        for starts, piece_ids in reversed(matches):
            self.piece[next_slot[starts]] = piece_ids
            next_slot[starts] += 1
        return nodes

    def _weigh_edges(self, scores: np.ndarray, nodes: np.ndarray) -> None:
        """Run the backward pass: sum path weights from each node to the end of its part, then normalise its edges."""
        log_beta = np.zeros(len(nodes) + 1)
        for level in np.split(
            nodes, np.flatnonzero(arrays.is_run_start(self.bytes_left[nodes]))
        )[1:]:
            first_edges = self.first_edge[level]
            edges = slice(first_edges[0], first_edges[-1] + self.degree[level[-1]])
            scores[edges] += log_beta[self.target[edges]]
            log_beta[level] = np.logaddexp.reduceat(
                scores[edges], first_edges - first_edges[0]
            )
        self.log_probability = scores - log_beta[self.source]

        self._cumulative = np.exp(self.log_probability)
        for offset in range(1, self.degree.max(initial=0)):
            edges = self.first_edge[self.degree > offset] + offset
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.first_edge + self.degree - 1] = np.inf

    def sample_path(self, draws: np.ndarray) -> np.ndarray:
        """Sample a path through all texts, using the uniform draw at each byte to select the edge starting there."""
        path = np.full(len(draws), NO_EDGE, np.int32)
        nodes = self._part_nodes
        positions = self._part_places
        while len(nodes):
            edges = self.first_edge[nodes]
            node_draws = draws[positions]
            pending = np.flatnonzero(node_draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    node_draws[pending] >= self._cumulative[edges[pending]]
                ]
            path[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            positions = positions[active] + self.length[edges[active]]
        return path

    def divert(
        self, path: np.ndarray, draws: np.ndarray, position: int, edge: int
    ) -> None:
        """Update ``path`` in place to take ``edge`` at ``position``, then resample the rest of that part."""
        path[position : position + self.bytes_left[self.source[edge]]] = NO_EDGE
        path[position] = edge
        while (node := self.target[edge]) >= 0:
            position = position + self.length[edge]
            edge = self.first_edge[node]
            while draws[position] >= self._cumulative[edge]:
                edge += 1
            path[position] = edge

    def alternatives(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        first = self.first_edge[self.source[edge]]
        count = self.degree[self.source[edge]]
        return [other for other in range(first, first + count) if other != edge]


def _find_part_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the part boundaries, which never split a UTF-8 character."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    natural_splits = np.flatnonzero(is_boundary)
    num_forced = (np.diff(natural_splits) - 1) // MAX_PART_BYTES
    forced_splits = np.repeat(
        natural_splits[:-1], num_forced
    ) + MAX_PART_BYTES * arrays.concat_ranges(1, num_forced)
    while (is_continuation := data[forced_splits] & 0xC0 == 0x80).any():
        forced_splits -= is_continuation
    return np.insert(
        natural_splits, np.searchsorted(natural_splits, forced_splits), forced_splits
    )


def _match_pieces(
    vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return start offsets and ids of matching pieces: byte fallbacks first, then regular pieces by length."""
    lookup_transitions = pd.Index(vocabulary.steps).get_indexer
    matches = []
    has_char_piece = np.zeros(len(data), bool)
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(starts):
        transitions = lookup_transitions(nodes * 256 + data[starts + len(matches)])
        piece_ids = vocabulary.piece_after_step[transitions]
        matched = np.flatnonzero((transitions >= 0) & (piece_ids >= 0))
        matches.append((starts[matched], piece_ids[matched]))
        has_char_piece[starts[matched[vocabulary.is_character[piece_ids[matched]]]]] = (
            True
        )
        active = np.flatnonzero(
            (transitions >= 0) & (bytes_left[starts] > len(matches))
        )
        starts = starts[active]
        nodes = transitions[active] + 1
    fallback_starts = np.flatnonzero(~has_char_piece)
    return [(fallback_starts, vocabulary.byte_ids[data[fallback_starts]]), *matches]
