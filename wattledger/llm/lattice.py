"""Segmentation lattices for a batch of pre-tokens, merged on their shared prefixes.

Distinct pre-tokens are inserted into a trie with one node per prefix. A node's forward score depends only on its
prefix, so it is computed once for all pre-tokens that share it. Nodes are numbered in level order from the root
(node 0), so each level can be scored in one vectorised step. Bytes beyond ``TRIE_DEPTH`` form a pre-token's tail: a
chain of consecutive nodes that are scored sequentially.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    get_string_buffers,
)
from wattledger.llm.pieces import Vocabulary

# Prefixes longer than this many bytes are rarely shared, and too few to benefit from vectorisation.
TRIE_DEPTH = 256


class PrefixLattice:
    """A segmentation lattice over a prefix trie. ``terminals`` maps each pre-token to its final node.

    Each edge is a piece that is a suffix of a node's prefix. A node's edges start at offset ``first_edge``, longest
    piece first. Each edge stores its ``piece`` and its ``origin``, the node for the prefix preceding that piece.
    """

    def __init__(self, pretokens: pa.Array, vocabulary: Vocabulary):
        order = pc.sort_indices(pretokens).to_numpy()
        data, offsets = get_string_buffers(pretokens.take(order))
        node_after, node_pos = self._insert(data, offsets)
        self.nodes = 1 + len(node_pos)
        self.terminals = np.empty(len(order), np.int64)
        self.terminals[order] = node_after[offsets[1:] - 1]
        node_before = np.roll(node_after, 1)
        node_before[offsets[:-1]] = 0
        self._find_edges(data, node_before, node_pos, vocabulary)

    def depths(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the node slice, edge slice and relative per-node edge offsets for each level, starting at depth 1."""
        for start, end in pairwise(self._depth_starts):
            edge_offsets = self.first_edge[start : end + 1]
            yield slice(start, end), slice(
                edge_offsets[0], edge_offsets[-1]
            ), edge_offsets[:-1] - edge_offsets[0]

    def tails(self) -> Iterator[tuple[int, Iterator[tuple[int, int]]]]:
        """Yield each tail node in topological order, with the ``(origin, piece)`` pairs of its edges."""
        first_edge, origin, piece = map(
            memoryview, (self.first_edge, self.origin, self.piece)
        )
        for node in range(self._depth_starts[-1], self.nodes):
            edges = slice(first_edge[node], first_edge[node + 1])
            yield node, zip(origin[edges], piece[edges], strict=True)

    def _insert(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trie. Return the node reached after each byte and the position of each non-root node's last byte.

        The pre-tokens must be sorted, so that those sharing a prefix are adjacent.
        """
        node_after, node_pos, self._depth_starts = (
            np.empty(len(data), np.int64),
            [offsets[:0]],
            [1],
        )
        positions = offsets[:-1]
        ends = offsets[1:]
        parents = np.zeros(len(offsets) - 1, np.int64)
        while len(positions) and len(self._depth_starts) <= TRIE_DEPTH:
            is_new = run_start_mask(parents << 8 | data[positions])
            node_after[positions] = nodes = (
                self._depth_starts[-1] - 1 + np.cumsum(is_new)
            )
            node_pos.append(positions[is_new])
            self._depth_starts.append(nodes[-1] + 1)
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            parents = nodes[active]
        tail_positions = concat_ranges(positions, ends - positions)
        node_after[tail_positions] = self._depth_starts[-1] + np.arange(
            len(tail_positions)
        )
        return node_after, np.concatenate([*node_pos, tail_positions])

    def _find_edges(
        self,
        data: np.ndarray,
        node_before: np.ndarray,
        node_pos: np.ndarray,
        vocabulary: Vocabulary,
    ) -> None:
        """Match pieces backwards from each node. Use byte fallback only if the last character is out of vocabulary."""
        matches = []
        needs_fallback = np.arange(self.nodes) > 0
        nodes = np.arange(1, self.nodes)
        positions = node_pos
        states = np.zeros(self.nodes - 1, np.int32)
        n_chars = np.zeros(len(nodes), np.int8)
        while len(nodes):
            states = vocabulary.endings.step(states, data[positions])
            n_chars += _is_utf8_start_byte(data[positions])
            pieces = vocabulary.endings.piece[states]
            origins = node_before[positions]
            matched = np.flatnonzero(pieces >= 0)
            matches.insert(0, (nodes[matched], pieces[matched], origins[matched]))
            needs_fallback[nodes[matched[n_chars[matched] == 1]]] = False
            active = np.flatnonzero((states > 0) & (origins > 0))
            nodes = nodes[active]
            positions = positions[active] - 1
            states = states[active]
            n_chars = n_chars[active]
        nodes = np.flatnonzero(needs_fallback)
        matches.append(
            (
                nodes,
                vocabulary.byte_pieces[data[node_pos[nodes - 1]]],
                node_before[node_pos[nodes - 1]],
            )
        )

        self.first_edge = sizes_to_offsets(
            np.bincount(
                np.concatenate([edges[0] for edges in matches]), minlength=self.nodes
            )
        )
        self.piece, self.origin = np.empty((2, self.first_edge[-1]), np.int32)
        next_slot = self.first_edge.copy()
        for nodes, pieces, origins in matches:
            edges = next_slot[nodes]
            self.piece[edges], self.origin[edges], next_slot[nodes] = (
                pieces,
                origins,
                edges + 1,
            )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first byte of each UTF-8 character."""
    return data & 0xC0 != 0x80
