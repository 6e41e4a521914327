"""Marginalise over all segmentations of words into subword pieces from a fixed vocabulary."""

import base64
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from threadmood.llm.arrays import (
    segment_offsets,
    segment_ids,
    positions_in_segment,
    run_starts,
)

MAX_WORD_BYTES = 72
# Log-weight offset added per byte to every path through a word. It cancels in ratios, and keeps the
# path sums of the longest word within floating-point range for probabilities down to 1e-7.
_LIFT = 7.5
_END_OF_WORD = 256
_SLOTS_PER_NODE = _END_OF_WORD // 64 + 1


class PieceTrie:
    """A trie of the pieces in a `tiktoken` rank file, numbered by line. Every byte is a piece.

    A node's children have consecutive ids. Bitmaps, each covering 64 byte values, record which
    children exist.
    """

    def __init__(self, rank_file: str):
        pieces = [
            base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line
        ]
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        parent, byte = np.array(
            [(nodes[prefix[:-1]], prefix[-1]) for prefix in nodes if prefix]
        ).T
        slots = parent * _SLOTS_PER_NODE + byte // 64

        self.size = len(pieces)
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._bitmaps = np.zeros(len(nodes) * _SLOTS_PER_NODE, np.uint64)
        np.bitwise_or.at(self._bitmaps, slots, 1 << (byte % 64).astype(np.uint64))
        self._first_child = np.searchsorted(slots, np.arange(len(self._bitmaps))) + 1

    def follow(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes with a child for their symbol, and those children."""
        slots = nodes * _SLOTS_PER_NODE + (symbols >> 6)
        prefix_bits = self._bitmaps[slots] << (63 - (symbols & 63))
        matched = np.flatnonzero(prefix_bits >= 2**63)
        return (
            matched,
            self._first_child[slots[matched]]
            + np.bitwise_count(prefix_bits[matched])
            - 1,
        )


@lru_cache(maxsize=1)
def piece_trie(rank_file: str) -> PieceTrie:
    """Return the trie for a vocabulary, cached per process."""
    return PieceTrie(rank_file)


class Lattice:
    """The segmentation lattice of one or more words, each prefixed with a space.

    Nodes are the byte boundaries of a word, and an edge spans one piece. Each path from a word's
    first node to its last is one segmentation. Weights are the edges' log probabilities.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        self._lengths = np.fromiter(map(len, words), np.int64) + 1
        if self._lengths.max() > MAX_WORD_BYTES + 1:
            raise ValueError(f"a word has more than {MAX_WORD_BYTES} bytes")
        bounds = segment_offsets(self._lengths + 1)
        depth = positions_in_segment(self._lengths + 1).astype(np.uint8)
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        symbols = np.frombuffer(b" " + b"\0 ".join(words) + b"\0", np.uint8).astype(
            np.uint16
        )
        symbols[self._last] = _END_OF_WORD

        edges = []
        start = end = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(start):
            matched, node = trie.follow(node, symbols[end])
            start = start[matched]
            end = end[matched] + 1
            piece = trie.piece_at[node]
            edges.append(np.array([start, end, piece]).compress(piece >= 0, axis=1))
        edges = np.hstack(edges)
        edge_order = np.argsort(depth[edges[0]], kind="stable")
        self._start, self._end, self.piece = edges.take(edge_order, axis=1)
        self.word = segment_ids(self._lengths + 1)[self._start]
        # Edges between the same two depths belong to different words, so they can be vectorised.
        layer_starts = run_starts(depth[self._start], depth[self._end])
        self._layers = [
            slice(*span) for span in pairwise([*layer_starts, len(self.piece)])
        ]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log probability of each word."""
        return (
            np.log(self._forward(self._lifted(weights))[self._last])
            - _LIFT * self._lengths
        )

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is in its word's segmentation."""
        factors = self._lifted(weights)
        forward = self._forward(factors)
        backward = self._sum_paths(
            factors, self._last, self._end, self._start, self._layers[::-1]
        )
        return (
            forward[self._start]
            * factors
            * backward[self._end]
            / forward[self._last][self.word]
        )

    def _lifted(self, weights: np.ndarray) -> np.ndarray:
        return np.exp(weights + _LIFT * (self._end - self._start))

    def _forward(self, factors: np.ndarray) -> np.ndarray:
        return self._sum_paths(
            factors, self._first, self._start, self._end, self._layers
        )

    def _sum_paths(
        self,
        factors: np.ndarray,
        source_nodes: np.ndarray,
        edge_src: np.ndarray,
        edge_dst: np.ndarray,
        layers: Iterable[slice],
    ) -> np.ndarray:
        """For each node, sum the product of edge factors over all paths from its word's source."""
        totals = np.zeros(self._last[-1] + 1)
        totals[source_nodes] = 1
        for layer in layers:
            totals[edge_dst[layer]] += totals[edge_src[layer]] * factors[layer]
        return totals
