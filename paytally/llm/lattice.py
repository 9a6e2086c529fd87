"""Segmentation lattices over a subword vocabulary, with forward-backward inference."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from paytally.llm.arrays import to_byte_buffer, lengths_to_segment_ids, run_start_mask

# Words are processed in lockstep, one byte at a time, and positions within a word must fit a uint8.
MAX_WORD_BYTES = 254


class PieceTrie:
    """A trie over the pieces of a byte-level vocabulary, for vectorized matching."""

    def __init__(self, pieces: list[bytes]) -> None:
        children: dict[int, int] = {}
        terminals = {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminals[node] = piece_id
        self.size = len(pieces)
        self._steps = pd.Index(list(children), dtype=np.int64)
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(terminals)] = list(terminals.values())

    def matches(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends and ids of all pieces between boundaries, one length at a time."""
        ends = np.flatnonzero(~is_boundary)
        nodes, length = np.zeros(len(ends), np.int64), 0
        while len(ends):
            nodes = self._steps.get_indexer(nodes << 8 | data[ends]) + 1
            ends, length = ends + 1, length + 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero((piece_ids >= 0) & (nodes > 0))
            yield ends[matched] - length, ends[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & ~is_boundary[ends])
            ends, nodes = ends[active], nodes[active]


class Lattice:
    """The segmentation lattice of a batch of words, each prefixed with a space.

    Nodes are the positions between bytes, and edges are pieces. ``log_probs`` arguments have one
    row per piece and one column per model.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = to_byte_buffer(words)
        if np.diff(offsets).max() > MAX_WORD_BYTES:
            raise ValueError(
                f"Words of more than {MAX_WORD_BYTES} bytes have to be cut up first"
            )
        # Each word has a node before its leading space, one before each byte, and a final boundary.
        node_offsets = offsets + 2 * np.arange(len(offsets))
        first_nodes = node_offsets[:-1]
        self._lasts = node_offsets[1:] - 1
        is_boundary = np.zeros(node_offsets[-1], bool)
        is_boundary[self._lasts] = True
        edges = trie.matches(
            np.insert(data, np.repeat(offsets, 2)[1:-1], 0x20), is_boundary
        )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*edges))
        self._word = lengths_to_segment_ids(np.diff(node_offsets))
        self._depth = (np.arange(node_offsets[-1]) - first_nodes[self._word]).astype(
            np.uint8
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations."""
        return self._forward(log_probs)[self._lasts].astype(np.float64)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model."""
        forward = self._forward(log_probs)[:, 0]
        backward = self._sweep(log_probs, self._ends, self._starts, ~self._depth)[:, 0]
        word_ids = self._word[self._starts]
        edge_log_probs = (
            forward[self._starts] + log_probs[self._pieces, 0] + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts][word_ids])
        return np.bincount(
            self._pieces, word_counts[word_ids] * posteriors, len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(log_probs, self._starts, self._ends, self._depth)

    def _sweep(
        self,
        log_probs: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        level: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths to each node.

        Edges with the same level and length have distinct targets, so they are added in one
        vectorized step. Single-byte edges come first and initialize every node.
        """
        step = level[targets].astype(np.uint16) << 8 | (
            self._ends - self._starts
        ).astype(np.uint16)
        order = np.argsort(step, kind="stable")
        step, sources, targets, pieces = (
            a[order] for a in (step, sources, targets, self._pieces)
        )
        totals = np.zeros((len(level), log_probs.shape[1]), np.float32)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(step)).tolist(), len(step)]
        ):
            step_targets = targets[start:end]
            scores = totals.take(sources[start:end], 0) + log_probs.take(
                pieces[start:end], 0
            )
            if step[start] & 0xFF > 1:
                previous = totals.take(step_targets, 0)
                scores = np.maximum(scores, previous) + np.log(
                    1 + np.exp(-np.abs(scores - previous))
                )
            totals[step_targets] = scores
        return totals
