"""Lattices of all possible segmentations of words into vocabulary pieces."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tickpress.llm.arrays import lengths_to_offsets, lengths_to_row_indices, run_offsets
from tickpress.llm.words import to_utf8_bytes


class Trie:
    """A byte-level trie of vocabulary pieces that supports vectorized lookups."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(np.array(list(transitions), np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Return the start offset, end offset and piece id of every match in `data`."""
        byte_values = np.frombuffer(data, np.uint8)
        matches_by_length = []
        starts = np.arange(len(byte_values), dtype=np.int32)
        nodes = np.zeros(len(byte_values), np.int64)
        while len(starts):
            length = len(matches_by_length) + 1
            nodes = (
                self._steps.get_indexer(nodes << 8 | byte_values[starts + length - 1])
                + 1
            )
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < len(byte_values)))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """A batch of lattices, one per word, over its space-prefixed bytes. Pieces must not contain interior spaces."""

    def __init__(self, words: pa.Array, trie: Trie):
        prefixed_words = [b" " + word for word in to_utf8_bytes(words)]
        lengths = np.array([len(word) for word in prefixed_words])
        starts, ends, self._pieces = trie.matches(b"".join(prefixed_words))
        # Each word has one more node than bytes, so adjacent words do not share a boundary node.
        self._words = lengths_to_row_indices(lengths)[starts]
        self._tails, self._heads = starts + self._words, ends + self._words
        offsets = lengths_to_offsets(lengths + 1)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        return self._forward(
            self._tails, self._heads, log_probs[self._pieces], self._firsts
        )[self._lasts]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by `word_counts`."""
        weights = log_probs[self._pieces]
        log_alpha = self._forward(self._tails, self._heads, weights, self._firsts)
        log_beta = self._forward(self._heads, self._tails, weights, self._lasts)
        posterior = np.exp(
            log_alpha[self._tails]
            + weights
            + log_beta[self._heads]
            - log_alpha[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces, posterior * word_counts[self._words], len(log_probs)
        )

    def _forward(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        start_nodes: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its word's start node.

        All words advance one byte per step. Edges in the same step have distinct targets, so updates never collide.
        """
        steps = np.abs(sources - start_nodes[self._words])
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        step_offsets = run_offsets(steps[order])
        log_totals = np.full(self._lasts[-1] + 1, -np.inf)
        log_totals[start_nodes] = 0
        for step in map(slice, step_offsets[:-1], step_offsets[1:]):
            log_totals[targets[step]] = np.logaddexp(
                log_totals[targets[step]], log_totals[sources[step]] + weights[step]
            )
        return log_totals
