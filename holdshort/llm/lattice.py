"""Subword segmentation lattices for batches of short texts, with the forward-backward algorithm."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdshort.llm.words import buffers

EdgeWeights = Callable[[np.ndarray], np.ndarray]


class PieceMatcher:
    """Vectorised trie that matches pieces at every byte position. The vocabulary must include all single bytes."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda s: (len(s), s),
        )
        prefix_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        # Sorting prefixes by length and then by value also sorts their keys (parent prefix id, last byte).
        self._keys = np.array(
            [
                -1,
                *(
                    256 * prefix_ids[prefix[:-1]] + prefix[-1]
                    for prefix in prefixes[1:]
                ),
                256 * len(prefixes),
            ]
        )
        self._piece_of_stem = np.full(len(prefixes), -1)
        self._piece_of_stem[[prefix_ids[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def find(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return three rows (starts, ends, piece ids) for all matches in ``data`` that end by ``limits[start]``."""
        matches = [np.zeros((3, 0), np.int64)]
        starts = np.arange(len(data))
        prefix_ids = data.astype(np.int64) + 1
        length = 1
        while len(starts):
            piece_ids = self._piece_of_stem[prefix_ids]
            match_starts = starts[piece_ids >= 0]
            matches.append(
                np.stack(
                    [match_starts, match_starts + length, piece_ids[piece_ids >= 0]]
                )
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            keys = 256 * prefix_ids[in_bounds] + data[starts + length]
            prefix_ids = np.searchsorted(self._keys, keys)
            is_prefix = self._keys[prefix_ids] == keys
            starts = starts[is_prefix]
            prefix_ids = prefix_ids[is_prefix]
            length = length + 1
        return np.concatenate(matches, axis=1)


class Lattice:
    """Segmentation graph with a node at every byte boundary of each span and an edge for each matching piece."""

    def __init__(self, spans: pa.Array, matcher: PieceMatcher):
        data, offsets = buffers(spans)
        byte_to_span = np.repeat(np.arange(len(spans)), np.diff(offsets))
        starts, ends, self.piece = matcher.find(data, offsets[1:][byte_to_span])
        self.span = byte_to_span[starts]
        self._source, self._target = starts + self.span, ends + self.span
        self._first, self._last = (
            bounds + np.arange(len(spans)) for bounds in (offsets[:-1], offsets[1:])
        )
        self._nodes = len(data) + len(spans)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each span's log-likelihood per ``log_probs`` column, summing over segmentations (forward algorithm)."""
        return self._forward(
            lambda edges: log_probs[self.piece[edges]], log_probs.shape[1:]
        )[self._last]

    def edge_posteriors(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its span's segmentation."""
        log_alpha = self._forward(edge_log_probs.take, ())
        log_beta = self._sweep(
            self._target,
            self._source,
            self._last[self.span] - self._source,
            edge_log_probs.take,
            (),
        )
        return np.exp(
            log_alpha[self._source]
            + edge_log_probs
            + log_beta[self._target]
            - log_alpha[self._last][self.span]
        )

    def _forward(self, weights: EdgeWeights, shape: tuple) -> np.ndarray:
        return self._sweep(
            self._source,
            self._target,
            self._target - self._first[self.span],
            weights,
            shape,
        )

    def _sweep(
        self, source, target, depth, weights: EdgeWeights, shape: tuple
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node, processing one depth of all spans per step."""
        order = np.argsort(depth * self._nodes + target, kind="stable")
        source, target = source[order], target[order]
        edge_offsets = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(depth[order[edge_offsets[:-1]]], prepend=0, append=0)
        )
        log_sums = np.zeros((self._nodes, *shape))
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            node_starts = edge_offsets[start:end]
            log_sums[target[node_starts]] = np.logaddexp.reduceat(
                log_sums[source[edges]] + weights(order[edges]),
                node_starts - node_starts[0],
            )
        return log_sums
