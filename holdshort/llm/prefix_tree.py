"""A prefix tree of sorted sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

_PROBE_BITS = 2**27


class PrefixTree:
    """A compressed trie that stores sets as paths of ascending tokens, with one edge per non-branching run.

    A set's size may exceed its path length, because paths omit tokens unique to that set. With the paths sorted,
    every subtree is a contiguous range, so the tree is stored as the sort order plus the longest common prefix
    (LCP) lengths of adjacent paths.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray):
        self._order = np.array(
            sorted(
                range(len(paths)), key=lambda idx: paths[idx].astype(">i8").tobytes()
            )
        )
        self._tokens = np.unique(np.concatenate(paths), return_counts=True)[0]
        self._paths = [np.searchsorted(self._tokens, paths[idx]) for idx in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._partings = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

    @property
    def probes_at_once(self) -> int:
        """The probe batch size that keeps :meth:`matches` within a few tens of megabytes."""
        return max(1, _PROBE_BITS // len(self._tokens))

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set's index with the indices of probes whose Jaccard similarity reaches ``threshold``.

        The overlap with an edge is computed once for all sets below it. A probe is pruned from a subtree when
        even fully matching the shorter of the two suffixes could not reach the overlap its smallest set requires.
        """
        bitsets, suffix_counts = self._bit_rows(probes)
        overlap_weight = threshold.numerator + threshold.denominator
        size_weight = threshold.numerator
        stack = [
            (0, len(self._paths), 0, np.arange(len(probes)), np.zeros(len(probes), int))
        ]
        while stack:
            start, end, depth, active, overlaps = stack.pop()
            lcp_lengths = self._partings[start : end - 1]
            branch_depth = int(lcp_lengths.min(initial=self._lengths[start]))
            if branch_depth > depth:
                edge = self._paths[start][depth:branch_depth]
                word_indices, masks = _to_sparse_bitset(edge)
                bits = bitsets[word_indices[:, None], active]
                overlaps = overlaps + np.bitwise_count(bits & masks[:, None]).sum(
                    axis=0, dtype=int
                )
                remaining_in_word = np.bitwise_count(
                    bits[-1] >> np.uint64(edge[-1] % 64) >> np.uint64(1)
                )
                max_extra_overlaps = np.minimum(
                    suffix_counts[word_indices[-1], active] + remaining_in_word,
                    self._lengths[start:end].max() - branch_depth,
                )
                can_match = overlap_weight * (
                    overlaps + max_extra_overlaps
                ) >= size_weight * (sizes[active] + self._sizes[start:end].min())
                active, overlaps = active[can_match], overlaps[can_match]
            if len(active) and end - start > 1:
                child_bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(lcp_lengths == branch_depth)).tolist(),
                    end,
                ]
                stack += [
                    (*child, branch_depth, active, overlaps)
                    for child in pairwise(child_bounds)
                ]
            elif len(
                matched := active[
                    overlap_weight * overlaps
                    >= size_weight * (sizes[active] + self._sizes[start])
                ]
            ):
                yield int(self._order[start]), matched

    def _bit_rows(self, probes: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's bitset over the tree's tokens, and the number of set bits after each 64-bit word."""
        bitsets = np.zeros((len(self._tokens) // 64 + 1, len(probes)), np.uint64)
        for probe_idx, probe in enumerate(probes):
            positions = np.searchsorted(self._tokens, probe)
            word_indices, masks = _to_sparse_bitset(
                positions[self._tokens.take(positions, mode="clip") == probe]
            )
            bitsets[word_indices, probe_idx] = masks
        cumulative_counts = np.bitwise_count(bitsets).cumsum(axis=0, dtype=np.int32)
        return bitsets, cumulative_counts[-1] - cumulative_counts


def _to_sparse_bitset(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending bit positions to 64-bit word indices and their bitmasks."""
    word_indices = positions >> 6
    word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
    return word_indices[word_starts], np.bitwise_or.reduceat(
        np.uint64(1) << (positions & 63).astype(np.uint64), word_starts
    )


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    min_length = min(len(path), len(other))
    return int(np.argmax(np.append(path[:min_length] != other[:min_length], True)))
