"""Compute sequence packing patterns from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so time and memory depend on the sequence length, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by `n_sequences` sequences. `pieces` maps each chunk length to its count per sequence."""

    pieces: Counter[int]
    n_sequences: int


class _ChunkPool:
    """Tracks unpacked chunks and indexes the sums of one, two or three of their lengths.

    `sums[k][s]` is the number of ordered k-tuples of available lengths that add up to s. The array is indexed directly
    by sum, so checking whether a gap can be filled takes a single lookup.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.sums = np.zeros((4, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._index(length, +1)

    def _index(self, length: int, sign: int) -> None:
        """Add or remove one length. Row k holds the k-th power of a polynomial, so the binomial theorem applies."""
        for row, power, coefficient in (
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
            (2, 1, 2),
            (2, 2, 1),
            (1, 1, 1),
        ):
            sums_view = self.sums[row, power * length :]
            sums_view += (
                sign**power * coefficient * self.sums[row - power, : len(sums_view)]
            )

    def take(self, chunks: Counter[int]) -> int:
        """Remove as many copies of this combination as the pool allows, and return the number removed."""
        n_copies = min(int(self.counts[length]) // n for length, n in chunks.items())
        for length, n in chunks.items():
            self.counts[length] -= n * n_copies
            if not self.counts[length]:
                self._index(length, -1)
        return n_copies

    def _complement(
        self, gap: int, n_chunks: int, selected: Counter[int]
    ) -> Counter[int] | None:
        """Return `selected` plus `n_chunks` chunks that exactly fill `gap`, or None if there is no such combination.

        Even splits are tried first, which saves short chunks for last.
        """
        if n_chunks == 1:
            return (
                selected + Counter([gap]) if self.counts[gap] > selected[gap] else None
            )
        lengths = np.arange(gap // n_chunks, 0, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.sums[n_chunks - 1, gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > selected[length]:
                if solution := self._complement(
                    gap - length, n_chunks - 1, selected + Counter([length])
                ):
                    return solution
        return None

    def exact_fill(self, first_length: int) -> Counter[int] | None:
        """Return chunks that exactly fill a sequence starting with `first_length`, or None if none are found.

        Long chunks are added greedily until at most three more can fill the remaining gap.
        """
        selected = Counter([first_length])
        gap = len(self.counts) - 1 - first_length
        max_length = first_length
        while gap:
            for n_chunks in (1, 2, 3):
                if self.sums[n_chunks, gap] and (
                    solution := self._complement(gap, n_chunks, selected)
                ):
                    return solution
            candidate_lengths = np.flatnonzero(self.counts[: min(max_length, gap) + 1])[
                ::-1
            ].tolist()
            max_length = next(
                (
                    length
                    for length in candidate_lengths
                    if self.counts[length] > selected[length]
                ),
                0,
            )
            if not max_length:
                return None
            n_added = min(
                int(self.counts[max_length]) - selected[max_length],
                max(1, gap // max_length - 3),
            )
            selected[max_length] += n_added
            gap -= max_length * n_added
        return selected


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence with room. Identical sequences are filled in bulk."""
    gap_key = itemgetter(0)
    bins = [(capacity, PackingPattern(Counter(), sum(counts.values())))]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap, (chunks, n_sequences) = bins.pop(
                bisect_left(bins, length, key=gap_key)
            )
            n_per_bin = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_bin)
            insort(
                bins,
                (
                    gap - n_per_bin * length,
                    PackingPattern(chunks + Counter({length: n_per_bin}), n_filled),
                ),
                key=gap_key,
            )
            if n_filled < n_sequences:
                insort(
                    bins,
                    (gap, PackingPattern(chunks, n_sequences - n_filled)),
                    key=gap_key,
                )
            n_remaining -= n_per_bin * n_filled
    return [pattern for _, pattern in bins if pattern.pieces]


def compute_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that use exactly `counts[length]` chunks of each length from 1 to `capacity`.

    Each pattern starts with the longest remaining chunk, is filled exactly, and repeats until one of its lengths runs
    out. Chunks for which no exact fill is found are packed at the end with best-fit decreasing.
    """
    pool = _ChunkPool(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    for length in sorted(counts, reverse=True):
        while pool.counts[length]:
            if chunks := pool.exact_fill(length):
                exact_patterns.append(PackingPattern(chunks, pool.take(chunks)))
            else:
                residual_counts[length] = pool.take(Counter([length]))
    return exact_patterns + _best_fit_decreasing(residual_counts, capacity)
