"""Vectorized helpers for processing batches of texts: run boundaries, batch ranges and sliding token windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Any odd number has an inverse modulo 2**64. This one is 2**64 divided by the golden ratio.
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges of consecutive items whose `sizes` sum to roughly `target_size`."""
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // target_size))
    return pairwise([*starts.tolist(), len(sizes)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of `data` between consecutive `offsets`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask over `length` tokens marking those covered by a window of size `width` at any of `starts`."""
    window_counts = np.cumsum(np.bincount(starts, minlength=length))
    window_counts[width:] -= window_counts[:-width].copy()
    return window_counts > 0


class TokenStream:
    """Concatenated texts, with each token replaced by its 64-bit hash."""

    def __init__(self, texts: Iterable[Sequence[bytes]]):
        hashed_texts = [
            np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
            for tokens in texts
        ]
        lengths = np.array([len(tokens) for tokens in hashed_texts], np.int64)
        self.tokens = np.concatenate([np.empty(0, np.uint64), *hashed_texts])
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.text_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offsets of all windows of `width` tokens that lie within a single text."""
        end_text_ids = self.text_of[width - 1 :]
        return np.flatnonzero(end_text_ids == self.text_of[: len(end_text_ids)])

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute each window's polynomial rolling hash from prefix sums, so the cost is independent of `width`."""
        sums = np.zeros(len(self.tokens) + 1, np.uint64)
        np.cumsum(self.tokens * _powers(ODD_MULTIPLIER, len(self.tokens)), out=sums[1:])
        return (sums[starts + width] - sums[starts]) * _powers(
            pow(ODD_MULTIPLIER, -1, 2**64), len(self.tokens)
        )[starts]
