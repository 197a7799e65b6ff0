"""Document fingerprinting with context-triggered piecewise hashing (fuzzy hashing).

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006). Text is split
into chunks wherever a rolling hash falls below a threshold, and each chunk contributes one signature character. Chunk
boundaries depend only on nearby bytes, so an edit changes only the characters of the affected chunks. The format is
`block size:signature:signature at twice the block size`. Fingerprints are not compatible with those of other tools.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from xxhash import xxh3_64_intdigest

from millrace.llm.corpus import apply_text_udf
from millrace.llm.windows import ODD_MULTIPLIER

_ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/"
_CONTEXT_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_CHUNKS = 64
_MIN_COMMON_SUBSTRING = 7


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte, using overlapping 64-bit views."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=1) >> np.uint64(
        8 * (8 - _CONTEXT_BYTES)
    )
    return windows * np.uint64(ODD_MULTIPLIER)


def _signature(data: bytes, hashes: np.ndarray, block_size: int) -> str:
    """Build a signature with one character per chunk. Repetitive input can far exceed the target chunk count."""
    boundaries = np.flatnonzero(hashes[:-1] < 2**64 // block_size) + 1
    spans = pairwise([0, *boundaries.tolist(), len(data)]) if data else ()
    return "".join(
        [
            _ALPHABET[xxh3_64_intdigest(data[start:end]) % len(_ALPHABET)]
            for start, end in spans
        ]
    )


def _fingerprint(data: bytes) -> str:
    hashes = _rolling_hashes(data)
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_CHUNKS < len(data):
        block_size *= 2
    while (
        len(fine := _signature(data, hashes, block_size)) < _TARGET_CHUNKS // 4
        and block_size > _MIN_BLOCK_SIZE
    ):
        block_size //= 2
    return f"{block_size}:{fine}:{_signature(data, hashes, 2 * block_size)}"


def edit_distance(left: str, right: str) -> int:
    """Compute the edit distance (insertions and deletions only) using Hyyrö's bit-parallel algorithm."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _char_ngrams(signature: str, length: int) -> set[str]:
    return {
        signature[start : start + length]
        for start in range(len(signature) - length + 1)
    }


def _signature_similarity(left: str, right: str) -> float:
    """Score two signatures. A common substring is required, since unrelated ones match by about 20% by chance."""
    ngram_size = min(_MIN_COMMON_SUBSTRING, max(2, min(len(left), len(right)) // 4))
    if _char_ngrams(left, ngram_size).isdisjoint(_char_ngrams(right, ngram_size)):
        return 0.0
    return 1 - edit_distance(*sorted((left, right), key=len)) / (len(left) + len(right))


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _fingerprint_similarity(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    lhs = _parse_fingerprint(left)
    rhs = _parse_fingerprint(right)
    return max(
        (
            _signature_similarity(lhs[size], rhs[size])
            for size in lhs.keys() & rhs.keys()
        ),
        default=0.0,
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text, with one character per chunk.

    The result is typically about 100 characters but is unbounded: every occurrence of a byte sequence that triggers a
    chunk boundary adds a character. Identical texts have identical fingerprints. Null and empty texts return `3::`.
    """
    return apply_text_udf(_fingerprint, StringType(), text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is one minus the normalized edit distance of the signatures, maximized over their shared block sizes.
    Identical fingerprints score 1. With no shared block size, as for texts of very different lengths, the score is 0.
    Signatures with a common substring are compared in full, in time proportional to the product of their lengths.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _fingerprint_similarity, left_batch.to_pylist(), right_batch.to_pylist()
            ),
            pa.float64(),
        )

    return F.arrow_udf(compare, DoubleType())(left, right)
