from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer
from millrace.llm.packing import pack_chunks
from millrace.llm.packing_patterns import compute_packing_patterns
from millrace.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.support import with_clashing_columns
from tests.support import create_df, rows_of

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def get_validated_lengths(layout_df) -> list[int]:
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def get_packed_sequences(counts: dict, capacity: int) -> list[list[int]]:
    patterns = compute_packing_patterns(counts, capacity)
    return sorted(
        sorted(pattern.elements())
        for pattern, n_sequences in patterns
        for _ in range(n_sequences)
    )


@settings(database=None, deadline=None)
@given(strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 30)))
def test_patterns_use_every_chunk_once_and_leave_at_most_one_sequence_half_empty(
    counts,
):
    sequences = get_packed_sequences(counts, 40)
    assert Counter(length for lengths in sequences for length in lengths) == counts
    assert (
        all(sum(lengths) <= 40 for lengths in sequences)
        and sum(sum(lengths) <= 20 for lengths in sequences) <= 1
    )


def test_singles_pairs_and_triples_fill_gaps_left_by_best_fit():
    assert get_packed_sequences({60: 1, 40: 1}, 100) == [[40, 60]]
    assert get_packed_sequences({44: 2, 32: 2, 24: 2}, 100) == [[24, 32, 44]] * 2
    assert (
        get_packed_sequences({41: 3, 23: 3, 19: 3, 17: 3}, 100)
        == [[17, 19, 23, 41]] * 3
    )
    assert get_packed_sequences({60: 2, 20: 3}, 100) == [[20, 20, 60], [20, 60]]


def test_pattern_count_does_not_grow_with_corpus_size():
    length_histogram = np.bincount(
        np.random.default_rng(1).lognormal(6.5, 1, 10**6).clip(1, 4096).astype(int)
    )
    counts = {
        length: int(n) * 100_003 + length
        for length, n in enumerate(length_histogram)
        if n
    }
    patterns = compute_packing_patterns(counts, 4096)
    assert len(patterns) < 3 * 4096
    assert (
        sum(n for _, n in patterns)
        < 1.001 * sum(length * n for length, n in counts.items()) / 4096
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())
    edge_cases = strategies.sampled_from(
        [" ", "\n", "\v", "\u00a0", "\u0301", "'s", "Σ", '""', "<|endoftext|>", "word"]
    )

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        strategies.lists(
            strategies.lists(edge_cases | strategies.text(max_size=4)).map("".join),
            min_size=2,
        )
    )
    def assert_matches_tokenizer(texts):
        token_ids, end_offsets = encoder.encode(pa.array(texts).cast(pa.binary())[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
        assert [part.tolist() for part in np.split(token_ids, end_offsets)] == [
            *expected,
            [],
        ]

    assert_matches_tokenizer()


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = with_clashing_columns(
        create_df(spark, [(1, 0, 5), (2, 0, 3)], "doc_id long, piece int, length int")
    )
    assert rows_of(pack_chunks(chunks_df, 8), "doc_id", "offset", "before") == [
        (1, 0, "before"),
        (2, 5, "before"),
    ]
    with pytest.raises(Exception, match="not 1 to 4"):
        pack_chunks(chunks_df, 4)
