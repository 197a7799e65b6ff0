from __future__ import annotations

import random

import pytest
from hypothesis import given, settings, strategies

from millrace.llm.fingerprints import edit_distance, fingerprint, fingerprint_similarity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import create_df, rows_of


def scores(spark, pairs) -> list[float]:
    pairs_df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    return [
        score
        for _, score in rows_of(
            pairs_df.select(
                "number", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
            )
        )
    ]


def make_english_text(n_bytes: int, seed: int) -> str:
    # Synthetic data: English words in random order. " the an" triggers a chunk boundary for block sizes up to 12288.
    vocabulary = (
        "the miller knew that the answer lay in the old wheel which had turned beside his house for many years and "
        "when spring water rose over its banks he walked down to open a gate so it could run into the lower meadow"
    ).split()
    return " ".join(random.Random(seed).choices(vocabulary, k=n_bytes // 2))[:n_bytes]


@settings(database=None, deadline=None)
@given(strategies.text("abc", max_size=70), strategies.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                prev_row[j - 1]
                if left_char == right_char
                else 1 + min(prev_row[j], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


def test_similarity_decreases_with_edit_size(spark):
    text = make_prose(2000, 1)
    other = make_prose(2000, 2)
    edits = [
        text,
        "A new start. " + text,
        text[: len(text) // 2] + other[len(text) // 2 :],
        other,
    ]
    identical, shifted, half_replaced, unrelated = scores(
        spark, [(text, edit) for edit in edits]
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.35 < half_replaced < 0.75
        and unrelated == 0
    )


def test_similarity_is_symmetric_for_adjacent_block_sizes_and_zero_for_distant_ones(
    spark,
):
    text = make_prose(1000, 1)
    doubled = text + make_prose(1000, 2)
    tenfold = text + make_prose(9000, 2)
    forward, reverse, distant = scores(
        spark, [(text, doubled), (doubled, text), (text, tenfold)]
    )
    assert forward == reverse > 0.5 and distant == 0


def test_edit_at_end_of_long_text_lowers_similarity(spark):
    text = make_prose(200_000, 1)
    (score,) = scores(spark, [(text, text[:-100_000] + make_prose(20_000, 2))])
    assert 0.7 < score < 1


def test_both_halves_of_long_english_text_are_weighted_equally(spark):
    text = make_english_text(500_000, 1)
    other = make_english_text(250_000, 2)
    edits = [text[:250_000] + other, other + text[250_000:]]
    assert scores(spark, [(text, edit) for edit in edits]) == pytest.approx(
        [0.55, 0.55], abs=0.1
    )


def test_periodic_text_fingerprint_has_one_character_per_chunk(spark):
    ((digest,),) = rows_of(
        make_documents_df(spark, [(1, " the answer" * 1000)]).select(
            fingerprint("text")
        )
    )
    _, fine, coarse = digest.split(":")
    assert len(fine) >= len(coarse) == 1001


def test_fingerprints_are_deterministic_for_edge_case_texts(spark):
    rows = [
        *make_edge_case_documents(),
        *((20 + n, make_prose(n, n) * 20_000) for n in (1, 2, 30)),
    ]
    actual = rows_of(
        with_clashing_columns(make_documents_df(spark, rows)).select(
            "text", fingerprint("text")
        )
    )
    assert len(actual) == len(rows) and len(set(actual)) == len(dict(actual))
    assert dict(actual)[None] == dict(actual)[""] == "3::"


def test_handles_nulls_and_empty_input(spark):
    assert scores(spark, [(None, ""), (None, "some words")]) == [1, 0]
    assert scores(spark, []) == []
    assert rows_of(
        create_df(spark, [(None, "3::")], "a string, b string").select(
            fingerprint_similarity("a", "b")
        )
    ) == [(None,)]
