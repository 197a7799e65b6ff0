from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from millrace.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from millrace.storage.scratch import materialize
from tests.llm.support import (
    sort_nulls_first,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    split_words,
    with_clashing_columns,
)
from tests.support import create_df, rows_of


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    """Label each (id, fingerprint) row with the minimum ID in its connected component, comparing all pairs."""
    components = [{index} for index in range(len(rows))]
    for (i, (_, left_hash)), (j, (_, right_hash)) in combinations(enumerate(rows), 2):
        if (left_hash ^ right_hash).bit_count() <= 4 and components[
            i
        ] is not components[j]:
            components[i] |= components[j]
            for member in components[i]:
                components[member] = components[i]
    component_ids = (
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    )
    return sort_nulls_first(
        (*row, component_id) for row, component_id in zip(rows, component_ids)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_differences_within_hamming_radius(radius):
    masks = np.array(covering_masks(radius), np.int64).view(np.uint64)
    uncovered_diffs = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    for mask in masks:
        uncovered_diffs = uncovered_diffs[uncovered_diffs & mask > 0]
    assert not len(uncovered_diffs) and np.bitwise_count(masks).min() >= 24


def test_clustering_matches_brute_force_for_skewed_buckets_and_chains(
    spark, either_join
):
    rng = random.Random(5)
    bucket_base = rng.getrandbits(63)
    chain_start = rng.getrandbits(63)
    skewed_hashes = [
        bucket_base ^ sum(1 << bit for bit in rng.sample(range(30), 6))
        for _ in range(200)
    ]
    chain = [chain_start ^ (2 ** (4 * step) - 1) for step in range(12)]
    outside_radius = chain[-1] ^ 31 << 50
    rows = list(
        enumerate([*skewed_hashes, *chain, outside_radius, *[skewed_hashes[0]] * 100])
    )
    fingerprints_df = materialize(
        create_df(spark, rows, "doc_id long, fingerprint long"), "fingerprints"
    )
    expected = brute_force_groups(rows)
    assert 10 < len({component_id for *_, component_id in expected}) < 150
    assert rows_of(cluster_fingerprints(fingerprints_df, 4, tile_size=3)) == expected


def test_clusters_edge_case_rows_by_text(spark):
    rows = make_edge_case_documents()
    actual = rows_of(
        cluster_near_duplicates(with_clashing_columns(make_documents_df(spark, rows)))
    )
    expected = brute_force_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    )
    assert (
        sort_nulls_first(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = make_prose(3000, 1)
    rows = [
        (4, text),
        (4, text),
        (9, text + " More."),
        (6, make_prose(50, 2)),
        (2, None),
        (3, ""),
        (None, "no id"),
    ]
    input_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns and rows_of(
        deduplicated_df, "doc_id", "copy"
    ) == [(2, "copy"), (4, "copy"), (6, "copy")]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(drop_near_duplicates(make_documents_df(spark, []))) == []
