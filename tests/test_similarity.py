"""Tests comparing tiled and indexed vector search with brute-force results."""

from __future__ import annotations

import math
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from millrace.functions.vectors import cosine_similarity, is_valid_vector, to_list_array
from millrace.matching.master import find_duplicate_pairs
from millrace.matching.resolution import update_candidates, generate_candidates, verify
from millrace.operators import similarity, tiles
from millrace.operators.cell_bounds import CellBounds
from millrace.operators.cell_index import CellIndex
from millrace.operators.cell_search import nearest_in_cells, search_shards
from millrace.operators.exact_search import ExactSearchIndex, nearest
from millrace.operators.graphs import connected_components
from millrace.operators.similarity import (
    make_exact_top_k_kernel,
    find_similar_pairs,
    build_similarity_edges,
)
from millrace.storage.scratch import materialize
from tests.support import create_df, rows_of, measure_shuffle_bytes

DIMENSIONS = 8
ONE_TILE, MANY_TILES = 2**24, 70 * DIMENSIONS


def odd_vectors(seed: int, n_rows: int) -> dict[int, np.ndarray]:
    """Generate edge-case vectors: a third are scaled copies of one vector, and a few are zero."""
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, DIMENSIONS)).astype(np.float32)
    matrix[::3] = np.arange(DIMENSIONS) * 2.0 ** rng.integers(
        -60, 60, size=(len(matrix[::3]), 1)
    )
    matrix[1::40] = 0
    return dict(sorted(zip((rng.permutation(n_rows) * 7 - 50).tolist(), matrix)))


def table(spark, vectors: dict[int, np.ndarray]):
    return create_df(
        spark, list(vectors.items())[::-1], "id bigint, vector array<float>"
    )


def compute_cosine_similarities(left: dict, right: dict) -> np.ndarray:
    a, b = (
        np.array(list(side.values()), float).reshape(-1, DIMENSIONS)
        for side in (left, right)
    )
    return (
        a
        @ b.T
        / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)).clip(1e-300)
    ).round(6)


def brute_force_nearest(queries: dict, targets: dict, k: int) -> list[tuple]:
    ids = list(targets)
    return [
        (query_id, rank, ids[column], scores[column])
        for query_id, scores in zip(
            queries, compute_cosine_similarities(queries, targets)
        )
        for rank, column in enumerate(np.argsort(-scores, kind="stable")[:k], 1)
    ]


@pytest.mark.parametrize(
    ("n_queries", "n_targets", "k", "block_numbers"),
    [
        (600, 9000, 3, ONE_TILE),
        (200, 300, 5, MANY_TILES),
        (20, 2, 3, ONE_TILE),
        (20, 0, 3, ONE_TILE),
        (0, 20, 3, ONE_TILE),
    ],
)
def test_nearest_matches_brute_force(spark, n_queries, n_targets, k, block_numbers):
    queries = odd_vectors(1, n_queries)
    targets = odd_vectors(2, n_targets)
    result = nearest(table(spark, queries), table(spark, targets), k, block_numbers)
    assert rows_of(result) == brute_force_nearest(queries, targets, k)


def test_prefilter_is_exact_for_scores_indistinguishable_in_float32(spark):
    rng = np.random.default_rng(8)
    queries, targets = (
        dict(
            enumerate(
                (
                    rng.normal(size=DIMENSIONS) + rng.normal(0, 1e-6, (n, DIMENSIONS))
                ).astype(np.float32)
            )
        )
        for n in (40, 3000)
    )
    assert rows_of(
        nearest(table(spark, queries), table(spark, targets), 3)
    ) == brute_force_nearest(queries, targets, 3)


@pytest.mark.parametrize("block_numbers", [ONE_TILE, MANY_TILES])
def test_cell_search_returns_each_member_once_with_skewed_cells(spark, block_numbers):
    queries = odd_vectors(9, 60)
    members = odd_vectors(10, 400)

    def get_cells(key: int) -> set[int]:
        return {key % 2, -(key % 11), 2**40 + key % 3} if key % 13 else set()

    def create_df_with_cells(vectors: dict):
        rows = [(key, vector, list(get_cells(key))) for key, vector in vectors.items()]
        return create_df(
            spark, rows, "id bigint, vector array<float>, cells array<bigint>"
        )

    expected = []
    for key, vector in queries.items():
        candidates = {
            member_id: members[member_id]
            for member_id in members
            if get_cells(member_id) & get_cells(key)
        }
        expected += brute_force_nearest({key: vector}, candidates, 3)
    assert (
        rows_of(
            nearest_in_cells(
                create_df_with_cells(queries),
                create_df_with_cells(members),
                3,
                block_numbers,
            )
        )
        == expected
    )
    assert nearest_in_cells(
        create_df_with_cells({}), create_df_with_cells({}), 3
    ).isEmpty()


@pytest.mark.parametrize(
    ("n_rows", "block_numbers"), [(700, ONE_TILE), (300, MANY_TILES)]
)
def test_similar_pairs_are_complete_and_edges_yield_same_components(
    spark, n_rows, block_numbers
):
    vectors = odd_vectors(3, n_rows)
    ids = list(vectors)
    scores = compute_cosine_similarities(vectors, vectors)
    pairs = find_similar_pairs(table(spark, vectors), 0.85, block_numbers)
    assert rows_of(pairs) == [
        (ids[i], ids[j], scores[i, j]) for i, j in np.argwhere(scores >= 0.85) if i < j
    ]
    edges = build_similarity_edges(table(spark, vectors), 0.85, block_numbers)
    assert edges.count() < pairs.count() / 5
    assert rows_of(connected_components(edges)) == rows_of(connected_components(pairs))


def test_only_complete_finite_vectors_are_valid(spark):
    vectors = [
        [1, 2],
        [0, 0],
        [1],
        [],
        None,
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    valid_df = create_df(
        spark, list(enumerate(vectors)), "id int, vector array<float>"
    ).filter(is_valid_vector("vector", 2))
    assert rows_of(valid_df, "id", cosine_similarity("vector", "vector")) == [
        (0, 1.0),
        (1, 0.0),
    ]


def test_index_ignores_row_order_and_is_exact_when_all_cells_are_probed(
    spark, warehouse
):
    queries = odd_vectors(4, 150)
    targets = odd_vectors(5, 400)
    index = CellIndex.learn(table(spark, targets)).save(warehouse, "index")
    reshuffled = CellIndex.learn(
        materialize(table(spark, targets).repartition(5), "reshuffled")
    )
    assert rows_of(index.members, "id", "cell", "distance") == rows_of(
        reshuffled.members, "id", "cell", "distance"
    )
    result = CellIndex.load(warehouse, "index").search(
        table(spark, queries), 3, n_probes=20, block_numbers=MANY_TILES
    )
    assert rows_of(result) == brute_force_nearest(queries, targets, 3)


def test_index_assigns_all_vectors_and_fits_centroids(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(11).normal(size=(3000, DIMENSIONS)).astype(np.float32)
        )
    )
    index = CellIndex.learn(table(spark, vectors), n_cells=4)
    cells = np.array(rows_of(index.members, "id", "cell"))[:, 1]
    points = np.array([vector / np.linalg.norm(vector) for vector in vectors.values()])
    assert index.centres == pytest.approx(
        np.array([points[cells == cell].mean(axis=0) for cell in range(4)]), abs=1e-5
    )
    assert (
        np.mean(
            ((points[:, None] - index.centres) ** 2).sum(axis=2).argmin(axis=1) == cells
        )
        >= 0.97
    )


@pytest.mark.parametrize(("n_queries", "n_targets"), [(5, 0), (5, 1), (0, 5)])
def test_index_handles_empty_and_tiny_tables(spark, n_queries, n_targets):
    queries = odd_vectors(6, n_queries)
    targets = odd_vectors(7, n_targets)
    result = CellIndex.learn(table(spark, targets)).search(table(spark, queries), 3)
    assert rows_of(result) == brute_force_nearest(queries, targets, 3)


def test_index_raises_when_centroids_exceed_memory_limit(spark):
    vectors = table(
        spark,
        dict(
            enumerate(
                np.random.default_rng(12)
                .normal(size=(90, DIMENSIONS))
                .astype(np.float32)
            )
        ),
    )
    assert (
        len(
            CellIndex.learn(
                vectors, n_cells=60, max_centre_bytes=60 * DIMENSIONS * 8
            ).centres
        )
        == 60
    )
    with pytest.raises(ValueError, match="61 centres"):
        CellIndex.learn(vectors, n_cells=61, max_centre_bytes=60 * DIMENSIONS * 8)


def clustered_vectors(seed: int, n_rows: int) -> dict[int, np.ndarray]:
    centroids = np.random.default_rng(0).normal(size=(12, DIMENSIONS))
    rng = np.random.default_rng(seed)
    points = rng.choice(centroids, n_rows) + rng.normal(0, 0.05, (n_rows, DIMENSIONS))
    return dict(
        enumerate(
            (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
        )
    )


def test_bounds_prune_most_clustered_vectors_without_losing_matches(spark):
    queries = clustered_vectors(1, 3000)
    targets = clustered_vectors(2, 3000)
    bounds = CellBounds(np.array(list(targets.values())))
    query_batch = np.array([queries[0]])
    assert len(
        bounds.within_reach(query_batch, bounds.sure_scores(query_batch, 3))
    ) < 0.2 * len(targets)
    assert rows_of(
        nearest(table(spark, queries), table(spark, targets), 3)
    ) == brute_force_nearest(queries, targets, 3)
    scores = compute_cosine_similarities(targets, targets)
    expected = [(i, j, scores[i, j]) for i, j in np.argwhere(scores >= 0.9995) if i < j]
    assert rows_of(find_similar_pairs(table(spark, targets), 0.9995)) == expected != []


def test_exact_index_drops_excess_duplicates_without_changing_results(
    spark, either_join
):
    targets = odd_vectors(2, 300)
    index = ExactSearchIndex(table(spark, targets), 3, MANY_TILES)
    assert index.targets.count() < len(targets)
    for queries in (odd_vectors(1, 100), {}):
        result = index.nearest(materialize(table(spark, queries), "queries"))
        assert rows_of(result) == brute_force_nearest(queries, targets, 3)


def test_queries_are_routed_only_to_candidate_cells(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries, targets, probe_counts = (
        clustered_vectors(1, 300),
        clustered_vectors(2, 70 * 40),
        [],
    )

    def spy_search_shards(probes, *args):
        probe_counts.append(probes.count())
        return search_shards(probes, *args)

    monkeypatch.setattr(
        "millrace.operators.exact_search.search_shards", spy_search_shards
    )
    queries |= {1000 + i: queries[0] for i in range(150)}
    result = nearest(table(spark, queries), table(spark, targets), 3, MANY_TILES)
    assert rows_of(result) == brute_force_nearest(queries, targets, 3)
    assert probe_counts[0] == 300 and sum(probe_counts) < 0.2 * 300 * 40


def make_random_vectors(spark, seed: int, n_rows: int):
    """Materialize random 64-dimensional vectors that bounds cannot prune."""
    matrix = np.random.default_rng(seed).normal(size=(n_rows, 64)).astype(np.float32)
    return materialize(table(spark, dict(enumerate(matrix))), "vectors")


def measure_shuffle_growth(spark, job) -> float:
    """Return the growth factor in bytes shuffled by `job(queries, targets, block_size)` when both inputs grow 4x."""

    def measure_at_size(n_rows: int) -> int:
        inputs = make_random_vectors(spark, 1, n_rows), make_random_vectors(
            spark, 2, n_rows
        )
        return measure_shuffle_bytes(spark, lambda: job(*inputs, 200 * 64).collect())

    return measure_at_size(3200) / measure_at_size(800)


def test_exact_index_shuffle_grows_at_most_linearly(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_shuffle_growth(
            spark,
            lambda queries, targets, block_size: ExactSearchIndex(
                targets, 3, block_size
            ).nearest(queries),
        )
        < 4.4
    )


def test_nearest_is_exact_for_outlier_queries(spark):
    targets = clustered_vectors(2, 70 * 20)
    queries = odd_vectors(1, 90) | {
        10_000 + key: vector for key, vector in clustered_vectors(1, 60).items()
    }
    result = nearest(table(spark, queries), table(spark, targets), 3, MANY_TILES)
    assert rows_of(result) == brute_force_nearest(queries, targets, 3)


def test_self_join_task_holds_two_small_blocks_at_a_time(spark):
    def measure_tiles(left, blocks):
        for right in blocks:
            n_pairs = (
                math.comb(len(left.ids), 2)
                if left is right
                else len(left.ids) * len(right.ids)
            )
            yield pa.record_batch(
                {
                    "pairs": [n_pairs],
                    "held": [left.vectors.nbytes + right.vectors.nbytes],
                }
            )

    vectors = spark.range(4000).selectExpr(
        "id", "array_repeat(float(id), 2048) AS vector"
    )
    tile_stats = tiles.map_self_join_tiles(
        vectors, tiles.ELEMENTS_PER_BLOCK, measure_tiles, "pairs bigint, held bigint"
    )
    n_pairs, n_bytes = tile_stats.selectExpr("sum(pairs)", "max(held)").first()
    assert n_pairs == math.comb(4000, 2) and n_bytes < 70 * 2**20


def test_queries_are_not_replicated_per_probed_cell(spark):
    queries = make_random_vectors(spark, 1, 1600).selectExpr(
        "*", "sequence(0, 15) AS cells"
    )
    members = make_random_vectors(spark, 2, 1600).selectExpr(
        "*", "array(int(id % 16)) AS cells"
    )
    vector_bytes = 2 * 1600 * 64 * 4
    assert (
        measure_shuffle_bytes(
            spark, lambda: nearest_in_cells(queries, members, 3, 200 * 64).collect()
        )
        < 3 * vector_bytes
    )


def test_verify_does_not_shuffle_unused_vectors(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents = make_random_vectors(spark, 1, 4000).selectExpr(
        "*", "struct('same' AS name) AS attributes"
    )
    candidates = documents.selectExpr(
        "id AS record_id", "id AS entity_id", "1D AS similarity_score"
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: verify(candidates, documents, documents).collect()
        )
        < 2 * 4000 * 64 * 4
    )


def make_block(matrix: np.ndarray, ids: np.ndarray) -> tiles.VectorBlock:
    cells = to_list_array(np.zeros((len(ids), 0), np.int32))
    return tiles.VectorBlock.of(
        pa.table({"id": ids, "vector": to_list_array(matrix[ids]), "cells": cells})
    )


def assert_exact_over_blocks(queries: np.ndarray, targets: np.ndarray, k: int) -> None:
    query_block, target_block = (
        make_block(side, np.arange(len(side))) for side in (queries, targets)
    )
    id_chunks = np.split(
        np.random.default_rng(0).permutation(len(targets)), [2, 1100, 1500]
    )
    result = pa.Table.from_batches(
        make_exact_top_k_kernel(k)(
            query_block, (make_block(targets, ids) for ids in id_chunks)
        )
    )
    scores = (query_block.vectors @ target_block.vectors.T).round(6)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert result["target_id"].to_pylist() == top_k_ids.ravel().tolist()
    assert (
        result["similarity_score"].to_pylist()
        == np.take_along_axis(scores, top_k_ids, axis=1).ravel().tolist()
    )


def test_sparse_search_is_exact_without_dense_prefilter(monkeypatch):
    monkeypatch.delattr("millrace.operators.similarity._screened")
    rng = np.random.default_rng(13)
    assert_exact_over_blocks(
        *(rng.poisson(0.02, (n, 256)).astype(np.float32) for n in (600, 4000)), 3
    )


@pytest.mark.parametrize("k", [1, 3, 10])
def test_sparse_search_avoids_dense_multiplication(monkeypatch, k):
    for dense_step in ("screened_in_full", "_consider"):
        monkeypatch.delattr(f"millrace.operators.similarity.{dense_step}")
    rng = np.random.default_rng(15)
    token_counts = (
        rng.multinomial(rng.integers(1, 11, n), [1 / 256] * 256) for n in (600, 4000)
    )
    assert_exact_over_blocks(*(side.astype(np.float32) for side in token_counts), k)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_search_is_exact_for_mixed_density_and_sign(k):
    rng = np.random.default_rng(14)

    def make_mixed_vectors(n_rows: int) -> np.ndarray:
        is_nonzero = rng.random((n_rows, 256)) < rng.choice(
            [0.002, 0.01, 0.03, 0.1, 1], (n_rows, 1)
        )
        return (
            is_nonzero * rng.choice([1] * 12 + [2, 3, -1, 0.7, 1e-30], is_nonzero.shape)
        ).astype(np.float32)

    queries = make_mixed_vectors(1500)
    assert_exact_over_blocks(
        queries, np.vstack([make_mixed_vectors(3000), queries[:300]]), k
    )


def test_unclustered_queries_are_not_replicated_per_target_block(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries = make_random_vectors(spark, 1, 1600)
    targets = make_random_vectors(spark, 2, 4800)
    vector_bytes = (1600 + 4800) * 64 * 4
    assert (
        measure_shuffle_bytes(
            spark, lambda: nearest(queries, targets, 3, 400 * 64).collect()
        )
        < 3 * vector_bytes
    )


def make_near_duplicate_vectors(n_rows: int) -> dict[int, np.ndarray]:
    return dict(
        enumerate(
            np.random.default_rng(16)
            .normal(1, 0.01, (n_rows, DIMENSIONS))
            .astype(np.float32)
        )
    )


def test_near_duplicate_edges_are_not_repeated_per_block(spark):
    edges = materialize(
        build_similarity_edges(
            table(spark, make_near_duplicate_vectors(800)), 0.9, 200 * DIMENSIONS
        ),
        "links",
    )
    assert edges.count() == 800 - 4 + math.comb(4, 2)
    assert rows_of(connected_components(edges)) == [(key, 0) for key in range(1, 800)]


def test_chain_spanning_all_blocks_forms_one_component(spark):
    angles = np.random.default_rng(18).permutation(120) * 0.02
    chain = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, DIMENSIONS - 2)]
    ).astype(np.float32)
    edges = build_similarity_edges(
        table(spark, dict(enumerate(chain))), math.cos(0.03), 40 * DIMENSIONS
    )
    assert rows_of(connected_components(edges)) == [(key, 0) for key in range(1, 120)]


def test_single_target_block_is_not_replicated_per_query_block(spark):
    queries = make_random_vectors(spark, 1, 20_000)
    targets = make_random_vectors(spark, 2, 20_000)
    vector_bytes = 2 * 20_000 * 64 * 4
    assert (
        measure_shuffle_bytes(spark, lambda: nearest(queries, targets, 3).toArrow())
        < 2 * vector_bytes
    )


def test_nearest_is_exact_with_one_target_block_and_many_query_blocks(spark):
    queries = odd_vectors(1, 300)
    targets = odd_vectors(2, 60)
    result = nearest(table(spark, queries), table(spark, targets), 3, MANY_TILES)
    assert rows_of(result) == brute_force_nearest(queries, targets, 3)


def test_new_entities_are_not_replicated_per_record_block(spark):
    records = make_random_vectors(spark, 1, 20_000)
    entities = make_random_vectors(spark, 2, 20_000)
    candidates = materialize(
        generate_candidates(records, entities.filter("id < 100")), "candidates"
    )

    def get_updated_candidates():
        return update_candidates(
            candidates, records, entities.filter("id >= 100")
        ).drop("previous_rank")

    vector_bytes = 2 * 20_000 * 64 * 4
    assert (
        measure_shuffle_bytes(spark, lambda: get_updated_candidates().toArrow())
        < 2.5 * vector_bytes
    )
    assert rows_of(get_updated_candidates()) == rows_of(
        generate_candidates(records, entities)
    )


@pytest.mark.parametrize(
    ("make_targets", "block_numbers"),
    [
        (odd_vectors, ONE_TILE),
        (odd_vectors, MANY_TILES),
        (clustered_vectors, MANY_TILES),
    ],
)
def test_min_score_excludes_only_neighbours_below_threshold(
    spark, make_targets, block_numbers
):
    queries = odd_vectors(1, 120)
    targets = make_targets(2, 560)
    neighbours = brute_force_nearest(queries, targets, 2)
    min_score = float(sorted(row[-1] for row in neighbours)[-60])
    result = nearest(
        table(spark, queries), table(spark, targets), 2, block_numbers, min_score
    )
    assert (
        rows_of(result)
        == [row for row in neighbours if row[-1] >= min_score]
        != neighbours
    )


def test_full_stored_block_is_loaded_in_chunks(spark):
    def measure_chunks(_, blocks):
        for chunk in blocks:
            yield pa.record_batch(
                {"id_sum": [int(chunk.ids.sum())], "held": [chunk.vectors.nbytes]}
            )

    n_rows = tiles.ELEMENTS_PER_BLOCK // 64
    vectors = spark.range(n_rows).selectExpr(
        "id + 1 AS id", "array_repeat(float(id), 64) AS vector"
    )
    stored_blocks = tiles.store_blocks(tiles.hash_partition_blocks(vectors, 1))
    chunk_stats = tiles.map_stored_tiles(
        vectors.filter("id = 1"),
        1,
        n_rows,
        stored_blocks,
        measure_chunks,
        "id_sum bigint, held bigint",
    )
    id_sum, n_bytes = chunk_stats.selectExpr("sum(id_sum)", "max(held)").first()
    assert id_sum == math.comb(n_rows + 1, 2) and n_bytes <= 8 * 2**20


def test_top_k_kernel_bounds_peak_memory_and_output_batch_size():
    rng = np.random.default_rng(17)
    n_queries = 40_000
    k = 10
    queries, targets = (
        rng.normal(size=(n_rows, 64)).astype(np.float32) for n_rows in (n_queries, 2048)
    )
    query_block = make_block(queries, np.arange(n_queries))
    id_chunks = np.split(np.arange(len(targets)), 2)
    tracemalloc.start()
    try:
        batch_sizes = [
            len(batch)
            for batch in make_exact_top_k_kernel(k)(
                query_block, (make_block(targets, ids) for ids in id_chunks)
            )
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    top_k_bytes = n_queries * k * 16
    assert (
        sum(batch_sizes) == n_queries * k
        and max(batch_sizes) < 20_000
        and peak_bytes < 3 * top_k_bytes
    )


def test_pairs_of_large_duplicate_group_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    attributes = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("A", None),
        ("a ", None),
        (None, None),
    ]
    result = []
    rows = [
        (key, vector, *attributes[key % len(attributes)])
        for key, vector in make_near_duplicate_vectors(400).items()
    ]
    entities = create_df(
        spark, rows, "id bigint, vector array<float>, name string, city string"
    )
    entities = entities.selectExpr("id", "vector", "struct(name, city) AS attributes")
    n_bytes = measure_shuffle_bytes(
        spark,
        lambda: result.extend(
            rows_of(find_duplicate_pairs(entities).drop("similarity_score"))
        ),
    )
    assert result == [
        (low, high, (high - low) % len(attributes) == 0)
        for low in range(400)
        for high in range(low + 1, 400)
    ]
    assert n_bytes < 400 * 250


def test_labels_are_compared_across_blocks(spark):
    labelled_df = table(spark, odd_vectors(3, 200)).selectExpr(
        "*", "binary(string(pmod(id, 3))) AS kind"
    )
    pairs = rows_of(find_similar_pairs(labelled_df, 0.85, MANY_TILES, label="kind"))
    assert pairs and all(
        is_same == ((high - low) % 3 == 0) for low, high, _, is_same in pairs
    )


def test_multi_block_search_shuffles_vectors_once_and_never_shuffles_results(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries = make_random_vectors(spark, 1, 3200)
    targets = make_random_vectors(spark, 2, 3200)
    result = []
    n_bytes = measure_shuffle_bytes(
        spark, lambda: result.extend(rows_of(nearest(queries, targets, 10, 400 * 64)))
    )
    vector_bytes = 2 * 3200 * 64 * 4
    assert result == rows_of(nearest(queries, targets, 10))
    assert n_bytes < 1.2 * vector_bytes


def test_candidate_update_shuffle_per_row_is_stable_when_new_entities_exceed_one_block(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    block_rows = tiles.ELEMENTS_PER_BLOCK // 64
    records = make_random_vectors(spark, 1, 20_000)
    entities = make_random_vectors(spark, 2, block_rows + 200)
    candidates = materialize(
        generate_candidates(records, entities.filter("id < 100")), "candidates"
    )

    def measure_update_shuffle(first_new_id: int) -> int:
        new_entities = entities.filter(f"id >= {first_new_id}")
        return measure_shuffle_bytes(
            spark,
            lambda: update_candidates(candidates, records, new_entities).toArrow(),
        )

    assert measure_update_shuffle(100) < 1.1 * measure_update_shuffle(300)


def test_single_pass_search_is_exact_when_queries_use_all_cores(spark):
    queries = odd_vectors(1, 600)
    targets = odd_vectors(2, 300)
    inputs = [table(spark, side) for side in (queries, targets)]
    expected = brute_force_nearest(queries, targets, 3)
    assert rows_of(nearest(*inputs, 3, MANY_TILES)) == expected
    single_cell_inputs = (side.selectExpr("*", "array(0) AS cells") for side in inputs)
    assert rows_of(nearest_in_cells(*single_cell_inputs, 3, MANY_TILES)) == expected


def test_large_partition_is_stored_as_one_file_per_bounded_block(spark):
    vectors = spark.range(25_000, numPartitions=1).selectExpr(
        "id", "array(float(id), 1F) AS vector"
    )
    stored_blocks = tiles.materialize_blocks_without_shuffle(vectors, 25_000, 7000)
    assert rows_of(stored_blocks, "stripe", "n_rows") == [
        (0, 7000),
        (1, 7000),
        (2, 7000),
        (3, 4000),
    ]
    assert len(stored_blocks.inputFiles()) == 4
    assert rows_of(tiles.stored_rows(stored_blocks, vectors.schema)) == rows_of(vectors)


@pytest.mark.parametrize("n_targets", [60, 300])
def test_search_scans_each_input_once_for_sizing_and_once_for_scoring(spark, n_targets):
    queries = odd_vectors(1, 200)
    targets = odd_vectors(2, n_targets)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = (
        table(spark, side).mapInArrow(count_rows, "id bigint, vector array<float>")
        for side in (queries, targets)
    )
    assert rows_of(nearest(*inputs, 3, MANY_TILES)) == brute_force_nearest(
        queries, targets, 3
    )
    assert rows_read.value == 2 * (len(queries) + len(targets))


def test_single_block_exact_index_is_not_rematerialized_on_search(spark, monkeypatch):
    queries = odd_vectors(1, 200)
    targets = odd_vectors(2, 60)
    index = ExactSearchIndex(table(spark, targets), 3, MANY_TILES)
    monkeypatch.delattr("millrace.operators.tiles.store_blocks")
    assert rows_of(index.nearest(table(spark, queries))) == brute_force_nearest(
        queries, targets, 3
    )


@pytest.mark.parametrize("n_surplus_copies", [0, 9])
def test_generate_candidates_keeps_duplicate_ids_and_drops_invalid_vectors(
    spark, n_surplus_copies
):
    invalid_rows = [(90, None), (91, []), (92, [1, None]), (93, [1, math.nan])]
    records = [(key, [1, 0]) for key in (1, 1, 2, 3, 4, 5)]
    entities = [
        (7, [2, 0]),
        (7, [2, 0]),
        (6, [0, 1]),
        *((8 + i, [2, 0]) for i in range(1 + n_surplus_copies)),
    ]
    inputs = (
        create_df(spark, side + invalid_rows, "id bigint, vector array<float>")
        for side in (records, entities)
    )
    result = generate_candidates(*inputs, search=partial(nearest, block_numbers=8))
    expected = [
        (key, rank, entity, 1.0)
        for key, _ in records
        for rank, entity in enumerate([7, 7, 8], 1)
    ]
    assert rows_of(result) == sorted(expected)


def make_noisy_matches() -> tuple[np.ndarray, np.ndarray]:
    """Return queries and evenly distributed targets, where each query scores about 0.8 against one target."""
    rng = np.random.default_rng(19)
    targets = rng.normal(size=(6000, 64)).astype(np.float32)
    return targets[::3] + rng.normal(0, 0.75, (2000, 64)).astype(np.float32), targets


def assert_exact_with_threshold(
    least_score: float, queries: np.ndarray, targets: np.ndarray, k: int
) -> None:
    """Assert that thresholded top-k search is exact with targets in two blocks and every target ID appearing twice."""
    query_block, target_block = (
        make_block(side, np.arange(len(side))) for side in (queries, targets)
    )
    target_chunks = [
        target_block._replace(ids=target_block.ids // 2).take(
            target_block.ids[start::2]
        )
        for start in (1, 0)
    ]
    result = pa.Table.from_batches(
        make_exact_top_k_kernel(k, least_score)(query_block, target_chunks)
    )
    expected = [
        (query_id, rank, column // 2, scores[column])
        for query_id, scores in enumerate(
            (query_block.vectors @ target_block.vectors.T).round(6)
        )
        for rank, column in enumerate(np.argsort(-scores, kind="stable")[:k], 1)
        if scores[column] >= least_score
    ]
    assert list(zip(*result.to_pydict().values())) == expected


def test_high_min_score_reduces_multiplications_by_a_third(monkeypatch):
    (queries, targets), original_run_peaks, multiplications = (
        make_noisy_matches(),
        similarity._run_peaks,
        [],
    )

    def spy_run_peaks(query_batch, target_chunks):
        multiplications.append(len(query_batch) * target_chunks.size)
        return original_run_peaks(query_batch, target_chunks)

    monkeypatch.setattr(similarity, "_run_peaks", spy_run_peaks)
    assert_exact_with_threshold(0.8, queries, targets[:4096], 1)
    assert 0 < sum(multiplications) < 2 / 3 * len(queries) * targets[:4096].size


@pytest.mark.parametrize(
    ("k", "least_score"), [(1, 0.8), (3, 0.8), (3, 1.0), (3, -math.inf)]
)
@pytest.mark.parametrize("decay", [1, 0.9, 0.2])
def test_axis_bound_pruning_is_exact_with_duplicates_zero_vectors_and_repeated_ids(
    k, least_score, decay
):
    (queries, targets), rng = make_noisy_matches(), np.random.default_rng(20)
    for side in (queries, targets):
        side[::5] = rng.normal(1, 0.003, side[::5].shape)
        side[1::50] = 0
    targets[2::6], queries[2::7] = targets[3::6], 4 * targets[2 : len(queries) : 7]
    weights = np.float32(decay ** np.arange(64))
    assert_exact_with_threshold(least_score, queries * weights, targets * weights, k)
