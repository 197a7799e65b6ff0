"""Exact cosine similarity search between tables of `(id, vector)`, processed tile by tile.

Within a tile, vectors are deduplicated and target cells are pruned by their score bounds. The remaining pairs are
prefiltered in single precision, which is several times faster. Any pair within the filter's worst-case error of
qualifying is rescored in double precision, so there are no false negatives. Sparse queries use a cheaper filter that
sums an upper bound over their nonzero dimensions, and are scored on those dimensions only. Dense queries with a high
score threshold are prefiltered by projecting onto a few principal axes.

For uniformly distributed high-dimensional vectors, exact search still costs one multiplication per pair and dimension.
If that is too expensive, use `approximate_nearest` to narrow the search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.functions.vectors import SCORE_DECIMALS
from millrace.operators import tiles
from millrace.operators.axis_bounds import select_projection_axes, project_with_residual
from millrace.operators.cell_bounds import CellBounds
from millrace.operators.sparse_bounds import SparseQueries, quantize_by_dimension
from millrace.operators.tiles import ELEMENTS_PER_BLOCK, VectorBlock, TileKernel
from millrace.session import get_parallelism


class ScoredPairs(NamedTuple):
    """Scored query-target pairs that are the initial candidates for their queries in a target block."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray


# Each batch is either query rows with the target rows to score them against, or pairs that are already scored.
CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray] | ScoredPairs]
# Builds a target block filter from the queries, k and each query's k-th score, which rises as candidates are scored.
CandidateFilter = Callable[
    [VectorBlock, int, np.ndarray], Callable[[VectorBlock], CandidateBatches]
]

_SCORE_SCALE = 10.0**SCORE_DECIMALS
_MAX_BLOCK_ROWS = 2.0**32
# A patch is the submatrix of a tile that is scored at once, sized to fit the CPU cache.
_PATCH_ROWS, _PATCH_COLUMNS = 256, 512
# The filter accepts or rejects targets in runs of this length, for batches of this many queries.
_RUN_LENGTH = 16
# Stride between a run's targets within a patch, which makes the per-run maximum cheap to compute.
_RUNS_PER_PATCH = _PATCH_COLUMNS // _RUN_LENGTH
# Pairs that pass the sparse filter are buffered until there are this many to score.
_PAIR_SCORING_THRESHOLD = 2**13
# Above this many candidate runs per query (e.g. near-duplicates), matrix products are faster than pairwise scoring.
_MAX_SINGLE_RUNS = 32
_RESULT_BATCH_SIZE = 2**14


def neighbours_schema(queries: DataFrame, targets: DataFrame) -> str:
    """Return the DDL schema of a search result, preserving the input id types."""
    query_id_type, target_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, targets)
    )
    return f"query_id {query_id_type}, rank int, target_id {target_id_type}, similarity_score double"


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _score_tolerance(vectors: np.ndarray) -> float:
    """Return the maximum error that single precision and rounding can add to the difference of two scores."""
    return (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps) + 1 / _SCORE_SCALE


def _kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    return (
        np.partition(scores, -k, axis=1)[:, -k]
        if scores.shape[1] >= k
        else np.full(len(scores), -np.inf)
    )


def screened_in_full(
    query_rows: np.ndarray,
    queries: np.ndarray,
    columns: np.ndarray,
    targets: np.ndarray,
    k: int,
    to_beat: np.ndarray,
) -> CandidateBatches:
    """Yield candidates by brute-force scoring of all pairs of the single-precision `queries` and `targets`."""
    tolerance = _score_tolerance(targets)
    for rows, vectors in zip(
        _iter_chunks(query_rows, _PATCH_ROWS), _iter_chunks(queries, _PATCH_ROWS)
    ):
        scores = vectors @ targets.T
        for chunk in _iter_chunks(
            np.flatnonzero(
                scores.max(axis=1, initial=-np.inf) >= to_beat[rows] - tolerance
            ),
            2 * _RUN_LENGTH,
        ):
            min_scores = (
                np.maximum(to_beat[rows[chunk]], _kth_largest(scores[chunk], k))
                - tolerance
            )
            yield rows[chunk], columns[
                (scores[chunk] >= min_scores[:, None]).any(axis=0)
            ]


def _run_peaks(queries: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """Return the maximum score of each target run in `patches`, with one column per query."""
    run_maxima = np.empty((len(patches), _RUNS_PER_PATCH * len(queries)), np.float32)
    scores = np.empty((_PATCH_COLUMNS, len(queries)), np.float32)
    queries_transposed = np.ascontiguousarray(queries.T)
    for targets, patch_run_maxima in zip(patches, run_maxima):
        np.matmul(targets, queries_transposed, out=scores).reshape(_RUN_LENGTH, -1).max(
            axis=0, out=patch_run_maxima
        )
    return run_maxima.reshape(-1, len(queries))


def _get_run_indices(runs: np.ndarray) -> np.ndarray:
    """Return the target indices of the given runs, with one row per run."""
    starts = runs // _RUNS_PER_PATCH * _PATCH_COLUMNS + runs % _RUNS_PER_PATCH
    return starts[:, None] + _RUNS_PER_PATCH * np.arange(_RUN_LENGTH)


def _find_candidate_runs(
    queries: np.ndarray, targets: np.ndarray, min_scores: np.ndarray
) -> np.ndarray | None:
    """Return a mask of runs that reach each query's minimum score, or None if too many do to score individually."""
    is_candidate = (
        _run_peaks(queries, targets.reshape(-1, _PATCH_COLUMNS, targets.shape[1]))
        >= min_scores
    )
    return (
        is_candidate
        if np.count_nonzero(is_candidate) <= is_candidate.size // _RUNS_PER_PATCH
        else None
    )


def _screened(
    left: VectorBlock,
    query_rows: np.ndarray,
    right: VectorBlock,
    k: int,
    to_beat: np.ndarray,
) -> CandidateBatches:
    """Yield candidates for `query_rows`, pruning runs below `to_beat` or `k` other runs by more than the tolerance."""
    bounds = CellBounds(right.vectors.astype(np.float32))
    tolerance = _score_tolerance(right.vectors)
    axes = select_projection_axes(left.vectors, query_rows, to_beat, bounds.vectors)
    projected_targets = (
        None if axes is None else project_with_residual(bounds.vectors, axes)
    )
    query_cells = [
        bounds.homes(left.vectors[rows].astype(np.float32))
        for rows in _iter_chunks(query_rows, _PATCH_ROWS)
    ]
    for rows in _iter_chunks(
        query_rows[np.argsort(np.concatenate(query_cells))], _PATCH_ROWS
    ):
        queries = left.vectors[rows].astype(np.float32)
        min_scores = (
            np.maximum(to_beat[rows], bounds.sure_scores(queries, k)) - tolerance
        )
        target_rows = bounds.within_reach(queries, min_scores)
        target_selector = (
            slice(None) if len(target_rows) == len(right.ids) else target_rows
        )
        targets = bounds.vectors[target_selector]
        is_candidate = None
        if n_in_runs := len(targets) // _PATCH_COLUMNS * _PATCH_COLUMNS:
            if axes is not None and 2 * len(target_rows) > len(right.ids):
                is_candidate = _find_candidate_runs(
                    project_with_residual(queries, axes),
                    projected_targets[target_selector][:n_in_runs],
                    min_scores,
                )
            if is_candidate is None:
                run_maxima = _run_peaks(
                    queries,
                    targets[:n_in_runs].reshape(-1, _PATCH_COLUMNS, targets.shape[1]),
                )
                group_maxima = np.column_stack(
                    [
                        group.max(axis=0)
                        for group in np.array_split(
                            run_maxima, min(len(run_maxima), 8 * k)
                        )
                    ]
                )
                min_scores = np.maximum(
                    min_scores, _kth_largest(group_maxima, k).astype(float) - tolerance
                )
                is_candidate = run_maxima >= min_scores
            runs, query_indices = np.divmod(
                _sparse_flatnonzero(is_candidate), len(rows)
            )
            exceeds_run_limit = (
                np.bincount(query_indices, minlength=len(rows)) > _MAX_SINGLE_RUNS
            )
            scored_batches = []
            for chunk in _iter_chunks(
                np.flatnonzero(~exceeds_run_limit[query_indices]), _PATCH_ROWS
            ):
                target_indices = _get_run_indices(runs[chunk])
                chunk_query_indices = query_indices[chunk]
                i, j = np.nonzero(
                    (targets[target_indices] @ queries[chunk_query_indices, :, None])[
                        :, :, 0
                    ]
                    >= min_scores[chunk_query_indices, None]
                )
                left_rows = rows[chunk_query_indices[i]]
                right_rows = target_rows[target_indices[i, j]]
                scored_batches.append(
                    (
                        left_rows,
                        right_rows,
                        np.einsum(
                            "ij,ij->i",
                            left.vectors[left_rows],
                            right.vectors[right_rows],
                        ),
                    )
                )
            if scored_batches:
                yield ScoredPairs(*map(np.concatenate, zip(*scored_batches)))
            for chunk in _iter_chunks(np.flatnonzero(exceeds_run_limit), _RUN_LENGTH):
                target_indices = _get_run_indices(
                    np.flatnonzero(is_candidate.take(chunk, axis=1).any(axis=1))
                ).ravel()
                yield from screened_in_full(
                    rows[chunk],
                    queries[chunk],
                    target_rows[target_indices],
                    targets[target_indices],
                    k,
                    to_beat,
                )
        yield from screened_in_full(
            rows, queries, target_rows[n_in_runs:], targets[n_in_runs:], k, to_beat
        )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Equivalent to `np.flatnonzero`, but faster for a very sparse mask."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] * 8 + (bit_indices & 7)


def _kth_score_lower_bounds(
    queries: SparseQueries,
    rows: np.ndarray,
    sums: np.ndarray,
    right: VectorBlock,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each sparse query's k-th best score by scoring targets with high `sums`."""
    n_groups = min(len(right.ids), 4 * k)
    group_size = len(right.ids) // n_groups
    best_offsets = (
        sums[:, : n_groups * group_size].reshape(len(rows), n_groups, -1).argmax(axis=2)
    )
    scores = queries.scores(
        rows.repeat(n_groups),
        (best_offsets + group_size * np.arange(n_groups)).ravel(),
        right.vectors,
    )
    return _kth_largest(scores.reshape(-1, n_groups), k)


def _find_sparse_candidates(
    queries: SparseQueries, right: VectorBlock, k: int, to_beat: np.ndarray
) -> CandidateBatches:
    """Yield candidates for sparse queries, seeding missing thresholds from targets with high upper bounds."""
    levels = quantize_by_dimension(right.vectors)
    tolerance = _score_tolerance(right.vectors)
    all_min_sums = queries.sums_needed(queries.rows, to_beat[queries.rows] - tolerance)
    pending_pairs, n_pending = [], 0
    for start in range(0, len(queries.rows), _RUN_LENGTH):
        rows = queries.rows[start : start + _RUN_LENGTH]
        min_sums = all_min_sums[start : start + _RUN_LENGTH]
        sums = queries.sums(rows, levels)
        if not min_sums.all():
            min_scores = np.maximum(
                to_beat[rows], _kth_score_lower_bounds(queries, rows, sums, right, k)
            )
            min_sums = queries.sums_needed(rows, min_scores - tolerance)
        pending_pairs.append(
            _sparse_flatnonzero(sums >= min_sums[:, None]) + start * len(right.ids)
        )
        n_pending += len(pending_pairs[-1])
        if n_pending >= _PAIR_SCORING_THRESHOLD or start + _RUN_LENGTH >= len(
            queries.rows
        ):
            query_indices, columns = np.divmod(
                np.concatenate(pending_pairs), len(right.ids)
            )
            rows = queries.rows[query_indices]
            pending_pairs = []
            n_pending = 0
            scores = queries.scores(rows, columns, right.vectors)
            is_candidate = scores >= to_beat[rows] - tolerance
            yield ScoredPairs(
                rows[is_candidate], columns[is_candidate], scores[is_candidate]
            )


def _build_exact_filter(
    left: VectorBlock, k: int, to_beat: np.ndarray
) -> Callable[[VectorBlock], CandidateBatches]:
    is_nonzero = left.vectors.any(axis=1)
    sparse = SparseQueries(left.vectors)
    dense_rows = np.flatnonzero(is_nonzero & ~sparse.is_sparse)

    def find_candidates(right: VectorBlock) -> CandidateBatches:
        # A zero vector scores the same against every target, and ties are broken by lowest id.
        yield np.flatnonzero(~is_nonzero), np.arange(min(k, len(right.ids)))
        if len(sparse.rows):
            yield from _find_sparse_candidates(sparse, right, k, to_beat)
        # Computing cell bounds costs as much as scoring one patch of queries.
        if len(dense_rows) > _PATCH_ROWS:
            yield from _screened(left, dense_rows, right, k, to_beat)
        elif len(dense_rows):
            queries = left.vectors[dense_rows].astype(np.float32)
            targets = right.vectors.astype(np.float32)
            yield from screened_in_full(
                dense_rows, queries, np.arange(len(targets)), targets, k, to_beat
            )

    return find_candidates


def _find_first_occurrences(block: VectorBlock) -> np.ndarray:
    """Map each row to the first row with the same vector and cells. Only rows that share a checksum are compared."""
    factors = np.random.default_rng(0).integers(
        2**64, size=2 * block.vectors.shape[1], dtype=np.uint64
    )
    checksums = np.einsum("ij,j->i", block.vectors.view(np.uint32), factors)
    _, group_ids, group_sizes = np.unique(
        checksums, return_inverse=True, return_counts=True
    )
    first_rows = np.arange(len(group_ids))
    possible_duplicates = np.flatnonzero(group_sizes[group_ids] > 1)
    first_row_by_key: dict[tuple, int] = {}
    for row, cells in zip(
        possible_duplicates, block.cells.take(possible_duplicates).to_pylist()
    ):
        first_rows[row] = first_row_by_key.setdefault(
            (block.vectors[row].tobytes(), *cells), row
        )
    return first_rows


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `groups` must be sorted ascending."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _limit_duplicates(block: VectorBlock, k: int) -> VectorBlock:
    """Keep the `k` lowest ids among rows with the same vector and cells, as later duplicates cannot be in a top `k`."""
    first_rows = _find_first_occurrences(block)
    order = np.argsort(first_rows, kind="stable")
    return block.take(np.sort(order[_rank_within_groups(first_rows[order]) < k]))


def _consider(
    top_keys: np.ndarray, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
) -> None:
    """Update `top_keys`, each query's highest sort keys, in place from a matrix of `scores`.

    A sort key losslessly encodes a rounded score and a target row index in one number. Higher keys rank first.
    """
    can_improve = np.rint(
        scores.max(axis=1) * _SCORE_SCALE
    ) * _MAX_BLOCK_ROWS > top_keys[rows].min(axis=1)
    current_keys = top_keys[rows[can_improve]]
    new_keys = np.rint(scores[can_improve] * _SCORE_SCALE) * _MAX_BLOCK_ROWS - columns
    for key in current_keys.T:
        new_keys[new_keys == key[:, None]] = -np.inf
    sort_keys = np.concatenate([current_keys, new_keys], axis=1)
    top_keys[rows[can_improve]] = np.partition(sort_keys, len(columns), axis=1)[
        :, len(columns) :
    ]


def _init_top_k(top_keys: np.ndarray, pairs: ScoredPairs) -> None:
    """Initialize `top_keys` for the queries in `pairs`, which must have no earlier candidates in this block."""
    sort_keys = np.rint(pairs.scores * _SCORE_SCALE) * _MAX_BLOCK_ROWS - pairs.columns
    order = np.lexsort((-sort_keys, pairs.rows))
    ranks = _rank_within_groups(pairs.rows[order])
    is_top_k = ranks < top_keys.shape[1]
    top_keys[pairs.rows[order[is_top_k]], ranks[is_top_k]] = sort_keys[order[is_top_k]]


def _select_top_candidates(
    left: VectorBlock,
    right: VectorBlock,
    candidate_batches: CandidateBatches,
    k: int,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Return the sort keys of each query's top `k` candidates, tightening the `to_beat` thresholds in place."""
    top_keys = np.full((len(left.ids), k), -np.inf)
    for batch in candidate_batches:
        query_rows, target_rows = batch[:2]
        if isinstance(batch, ScoredPairs):
            _init_top_k(top_keys, batch)
        else:
            for columns in _iter_chunks(target_rows, _PATCH_COLUMNS):
                targets = right.vectors[columns].T
                for rows in _iter_chunks(query_rows, _PATCH_ROWS):
                    _consider(top_keys, rows, columns, left.vectors[rows] @ targets)
        kth_scores = (
            np.ceil(top_keys[query_rows].min(axis=1) / _MAX_BLOCK_ROWS) / _SCORE_SCALE
        )
        to_beat[query_rows] = np.maximum(to_beat[query_rows], kth_scores)
    return top_keys


def _ids_to_arrow(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.string() if ids.dtype == object else None)


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, top_keys: np.ndarray, target_ids: np.ndarray
) -> None:
    """Merge `top_keys` into each query's running top-k `scores` and `ids` in place, keeping them in rank order."""
    k = top_keys.shape[1]
    for rows in _iter_chunks(
        np.flatnonzero(top_keys.max(axis=1) > -np.inf), max(1, _RESULT_BATCH_SIZE // k)
    ):
        sort_keys = top_keys[rows]
        scaled_scores = np.ceil(sort_keys / _MAX_BLOCK_ROWS)
        columns = np.zeros(sort_keys.shape, int)
        is_filled = sort_keys > -np.inf
        columns[is_filled] = (
            scaled_scores[is_filled] * _MAX_BLOCK_ROWS - sort_keys[is_filled]
        )
        all_scores = np.hstack(
            [scores[rows], scaled_scores / _SCORE_SCALE + 0.0]
        ).ravel()
        all_ids = np.hstack([ids[rows], target_ids[columns]]).ravel()
        candidates = pa.table(
            {
                "row": rows.repeat(2 * k),
                "score": all_scores,
                "id": _ids_to_arrow(all_ids),
            }
        )
        order = pc.sort_indices(
            candidates,
            [("row", "ascending"), ("score", "descending"), ("id", "ascending")],
        )
        top_indices = order.to_numpy().reshape(len(rows), -1)[:, :k]
        scores[rows], ids[rows] = all_scores[top_indices], all_ids[top_indices]


def make_top_k_kernel(
    k: int, candidate_filter: CandidateFilter, least_score: float = -math.inf
) -> TileKernel:
    """Build a kernel that yields each query's top `k` targets passing `candidate_filter`, as `neighbours_schema` rows.

    Targets below `least_score` are omitted. The running top k is updated in place, and merged and emitted in small batches.
    """

    def find_top_k(
        queries: VectorBlock, blocks: Iterable[VectorBlock]
    ) -> Iterator[pa.RecordBatch]:
        unique_rows, inverse_indices = np.unique(
            _find_first_occurrences(queries), return_inverse=True
        )
        left = queries.take(unique_rows)
        to_beat = np.full(len(unique_rows), float(least_score))
        scores = np.full((len(unique_rows), k), -np.inf)
        ids = None
        find_candidates = candidate_filter(left, k, to_beat)
        for right in blocks:
            right = _limit_duplicates(right, k)
            ids = np.tile(right.ids[:1], scores.shape) if ids is None else ids
            _merge_top_k(
                scores,
                ids,
                _select_top_candidates(left, right, find_candidates(right), k, to_beat),
                right.ids,
            )
            np.maximum(to_beat, scores[:, -1], out=to_beat)
        is_match = (scores > -np.inf) & (scores >= least_score)
        for query_rows in _iter_chunks(
            np.flatnonzero(is_match[inverse_indices, 0]),
            max(1, _RESULT_BATCH_SIZE // k),
        ):
            rows, ranks = np.nonzero(is_match[inverse_indices[query_rows]])
            result_indices = inverse_indices[query_rows[rows]], ranks
            yield pa.record_batch(
                {
                    "query_id": _ids_to_arrow(queries.ids[query_rows[rows]]),
                    "rank": (ranks + 1).astype(np.int32),
                    "target_id": _ids_to_arrow(ids[result_indices]),
                    "similarity_score": scores[result_indices],
                }
            )

    return find_top_k


def keep_best(
    candidates: DataFrame, k: int, query: str = "query_id", target: str = "target_id"
) -> DataFrame:
    """Re-rank each query's candidates and keep the top `k`. Tasks keep only their local top `k` before the shuffle."""
    window = Window.partitionBy(query).orderBy(F.desc("similarity_score"), target)
    return candidates.withColumn("rank", F.dense_rank().over(window)).filter(
        F.col("rank") <= k
    )


def make_exact_top_k_kernel(k: int, least_score: float = -math.inf) -> TileKernel:
    return make_top_k_kernel(k, _build_exact_filter, least_score)


def find_nearest_in_block(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    n_queries: int,
    n_targets: int,
    block_rows: int,
    least_score: float = -math.inf,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Find each query's `k` nearest neighbours scoring at least `least_score` among at most `block_rows` targets.

    The targets are materialized once, unless replicating them to every query block totals at most one block of rows.
    If they are already materialized, pass their blocks as `stored`.
    """
    query_blocks, _ = tiles.choose_grid_shape(
        n_queries, block_rows, block_rows, get_parallelism(queries.sparkSession)
    )
    kernel = make_exact_top_k_kernel(k, least_score)
    schema = neighbours_schema(queries, targets)
    if query_blocks > 1 and query_blocks * n_targets > block_rows:
        if stored is None:
            stored = tiles.store_blocks(tiles.hash_partition_blocks(targets, 1))
        return tiles.map_query_blocks(queries, query_blocks, stored, kernel, schema)
    grid = {
        "first_tile": F.lit(0),
        "query_blocks": F.lit(query_blocks),
        "target_blocks": F.lit(1),
    }
    return tiles.map_grid_tiles(
        queries.withColumns(grid),
        targets.withColumns(grid),
        query_blocks,
        kernel,
        schema,
    )


def _iter_matching_pairs(
    left: VectorBlock, right: VectorBlock, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the left rows, right rows and scores of pairs scoring at least `threshold`, one patch at a time."""
    scaled_cutoff = math.ceil(round(threshold * _SCORE_SCALE, 3))
    filter_cutoff = threshold - _score_tolerance(right.vectors)
    all_queries = left.vectors.astype(np.float32)
    bounds = CellBounds(right.vectors.astype(np.float32))
    rows_by_cell = np.argsort(bounds.homes(all_queries))
    sort_positions = np.argsort(rows_by_cell)
    for rows in _iter_chunks(rows_by_cell, _PATCH_ROWS):
        queries = all_queries[rows]
        target_rows = bounds.within_reach(queries, filter_cutoff)
        if left is right:
            target_rows = target_rows[
                sort_positions[target_rows] > sort_positions[rows[0]]
            ]
        for chunk in _iter_chunks(target_rows, _PATCH_COLUMNS):
            columns = chunk[
                (queries @ bounds.vectors[chunk].T).max(axis=0) >= filter_cutoff
            ]
            if len(columns):
                scores = np.rint(
                    left.vectors[rows] * _SCORE_SCALE @ right.vectors[columns].T
                )
                is_new_pair = (
                    sort_positions[rows, None] < sort_positions[columns]
                    if left is right
                    else True
                )
                i, j = np.nonzero((scores >= scaled_cutoff) & is_new_pair)
                yield rows[i], columns[j], scores[i, j] / _SCORE_SCALE


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    block_numbers: int = ELEMENTS_PER_BLOCK,
    label: str | None = None,
) -> DataFrame:
    """Return `low_id`, `high_id` and `similarity_score` for every pair scoring at least `threshold`.

    A group of n duplicates produces n(n-1)/2 rows. To find the groups themselves, use `build_similarity_edges`.
    `label` names a column of short values to carry along with the vectors. If set, a `same_label` column indicates
    whether the pair's labels are equal, which avoids a join on the output.
    """

    def find_pairs(
        left: VectorBlock, blocks: Iterable[VectorBlock]
    ) -> Iterator[pa.RecordBatch]:
        for right in blocks:
            for rows, columns, scores in _iter_matching_pairs(left, right, threshold):
                low_ids, high_ids = np.sort(
                    [left.ids[rows], right.ids[columns]], axis=0
                )
                matches = {
                    "low_id": low_ids,
                    "high_id": high_ids,
                    "similarity_score": scores,
                }
                if label:
                    matches["same_label"] = pc.equal(
                        left.cells.take(rows).flatten(),
                        right.cells.take(columns).flatten(),
                    )
                yield pa.record_batch(matches)

    schema = "low_id bigint, high_id bigint, similarity_score double"
    cells_sql = tiles.EMPTY_CELLS_SQL
    if label:
        schema = f"{schema}, same_label boolean"
        cells_sql = f"array({quote_name(label)})"
    return tiles.map_self_join_tiles(
        vectors, block_numbers, find_pairs, schema, cells_sql
    )


def _union_components(
    roots: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Merge the components of each row pair (union-find). `roots` maps each row to the first row of its component."""
    while (is_disjoint := roots[left_rows] != roots[right_rows]).any():
        left_rows = left_rows[is_disjoint]
        right_rows = right_rows[is_disjoint]
        endpoint_roots = roots[left_rows], roots[right_rows]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def _find_canonical_rows(block: VectorBlock) -> np.ndarray:
    """Map each row to the first row with the same vector. Zero vectors are never treated as duplicates."""
    return np.where(
        block.vectors.any(axis=1),
        _find_first_occurrences(block),
        np.arange(len(block.ids)),
    )


def _find_block_components(block: VectorBlock, threshold: float) -> np.ndarray:
    """Map each row to the first row of its connected component within `block`."""
    roots = _find_canonical_rows(block)
    unique_rows = np.unique(roots)
    deduplicated = block.take(unique_rows)
    for rows, columns, _ in _iter_matching_pairs(deduplicated, deduplicated, threshold):
        roots = _union_components(roots, unique_rows[rows], unique_rows[columns])
    return roots


def _find_cross_block_edges(
    left: VectorBlock, right: VectorBlock, threshold: float
) -> np.ndarray:
    """Return the low and high ids of edges connecting two blocks' components, using one representative row for each."""
    ids = np.concatenate([left.ids, right.ids])
    n_left = len(left.ids)
    roots = np.arange(len(ids))
    for rows, columns, _ in _iter_matching_pairs(left, right, threshold):
        roots = _union_components(roots, rows, n_left + columns)
    needs_edge = np.bincount(roots)[roots] > 1
    for block, offset in ((left, 0), (right, n_left)):
        if len(rows := np.flatnonzero(needs_edge[offset : offset + len(block.ids)])):
            local_roots = rows[_find_block_components(block.take(rows), threshold)]
            roots, needs_edge[offset + rows] = (
                _union_components(roots, offset + rows, offset + local_roots),
                local_roots == rows,
            )
    return np.sort([ids[roots[needs_edge]], ids[needs_edge]], axis=0)


def build_similarity_edges(
    vectors: DataFrame, threshold: float, block_numbers: int = ELEMENTS_PER_BLOCK
) -> DataFrame:
    """Return edges (`low_id`, `high_id`) that form the same connected components as `find_similar_pairs`.

    Duplicate vectors link to their first occurrence, and only that one is compared with other vectors. Each row is
    linked once within its block, and a group of near-duplicates adds one edge per block pair, regardless of its size.
    """

    def find_edges(
        left_block: VectorBlock, blocks: Iterable[VectorBlock]
    ) -> Iterator[pa.RecordBatch]:
        deduplicated_left = left_block.take(np.unique(_find_canonical_rows(left_block)))
        for block in blocks:
            if block is left_block:
                low_ids = left_block.ids[_find_block_components(left_block, threshold)]
                high_ids = left_block.ids
            else:
                low_ids, high_ids = _find_cross_block_edges(
                    deduplicated_left,
                    block.take(np.unique(_find_canonical_rows(block))),
                    threshold,
                )
            yield pa.record_batch({"low_id": low_ids, "high_id": high_ids}).filter(
                pa.array(low_ids != high_ids)
            )

    return tiles.map_self_join_tiles(
        vectors, block_numbers, find_edges, "low_id bigint, high_id bigint"
    )
