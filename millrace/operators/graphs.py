"""Iterative graph algorithms on edge lists. Each pass is materialized to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.sizing import repartition_evenly
from millrace.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_folder,
)

_COMPONENT_COL = "_component"


def _get_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high_id").alias(node_col)).agg(
        F.min("low_id").alias("least_id")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a neighbour with a lower id has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high_id, true, low_id, false) AS (id, is_high)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `id` with the minimum id in its connected component (`component`). Edges must have `low_id < high_id`.

    The minimum ids themselves are omitted. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, the number of
    passes is roughly logarithmic in path length, and no node's adjacency list is collected in one place.
    """
    edges_df = materialize(edges_df.select("low_id", "high_id"), "links")
    while not _is_star_forest(edges_df):
        large_star_df = lookup(
            edges_df,
            _get_min_neighbours(edges_df, "low_id"),
            ["low_id"],
            spread_by=["high_id"],
        )
        edges_df = materialize(
            large_star_df.selectExpr(
                "coalesce(least_id, low_id) AS low_id", "high_id"
            ).distinct(),
            "links",
        )
        small_star_df = lookup(
            edges_df,
            _get_min_neighbours(edges_df, "high_id"),
            ["high_id"],
            spread_by=["low_id"],
        )
        small_star_df = small_star_df.selectExpr(
            "least_id AS low_id", "IF(low_id = least_id, high_id, low_id) AS high_id"
        )
        edges_df = materialize(small_star_df.distinct(), "links")
    return edges_df.selectExpr("high_id AS id", "low_id AS component")


def _with_component_labels(
    pairs_df: DataFrame, endpoints: tuple[str, str]
) -> DataFrame:
    """Label each pair with its connected component. Endpoint hash collisions are harmless: they only merge components."""
    left_hash, right_hash = (
        F.xxhash64(F.lit(endpoint), endpoint) for endpoint in endpoints
    )
    edges_df = pairs_df.select(
        F.least(left_hash, right_hash).alias("low_id"),
        F.greatest(left_hash, right_hash).alias("high_id"),
    )
    labels_df = connected_components(edges_df.filter("low_id < high_id")).toDF(
        "_node", _COMPONENT_COL
    )
    labelled_df = lookup(
        pairs_df.withColumn("_node", left_hash),
        labels_df,
        ["_node"],
        spread_by=endpoints,
    )
    return materialize(
        labelled_df.select(
            *pairs_df.columns, F.coalesce(_COMPONENT_COL, "_node").alias(_COMPONENT_COL)
        ),
        "components",
    )


def _run_greedy_pass(
    pairs_df: DataFrame,
    endpoints: tuple[str, str],
    order_by: Sequence[Column | str],
    max_pairs: int,
) -> DataFrame:
    """Run sequential greedy matching within each connected component of up to `max_pairs` pairs, in parallel tasks.

    Across all larger components, only the first `max_pairs` pairs are processed. Later pairs cannot change their outcome.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, matched_nodes = None, set()
        for batch in batches:
            match_mask = []
            for component, pair in zip(
                batch[_COMPONENT_COL].to_pylist(), batch.select(endpoints).to_pylist()
            ):
                if component != current_component:
                    current_component = component
                    matched_nodes = set()
                match_mask.append(matched_nodes.isdisjoint(pair.items()))
                if match_mask[-1]:
                    matched_nodes.update(pair.items())
            yield batch.filter(pa.array(match_mask, pa.bool_())).drop_columns(
                _COMPONENT_COL
            )

    labelled_df = _with_component_labels(pairs_df, endpoints)
    large_components_df = (
        labelled_df.groupBy(_COMPONENT_COL)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > max_pairs)
    )
    sized_df = lookup(
        labelled_df,
        materialize(large_components_df, "large_components"),
        [_COMPONENT_COL],
        spread_by=endpoints,
    )
    candidates_df = sized_df.filter("_size IS NULL").unionByName(
        sized_df.filter("_size IS NOT NULL").orderBy(*order_by).limit(max_pairs)
    )
    return (
        repartition_evenly(candidates_df.drop("_size"), _COMPONENT_COL)
        .sortWithinPartitions(_COMPONENT_COL, *order_by)
        .mapInArrow(match_partition, pairs_df.schema)
    )


def _get_remaining_pairs(
    pairs_df: DataFrame, matches_df: DataFrame, endpoints: tuple[str, str]
) -> tuple[DataFrame, int]:
    """Return the pairs that share no endpoint with a matched pair, along with their count."""
    for endpoint in endpoints:
        matched_nodes_df = matches_df.select(endpoint, F.lit(True).alias("_taken"))
        pairs_df = (
            lookup(pairs_df, matched_nodes_df, [endpoint], spread_by=endpoints)
            .filter("_taken IS NULL")
            .select(pairs_df.columns)
        )
    return materialize_with_count(pairs_df, "open_pairs")


def greedy_matching(
    pairs_df: DataFrame,
    endpoints: tuple[str, str],
    priority: Sequence[Column],
    walked_per_pass: int = 20_000,
) -> DataFrame:
    """Greedily select pairs in ascending `priority` order, matching each endpoint at most once.

    A pair that ranks first at both endpoints is always selected. Each pass selects all such pairs at once and
    drops conflicting pairs, which gives the same result as the sequential algorithm. On a chain, that alone would
    take one pass per edge, so a pass that leaves most pairs unresolved also runs sequential matching on every connected
    component of up to `walked_per_pass` remaining pairs. Across larger components, the first `walked_per_pass` pairs
    are resolved and the rest carry over to the next pass. Passes that halve the remaining pairs skip computing
    components, and together shuffle at most twice as much data as the first pass.
    """
    spark = pairs_df.sparkSession
    best_pair = F.min_by(
        F.struct(*pairs_df.columns), F.struct(*priority, *endpoints)
    ).alias("pair")
    pairs_df, n_remaining = materialize_with_count(pairs_df, "open_pairs")
    output_folder = new_scratch_folder(spark, "matching").make_folder()
    while n_remaining:
        left_best_df, right_best_df = (
            pairs_df.groupBy(endpoint).agg(best_pair).select("pair.*")
            for endpoint in endpoints
        )
        matches_df = materialize(
            left_best_df.join(right_best_df, list(endpoints), "left_semi"),
            "first_at_both",
        )
        n_before = n_remaining
        pairs_df, n_remaining = _get_remaining_pairs(pairs_df, matches_df, endpoints)
        if 2 * n_remaining > n_before:
            sequential_matches_df = materialize(
                _run_greedy_pass(
                    pairs_df, endpoints, [*priority, *endpoints], walked_per_pass
                ),
                "walked",
            )
            pairs_df, n_remaining = _get_remaining_pairs(
                pairs_df, sequential_matches_df, endpoints
            )
            matches_df = matches_df.unionByName(sequential_matches_df)
        matches_df.hint("rebalance").write.mode("append").parquet(output_folder.path)
    return spark.read.schema(pairs_df.schema).parquet(output_folder.path)
