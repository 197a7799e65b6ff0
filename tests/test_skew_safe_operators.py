"""Tests comparing window operators, joins and graph algorithms with reference implementations on skewed data."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.chains import follow_chains
from millrace.operators.clustering import cluster, cluster_whole_keys, key_layout
from millrace.operators.graphs import (
    _run_greedy_pass,
    connected_components,
    greedy_matching,
)
from millrace.operators.joins import build_key_filter, lookup, prefilter_for_join
from millrace.operators.ordered import (
    with_lead,
    with_row_index,
    with_lag,
    with_running_max,
)
from millrace.operators.sizing import (
    fits_broadcast,
    is_broadcastable,
    repartition_if_underutilized,
)
from millrace.storage.scratch import materialize
from tests.support import create_df, max_partition_fraction, rows_of

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 60% of rows have key 7 and some have a null key."""
    columns = [
        "CASE WHEN id % 10 < 6 THEN 7 WHEN id % 97 > 0 THEN pmod(hash(id), 300) END AS key",
        "concat('é\"', md5(string(id))) AS place",
        "timestamp_micros(hash(id, 2) * 10000L + id) AS moment",
        "IF(id % 13 = 0, NULL, hash(id, 1)) AS value",
    ]
    return materialize(spark.range(4000).selectExpr(*columns), "skewed")


@pytest.mark.parametrize("order", ["place", "moment"])
def test_window_operators_match_builtin_window_functions(skewed, order, either_join):
    window = Window.partitionBy("key").orderBy(order)
    cases = [
        (
            with_lag(skewed, ["key"], [order], other="value"),
            F.lag("value").over(window),
        ),
        (
            with_lead(skewed, ["key"], [order], other="value"),
            F.lead("value").over(window),
        ),
        (
            with_running_max(skewed, ["key"], [order], "value", "other"),
            F.max("value").over(window),
        ),
        (
            with_row_index(skewed, [order], "other"),
            F.row_number().over(Window.orderBy(order)) - 1,
        ),
    ]
    for actual, expected in cases:
        assert rows_of(actual) == rows_of(skewed.withColumn("other", expected))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_window_operators_handle_empty_and_tiny_tables(spark, n_rows):
    df = spark.range(n_rows).withColumn("key", F.lit("k"))
    lagged_df = with_lag(df, ["key"], ["id"], other="id")
    assert rows_of(lagged_df, "id", "other") == [(0, None), (1, 0), (2, 1)][:n_rows]
    assert rows_of(with_row_index(df, ["id"], "position"), "position") == [
        (i,) for i in range(n_rows)
    ]


def test_hot_key_is_distributed_across_partitions(spark, skewed, settings):
    settings({**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "string(id) AS name")
    assert (
        max_partition_fraction(with_lag(skewed, ["key"], ["place"], other="value"))
        < 0.35
    )
    assert max_partition_fraction(lookup(skewed, lookup_df, ["key"], ["place"])) < 0.35
    assert max_partition_fraction(cluster(skewed, ["key"])) < 0.35


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_builtin_join(spark, skewed, either_join, how):
    lookup_df = spark.range(5, 200).selectExpr("int(id) AS key", "string(id) AS name")
    assert rows_of(lookup(skewed, lookup_df, ["key"], ["place"], how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 7)"])
def test_lookup_with_key_counts_distributes_hot_key_even_if_null(
    spark, skewed, settings, key
):
    settings({**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = skewed.withColumn("key", F.expr(key))
    lookup_df = spark.range(300).selectExpr("int(id) AS key", "string(id) AS name")
    assert (
        max_partition_fraction(lookup(df, lookup_df, ["key"], ["place"], keys_from=df))
        < 0.35
    )


@pytest.mark.parametrize(("how", "on"), [("left", ["key"]), ("inner", ["key", "kind"])])
def test_lookup_with_key_counts_matches_join_for_null_keys_duplicates_and_empty_input(
    spark, skewed, how, on
):
    df = skewed.selectExpr("key", "place", "string(pmod(value, 2)) AS kind")
    lookup_df = spark.range(10, 400).selectExpr(
        "nullif(id div 3, 9) AS key", "string(id % 2) AS kind", "id AS name"
    )
    lookup_df = lookup_df.select(*on, "name")
    for left_df in (df, df.limit(0)):
        joined_df = lookup(
            left_df, lookup_df, on, ["place"], how, fits=False, keys_from=left_df
        )
        assert rows_of(joined_df) == rows_of(left_df.join(lookup_df, on, how))


def test_is_broadcastable_requires_known_size_below_threshold(spark, skewed, settings):
    assert is_broadcastable(skewed)
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert not is_broadcastable(skewed)


def test_table_is_not_broadcast_when_uncompressed_size_is_too_large(
    spark, skewed, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    compressible_df = spark.range(5000).selectExpr(
        "int(id) AS key", "struct(repeat('x', 5000) AS text, array(1, 2)) AS page"
    )
    compressible_df = materialize(compressible_df, "copies")
    assert is_broadcastable(compressible_df) and not fits_broadcast(compressible_df)
    assert fits_broadcast(compressible_df.where("key < 500")) and fits_broadcast(
        compressible_df.select("key")
    )
    joined_df = lookup(skewed, compressible_df, ["key"], ["place"], "inner")
    assert len(joined_df.collect()) == skewed.where("key IS NOT NULL").count()
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_repartitions_only_when_cores_are_underutilized(spark, skewed):
    assert repartition_if_underutilized(skewed, "place", n_bytes=1000) is skewed
    assert repartition_if_underutilized(skewed, "place", n_bytes=2**40) is skewed
    assert (
        max_partition_fraction(
            repartition_if_underutilized(skewed.coalesce(1), "place", n_bytes=2**21)
        )
        < 0.35
    )


def test_join_prefilter_applies_only_when_other_side_is_much_smaller(spark):
    df = spark.range(10**6)
    assert rows_of(prefilter_for_join(df, spark.range(-1, 2), ["id"])) == [(0,), (1,)]
    assert prefilter_for_join(df, spark.range(10**6), ["id"]) is df


def test_key_filter_keeps_matching_keys_and_is_pushed_down(spark, skewed):
    filtered_df = build_key_filter(
        create_df(spark, [(20,), (31,), (31,)], "key int"), ["key"]
    )(skewed)
    assert rows_of(filtered_df) == rows_of(skewed.where("key IN (20, 31)"))
    assert (
        "GreaterThanOrEqual(key,20)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert build_key_filter(create_df(spark, [], "key int"), ["key"])(skewed).isEmpty()


def test_clustering_keeps_each_key_in_one_file_and_balances_files(spark):
    df = spark.range(30_000).selectExpr("IF(id < 1500, id, 700) AS key")
    clustered_df = materialize(cluster_whole_keys(df, ["key"]), "clustered")
    layout = key_layout(clustered_df, ["key"]).toPandas().sort_values("key")
    assert list(layout.key) == list(range(1500))
    assert layout.file_no.is_monotonic_increasing
    assert layout.groupby("file_no").size().max() <= 750


def test_connected_components_handles_long_chains_and_star_graph(spark, either_join):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 5000), 700)
    groups = [
        nodes[:300],
        nodes[300:600],
        *(nodes[i : i + 4] for i in range(600, 700, 4)),
    ]
    edges = [(groups[1][0], leaf) for leaf in groups[1][1:]]
    edges += [
        pair for group in [groups[0], *groups[2:]] for pair in zip(group, group[1:])
    ]
    result = connected_components(
        create_df(
            spark,
            [sorted(edge) for edge in edges + edges[:20]],
            "low_id long, high_id long",
        )
    )
    assert rows_of(result) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_greedy_matching_handles_ties_and_high_degree_node(spark, either_join):
    rng = random.Random(2)
    edge_costs = {
        (left, rng.choice([0, rng.randrange(60)])): rng.randrange(4)
        for left in range(80)
        for _ in range(3)
    }
    expected = []
    for cost, left, right in sorted((cost, *edge) for edge, cost in edge_costs.items()):
        if all(
            left != matched_edge[0] and right != matched_edge[1]
            for matched_edge in expected
        ):
            expected.append((left, right, cost))
    edges = create_df(
        spark,
        [(*edge, cost) for edge, cost in edge_costs.items()],
        "a int, b int, cost int",
    )
    assert rows_of(
        greedy_matching(edges, ("a", "b"), [F.col("cost")], walked_per_pass=5)
    ) == sorted(expected)
    assert greedy_matching(edges.limit(0), ("a", "b"), [F.col("cost")]).isEmpty()


def test_greedy_matching_resolves_long_chain_in_one_pass(spark):
    chain = spark.range(2000).selectExpr(
        "id div 2 AS a", "(id + 1) div 2 AS b", "id AS cost"
    )
    matches = greedy_matching(chain, ("a", "b"), [F.col("cost")])
    assert rows_of(matches, "cost") == [(cost,) for cost in range(0, 2000, 2)]
    assert len(matches.inputFiles()) == 1


def test_greedy_matching_skips_connected_components_when_edges_halve_each_pass(
    spark, monkeypatch
):
    monkeypatch.delattr("millrace.operators.graphs.connected_components")
    edge_ids = spark.range(2000).where("id % 10 < 4")
    chains = edge_ids.selectExpr("id div 2 AS a", "(id + 1) div 2 AS b", "id AS cost")
    assert rows_of(
        greedy_matching(chains, ("a", "b"), [F.col("cost")]), "cost"
    ) == rows_of(edge_ids.where("id % 2 = 0"))


def test_greedy_pass_processes_all_small_components_in_parallel(spark):
    edge_ids = spark.range(2000).where("id % 10 < 8")
    chains = edge_ids.selectExpr("id div 2 AS a", "(id + 1) div 2 AS b", "id AS cost")
    matches = _run_greedy_pass(chains, ("a", "b"), ["cost"], 8)
    assert rows_of(matches, "cost") == rows_of(edge_ids.where("id % 2 = 0"))
    assert max_partition_fraction(matches) < 0.3


def test_greedy_pass_processes_large_component_up_to_edge_limit(spark):
    chain = spark.range(12).selectExpr(
        "id div 2 AS a", "(id + 1) div 2 AS b", "id AS cost"
    )
    assert rows_of(_run_greedy_pass(chain, ("a", "b"), ["cost"], 5), "cost") == [
        (0,),
        (2,),
        (4,),
    ]
    matches = greedy_matching(chain, ("a", "b"), [F.col("cost")], walked_per_pass=5)
    assert rows_of(matches, "cost") == [(cost,) for cost in range(0, 12, 2)]


def test_follow_chains_handles_terminal_nodes_dangling_links_merges_and_cycles(
    spark, either_join
):
    rng = random.Random(3)
    successors = {
        node: rng.choice([None, 999, node, *rng.sample(range(200), 20)])
        for node in range(200)
    }
    successors |= {node: node + 1 for node in range(200, 400)} | {400: 330}
    expected = []
    for start in successors:
        path = [start]
        while (
            next_node := successors[path[-1]]
        ) in successors and next_node not in path:
            path.append(next_node)
        reason = (
            "end" if next_node is None else "loop" if next_node in path else "failed"
        )
        expected.append(
            (start, len(path), sum(node % 5 for node in path), path[-1], reason)
        )
    edges = create_df(
        spark,
        [(node, next_node, node % 5) for node, next_node in successors.items()],
        "node int, next int, weight int",
    )
    assert rows_of(follow_chains(edges)) == expected
