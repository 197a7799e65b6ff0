"""Aggregate along chains of links, in a number of passes logarithmic in the chain length.

Traversing from every node would take one join per link of the longest chain and produce a
quadratic number of rows. Instead, each node tracks the totals for a segment of its chain and appends the
segment that starts right after it (pointer jumping), so every pass has one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup
from millrace.operators.sizing import fits_broadcast
from millrace.storage.scratch import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def _extend_segments(segments: DataFrame) -> DataFrame:
    """Extend each unfinished segment with the segments that follow it.

    If two consecutive segments have the same `least` node, the traversal has revisited that node, which
    becomes the `cycle` ID.
    """
    successors = segments.select(
        F.col("node").alias("beyond"), F.struct("*").alias("further")
    )
    can_broadcast = fits_broadcast(successors)
    for _ in range(_JUMPS_PER_PASS):
        segments = lookup(
            segments, successors, ["beyond"], spread_by=["node"], fits=can_broadcast
        ).selectExpr(
            "node",
            "further.beyond",
            "n_nodes + coalesce(further.n_nodes, 0) AS n_nodes",
            "total + coalesce(further.total, 0) AS total",
            "coalesce(further.last_node, last_node) AS last_node",
            "IF(further IS NULL, dangling OR beyond IS NOT NULL, further.dangling) AS dangling",
            "least(least, further.least) AS least",
            "coalesce(cycle, further.cycle, IF(least = further.least, least, NULL)) AS cycle",
        )
    return segments


def _extend_until_converged(segments: DataFrame) -> tuple[DataFrame, bool]:
    """Extend segments until each one ends or reaches a cycle. Return them and whether any cycle was found."""
    while True:
        segments, metrics = materialize_with_metrics(
            _extend_segments(segments),
            "stretches",
            n_open=F.expr("count_if(beyond IS NOT NULL AND cycle IS NULL)"),
            n_cyclic=F.count("cycle"),
        )
        if not metrics["n_open"]:
            return segments, metrics["n_cyclic"] > 0


def _resolve_cycles(links: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the final segment of each node on a cycle: one full traversal, ending at the node's predecessor.

    Non-terminating segments all have the same length, so their endpoints are exactly the nodes on cycles.
    """
    members = (
        segments.filter("cycle IS NOT NULL")
        .selectExpr("beyond AS node", "cycle")
        .distinct()
    )
    members = materialize(members.join(links, "node"), "cycle_members")
    totals = members.groupBy("cycle").agg(
        F.count("*").alias("n_nodes"), F.sum("weight").alias("total")
    )
    return lookup(members, totals, ["cycle"], spread_by=["node"]).selectExpr(
        "next AS node",
        "IF(false, node, NULL) AS beyond",
        "n_nodes",
        "total",
        "node AS last_node",
        "false AS dangling",
        "cycle AS least",
        "cycle",
    )


def follow_chains(links: DataFrame) -> DataFrame:
    """Follow `next` from each `node` of a materialized table, visiting each node at most once.

    Returns `n_nodes`, the `total` of their integer `weight`, `last_node` and `stop_reason` for each start node.
    The reason is `end` if the last node has no link, `failed` if it links to a missing node and `loop` on a cycle.
    """
    initial_segments = links.selectExpr(
        "node",
        "next AS beyond",
        "1L AS n_nodes",
        "bigint(weight) AS total",
        "node AS last_node",
        "false AS dangling",
        "node AS least",
        "IF(false, node, NULL) AS cycle",
    )
    segments, has_cycles = _extend_until_converged(initial_segments)
    if has_cycles:
        cycle_segments = materialize(_resolve_cycles(links, segments), "cycles")
        non_terminating = initial_segments.join(
            segments.filter("cycle IS NOT NULL"), "node", "left_semi"
        )
        upstream_segments = non_terminating.join(cycle_segments, "node", "left_anti")
        cyclic, _ = _extend_until_converged(
            materialize(upstream_segments.unionByName(cycle_segments), "cyclic")
        )
        segments = segments.filter("cycle IS NULL").unionByName(cyclic)
    stop_reason = "CASE WHEN cycle IS NOT NULL THEN 'loop' WHEN dangling THEN 'failed' ELSE 'end' END AS stop_reason"
    return segments.selectExpr("node", "n_nodes", "total", "last_node", stop_reason)
