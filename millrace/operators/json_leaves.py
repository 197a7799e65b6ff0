"""Flatten JSON documents of any structure and depth into one row per leaf value."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.json_values import (
    MAX_DEPTH,
    array_at,
    object_at,
    parse_document,
)
from millrace.functions.once import pushdown_barrier
from millrace.storage.scratch import new_scratch_folder

# The first pass fully flattens typical bodies. Later passes process few rows, so they can afford more levels.
_FIRST_LEVELS, _LATER_LEVELS = 6, 24
_CHILDREN_SQL = """CASE
    WHEN size(members) > 0 THEN transform(map_entries(members), member ->
        struct('/' || replace(replace(member.key, '~', '~0'), '/', '~1') AS step, member.value AS child))
    WHEN size(items) > 0 THEN transform(items, (item, i) -> struct('/' || i AS step, item AS child))
    ELSE array(struct('' AS step, node AS child)) END"""
_NODE_KIND_SQL = """CASE
    WHEN node IS NULL THEN 'invalid'
    WHEN members IS NOT NULL THEN 'object'
    WHEN items IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant(node), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END"""


def _with_members_and_items(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.withColumns(
        {"members": object_at("node"), "items": array_at("node")}
    )


def _explode_levels(nodes_df: DataFrame, n_levels: int) -> DataFrame:
    """Explode `n_levels` levels of objects and arrays. Only nodes that still have children keep their `node` value."""
    for _ in range(n_levels):
        children_df = _with_members_and_items(nodes_df).selectExpr(
            "*", "items IS NOT NULL AS in_array", f"inline_outer({_CHILDREN_SQL})"
        )
        pattern_expr = "pattern || IF(in_array AND step <> '', '/*', step) AS pattern"
        nodes_df = children_df.selectExpr(
            "url", "path || step AS path", pattern_expr, "child AS node", "deep_body"
        )
    return (
        _with_members_and_items(nodes_df)
        .withColumn("kind", F.expr(_NODE_KIND_SQL))
        .withColumn(
            "text_value",
            F.expr("IF(kind IN ('string', 'boolean'), string(node), NULL)"),
        )
        .withColumn("number_value", F.expr("IF(kind = 'number', double(node), NULL)"))
        .withColumn(
            "node", F.expr("IF(size(members) > 0 OR size(items) > 0, node, NULL)")
        )
        .drop("members", "items")
    )


def _exceeds_max_depth(json_col: str) -> Column:
    """Check whether the nesting depth exceeds Spark's parser limit, ignoring brackets inside strings."""

    def update_depth(depth: Column, token: Column) -> Column:
        delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        return F.when(depth > MAX_DEPTH, depth).otherwise(depth + delta)

    tokens = F.regexp_extract_all(
        json_col, F.lit(r'"(?:[^"\\]++|\\.)*+"|([\[\]{}])'), 1
    )
    return F.aggregate(tokens, F.lit(0), update_depth) > MAX_DEPTH


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _iter_deep_leaves(body: str) -> Iterator[tuple[str, str, str]]:
    """Yield the path, pattern and JSON text of each leaf in a body nested too deeply for Spark's parser."""
    try:
        stack = [
            ("", "", json.loads(body, parse_int=float, parse_constant=_reject_constant))
        ]
    except (ValueError, RecursionError):
        yield "", "", ""
        return
    while stack:
        path, pattern, value = stack.pop()
        if value and isinstance(value, list):
            stack += [
                (f"{path}/{index}", f"{pattern}/*", item)
                for index, item in enumerate(value)
            ]
        elif value and isinstance(value, dict):
            for key, item in value.items():
                segment = "/" + key.encode(errors="replace").decode().replace(
                    "~", "~0"
                ).replace("/", "~1")
                stack.append((path + segment, pattern + segment, item))
        else:
            yield path, pattern, (
                repr(value).replace("inf", "1e999")
                if isinstance(value, float)
                else json.dumps(value)
            )


def _parse_deep_bodies(bodies_df: DataFrame) -> DataFrame:
    def flatten_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            paths, patterns, texts = zip(*_iter_deep_leaves(row["deep_body"]))
            urls = pa.array([row["url"]] * len(paths), pa.string())
            yield pa.record_batch(
                {"url": urls, "path": paths, "pattern": patterns, "text": texts}
            )

    leaves_df = bodies_df.select("url", "deep_body").mapInArrow(
        flatten_partition, "url string, path string, pattern string, text string"
    )
    return leaves_df.withColumn("node", pushdown_barrier(parse_document("text"))).drop(
        "text"
    )


def flatten_json(responses_df: DataFrame) -> DataFrame:
    """Return one row per scalar, null, empty array and empty object, or one `invalid` row if `body` is not valid JSON.

    `path` is the leaf's JSON Pointer, and `pattern` is the same path with `*` for array indices. Bodies are parsed once
    and exploded level by level in the JVM, without a shuffle, in materialized passes until fully flattened. Python is
    used only as a fallback for bodies that exceed the depth limit of Spark's parser.
    """
    nodes_df = (
        responses_df.withColumn("node", pushdown_barrier(parse_document("body")))
        .withColumn(
            "deep_body",
            F.when(F.isnull("node") & _exceeds_max_depth("body"), F.col("body")),
        )
        .selectExpr("url", "'' AS path", "'' AS pattern", "node", "deep_body")
    )
    output_folder = new_scratch_folder(responses_df.sparkSession, "leaves")
    n_levels = _FIRST_LEVELS
    while True:
        exploded_df = _explode_levels(nodes_df, n_levels)
        pass_folder = output_folder.fresh_child("pass")
        observation = Observation()
        exploded_df.observe(
            observation,
            F.expr("count(node) AS open"),
            F.expr("count(deep_body) AS deep"),
        ).write.parquet(pass_folder.path)
        reader = responses_df.sparkSession.read.schema(exploded_df.schema).option(
            "recursiveFileLookup", True
        )
        if not any(observation.get.values()):
            return (
                reader.parquet(output_folder.path)
                .filter("node IS NULL AND deep_body IS NULL")
                .drop("node", "deep_body")
            )
        exploded_df = reader.parquet(pass_folder.path)
        n_levels = _LATER_LEVELS
        nodes_df = exploded_df.filter("node IS NOT NULL").select(nodes_df.columns)
        if observation.get["deep"]:
            nodes_df = nodes_df.unionByName(
                _parse_deep_bodies(exploded_df.filter("deep_body IS NOT NULL")),
                allowMissingColumns=True,
            )
