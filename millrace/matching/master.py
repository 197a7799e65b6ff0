"""Master data maintenance: duplicate detection, clustering, one-to-one assignment and filling missing attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.matching.resolution import filter_searchable, generate_candidates
from millrace.operators.exact_search import nearest
from millrace.operators.graphs import connected_components, greedy_matching
from millrace.operators.joins import lookup
from millrace.operators.similarity import find_similar_pairs, build_similarity_edges
from millrace.storage.scratch import materialize

DUPLICATE_SCORE = 0.9
MATCH_SCORE = 0.8


def find_duplicate_pairs(
    entities: DataFrame, threshold: float = DUPLICATE_SCORE
) -> DataFrame:
    """Return all pairs of embedded entities scoring at least `threshold`, flagging those with identical attributes.

    The pair count is quadratic in the size of a duplicate group, so pairs are never shuffled or materialized.
    Attributes are compared by SHA-256 digest in the task that finds the pair.
    """
    values = [
        F.col("attributes")[name].cast("binary")
        for name in entities.schema["attributes"].dataType.names
    ]
    hashed = filter_searchable(entities).withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.array(*values)), 256))
    )
    return find_similar_pairs(hashed, threshold, label="digest").withColumnRenamed(
        "same_label", "same_attributes"
    )


def find_confident_matches(
    records: DataFrame, entities: DataFrame, threshold: float = MATCH_SCORE
) -> DataFrame:
    """Materialize `record_id` and `entity_id` for records whose nearest entity scores at least `threshold`."""
    top_candidates = generate_candidates(
        records, entities, k=1, search=partial(nearest, least_score=threshold)
    )
    return materialize(top_candidates.select("record_id", "entity_id"), "sure_matches")


def cluster_members(
    records: DataFrame, entities: DataFrame, duplicate_score: float, match_score: float
) -> DataFrame:
    """Materialize the cluster assignments (`side`, `doc_id`, `cluster_id`) used by `build_clusters`."""
    components = connected_components(
        build_similarity_edges(filter_searchable(entities), duplicate_score)
    )
    matches = find_confident_matches(records, entities, match_score)
    matches = lookup(
        matches,
        components.toDF("entity_id", "component"),
        ["entity_id"],
        spread_by=["record_id"],
    )
    entity_rows = entities.join(components, "id", "left")
    record_rows = records.selectExpr("id AS record_id").join(
        matches, "record_id", "left"
    )
    members = entity_rows.selectExpr(
        "'resolved' AS side", "id AS doc_id", "coalesce(component, id) AS cluster_id"
    ).union(
        record_rows.selectExpr(
            "'unresolved'", "record_id", "coalesce(component, entity_id)"
        )
    )
    return materialize(members, "cluster_members")


def build_clusters(
    records: DataFrame,
    entities: DataFrame,
    duplicate_score: float = DUPLICATE_SCORE,
    match_score: float = MATCH_SCORE,
) -> DataFrame:
    """Cluster duplicate entities transitively, together with their matched records.

    Returns `side`, `doc_id`, `cluster_id` (the cluster's lowest entity id; null for an unmatched record) and the
    cluster's `n_entities` and `n_records`.
    """
    members = cluster_members(records, entities, duplicate_score, match_score)
    sizes = members.groupBy("cluster_id").agg(
        F.expr("count_if(side = 'resolved') AS n_entities"),
        F.expr("count_if(side = 'unresolved') AS n_records"),
    )
    with_sizes = lookup(members, sizes, ["cluster_id"], spread_by=["doc_id"]).fillna(
        {"n_entities": 0, "n_records": 1}
    )
    return with_sizes.select(*members.columns, "n_entities", "n_records")


def one_to_one(candidates: DataFrame) -> DataFrame:
    """Greedily select candidate pairs by descending similarity, using each record and entity at most once."""
    return greedy_matching(
        candidates, ("record_id", "entity_id"), [-F.col("similarity_score")]
    )


def _is_non_blank(value: Column) -> Column:
    return F.coalesce(F.trim(value) != "", F.lit(False))


def fill_from_records(
    entities: DataFrame, records: DataFrame, matches: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the matched entities, filling each missing attribute from the latest matched record that has it.

    Returns `entity_id`, the attributes, `n_records` and `n_filled`. `order_by` lists the columns of `records` that
    determine recency.
    """
    names = entities.schema["attributes"].dataType.names
    attrs = {name: F.col("attributes")[name] for name in names}
    sort_key = F.struct(*order_by, "id")
    latest = [
        F.max_by(value, F.when(_is_non_blank(value), sort_key)).alias(name)
        for name, value in attrs.items()
    ]
    latest_by_entity = (
        records.join(matches.withColumnRenamed("record_id", "id"), "id")
        .groupBy("entity_id")
        .agg(F.count("*").alias("n_records"), F.struct(*latest).alias("offered"))
    )
    fill_values = {
        name: F.when(~_is_non_blank(attrs[name]), F.col("offered")[name])
        for name in names
    }
    return (
        entities.withColumnRenamed("id", "entity_id")
        .join(latest_by_entity, "entity_id")
        .select(
            "entity_id",
            *(F.coalesce(fill_values[name], attrs[name]).alias(name) for name in names),
            "n_records",
            F.size(F.array_compact(F.array(*fill_values.values()))).alias("n_filled"),
        )
    )
