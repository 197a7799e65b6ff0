"""Build the next master list: one golden record per business, merged from its entities and records by plurality vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.matching.master import DUPLICATE_SCORE, MATCH_SCORE, cluster_members
from millrace.matching.resolution import filter_searchable
from millrace.operators.graphs import connected_components
from millrace.operators.similarity import build_similarity_edges
from millrace.storage.scratch import materialize


def assign_golden_ids(
    records: DataFrame,
    entities: DataFrame,
    duplicate_score: float = DUPLICATE_SCORE,
    match_score: float = MATCH_SCORE,
) -> DataFrame:
    """Assign each (`side`, `doc_id`) a `golden_id`: `E-` followed by the lowest entity id in its cluster.

    Unmatched records are clustered with their duplicates into provisional businesses, using `R-` and the lowest record id.
    """
    members = cluster_members(records, entities, duplicate_score, match_score)
    unmatched_ids = members.filter("cluster_id IS NULL").selectExpr("doc_id AS id")
    unmatched = materialize(
        records.select("id", "vector").join(unmatched_ids, "id", "left_semi"),
        "unmatched",
    )
    components = connected_components(
        build_similarity_edges(filter_searchable(unmatched), duplicate_score)
    )
    matched = members.filter("cluster_id IS NOT NULL").selectExpr(
        "side", "doc_id", "'E-' || cluster_id AS golden_id"
    )
    provisional = unmatched.join(components, "id", "left")
    return matched.union(
        provisional.selectExpr("'unresolved'", "id", "'R-' || coalesce(component, id)")
    )


def build_golden_records(
    golden_ids: DataFrame, records: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return one row per `golden_id` with the surviving value of each attribute, `n_entities` and `n_records`.

    Survivorship picks the most frequent non-empty trimmed value, using records only when no entity has a value. Ties go
    to the lowest `doc_id`. Counts are partially aggregated before the shuffle, so a business can have any number of members.
    """
    attribute_names = entities.schema["attributes"].dataType.names
    documents = entities.selectExpr(
        "'resolved' AS side", "id AS doc_id", "attributes"
    ).union(records.selectExpr("'unresolved'", "id", "attributes"))
    values = F.array(
        *(
            F.nullif(F.trim(F.col("attributes")[name]), F.lit(""))
            for name in attribute_names
        )
    )
    value_counts = (
        golden_ids.join(documents, ["side", "doc_id"])
        .select(
            "golden_id",
            "side",
            "doc_id",
            F.posexplode(values).alias("attribute", "value"),
        )
        .filter("value IS NOT NULL")
        .groupBy("golden_id", "attribute", "side", "value")
        .agg(F.expr("struct(side <> 'resolved', -count(*), min(doc_id)) AS standing"))
    )
    surviving_values = (
        F.min_by("value", F.when(F.col("attribute") == index, F.col("standing"))).alias(
            name
        )
        for index, name in enumerate(attribute_names)
    )
    member_counts = golden_ids.groupBy("golden_id").agg(
        F.expr("count_if(side = 'resolved') AS n_entities"),
        F.expr("count_if(side = 'unresolved') AS n_records"),
    )
    golden_records = member_counts.join(
        value_counts.groupBy("golden_id").agg(*surviving_values), "golden_id", "left"
    )
    return golden_records.select(
        "golden_id", *attribute_names, "n_entities", "n_records"
    )
