"""Evaluate matchers against manually labelled pairs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.matching.resolution import Search, generate_candidates
from millrace.operators.exact_search import nearest
from millrace.storage.scratch import materialize

PAIR_KEY = ["record_id", "entity_id"]


def majority_labels(labels: DataFrame) -> DataFrame:
    """Materialize one `label` per pair by majority vote on `is_match` over its distinct rows. Tied pairs are dropped."""
    votes = (
        labels.distinct()
        .groupBy(*PAIR_KEY)
        .agg(F.expr("count_if(is_match) - count_if(NOT is_match) AS lead"))
    )
    return materialize(
        votes.filter("lead <> 0").selectExpr(*PAIR_KEY, "lead > 0 AS label"), "labels"
    )


def quality_by_threshold(
    pairs_by_scorer: Mapping[str, DataFrame], step_pct: int = 5
) -> DataFrame:
    """Compute each scorer's confusion matrix, precision and recall from `label` and `score` at thresholds of 0-100%."""
    threshold_counts_sql = ", ".join(
        f"struct({pct} AS threshold_pct, count_if(label AND score >= {pct / 100}D) AS tp, "
        f"count_if(NOT label AND score >= {pct / 100}D) AS fp)"
        for pct in range(0, 101, step_pct)
    )
    counts = [
        pairs.filter("score IS NOT NULL").select(
            F.lit(scorer).alias("scorer"),
            F.expr("count_if(label) AS n_true"),
            F.expr("count_if(NOT label) AS n_false"),
            F.expr(f"array({threshold_counts_sql}) AS accepted"),
        )
        for scorer, pairs in pairs_by_scorer.items()
    ]
    return (
        reduce(DataFrame.union, counts)
        .selectExpr("*", "inline(accepted)")
        .selectExpr(
            "scorer",
            "threshold_pct",
            "tp",
            "fp",
            "n_true - tp AS fn",
            "n_false - fp AS tn",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, n_true) AS recall",
        )
    )


def recall_at_k(
    labels: DataFrame,
    records: DataFrame,
    entities: DataFrame,
    max_k: int = 10,
    search: Search = nearest,
) -> DataFrame:
    """Compute recall@k up to `max_k`: the fraction of true pairs whose entity is among the record's top k candidates."""
    true_pairs = labels.filter("label").select(*PAIR_KEY)
    queries = records.join(
        true_pairs.selectExpr("record_id AS id").distinct(), "id", "left_semi"
    )
    ranked = true_pairs.join(
        generate_candidates(materialize(queries, "labelled"), entities, max_k, search),
        PAIR_KEY,
        "left",
    )
    hit_counts_sql = ", ".join(
        f"struct({k} AS k, count_if(rank <= {k}) AS n_found)"
        for k in range(1, max_k + 1)
    )
    return (
        ranked.selectExpr("count(*) AS n_true", f"array({hit_counts_sql}) AS found")
        .selectExpr("n_true", "inline(found)")
        .selectExpr("k", "n_true", "n_found", "try_divide(n_found, n_true) AS recall")
    )
