"""Data quality rules: named SQL predicates that each row must satisfy. Both false and null count as failures."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

RULE_COUNTS_SCHEMA = (
    "array<struct<rule_name: string, n_failed: bigint, n_null: bigint, n_only: bigint>>"
)


def _violates_rule(predicate: str) -> Column:
    return ~F.expr(predicate).eqNullSafe(True)


def _count_failed_rules(rules: Rules) -> Column:
    return reduce(
        operator.add,
        (_violates_rule(predicate).cast("int") for predicate in rules.values()),
        F.lit(0),
    )


def drop_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Predicates are applied unmodified to allow predicate pushdown."""
    return reduce(
        lambda valid_df, predicate: valid_df.filter(predicate), rules.values(), df
    )


def get_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with the sorted, comma-separated rule names in `failed_rules`."""
    failed_rule_names = [
        F.when(_violates_rule(rules[name]), name) for name in sorted(rules)
    ]
    return df.filter(_count_failed_rules(rules) > 0).withColumn(
        "failed_rules", F.concat_ws(",", *failed_rule_names)
    )


def build_rule_metrics(rules: Rules) -> list[Column]:
    """Build aggregate expressions for `agg` or `observe` that compute metrics for all rules in one pass.

    The metrics are `n_checked`, `n_dropped` and `rules`. For each rule, `rules` counts the rows that failed it
    (`n_failed`), failed it because the predicate was null (`n_null`) and failed only that rule (`n_only`).
    """
    n_failed_rules = _count_failed_rules(rules)
    per_rule_metrics = [
        F.struct(
            F.lit(name),
            F.count_if(_violates_rule(predicate)),
            F.count_if(F.expr(predicate).isNull()),
            F.count_if(_violates_rule(predicate) & (n_failed_rules == 1)),
        )
        for name, predicate in rules.items()
    ]
    return [
        F.count("*").alias("n_checked"),
        F.count_if(n_failed_rules > 0).alias("n_dropped"),
        F.array(*per_rule_metrics).cast(RULE_COUNTS_SCHEMA).alias("rules"),
    ]


def rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule with the counts from `build_rule_metrics`."""
    metrics_df = df.agg(*build_rule_metrics(rules)).select(
        "n_checked", F.inline("rules")
    )
    return metrics_df.select("rule_name", "n_checked", "n_failed", "n_null", "n_only")
