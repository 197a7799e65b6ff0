from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from millrace.llm.mixing import build_curriculum, get_sampled_documents
from millrace.llm.running_totals import RunningTotals
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import create_df, max_partition_fraction, rows_of


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while remaining_weights:
        allocations = {
            source: budget * weight / sum(remaining_weights.values())
            for source, weight in remaining_weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        for source in capped_sources or allocations:
            targets[source] = min(allocations[source], 2 * sizes[source])
            budget -= targets[source]
            del remaining_weights[source]
    return {source: float(target) for source, target in targets.items()}


def assert_matches_target_mix(result: list[dict], get_source) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[get_source(row)] += row["size"]
        sampled_sizes[get_source(row)] += row["taken"]
    targets = reference_targets(sizes)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.501)
    for row in result:
        assert (row["source_size"], row["target"]) == (
            sizes[get_source(row)],
            pytest.approx(targets[get_source(row)]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]


def test_cumulative_sampled_size_per_source_matches_schedule_integral(spark):
    weights = {
        "rising": [0.0, 4.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
        "level": [1.0],
        "never": [0.0, 0.0],
    }
    rows = [
        (1000 * source_index + i, "", source)
        for source_index, source in enumerate([*weights, "unlisted"])
        for i in range(200)
    ]
    schedules_df = create_df(
        spark, list(weights.items()), "source string, weights array<double>"
    )
    input_df = with_clashing_columns(make_documents_df(spark, rows))
    curriculum_df = build_curriculum(
        input_df, F.lit(5), schedules_df, budget_share=0.8, max_epochs=3
    )
    assert "Python" not in curriculum_df._jdf.queryExecution().executedPlan().toString()
    sampled_rows = [row for row in curriculum_df.collect() if row.taken]
    assert Counter(row.document.source for row in sampled_rows) == {
        "rising": 400,
        "paused": 200,
        "level": 200,
    }
    assert [row.position for row in sampled_rows] == sorted(
        row.position for row in sampled_rows
    )
    cumulative_sizes = Counter()
    grid = np.linspace(0, 1, 30_001)
    for row in sampled_rows:
        source = row.document.source
        curve = np.interp(
            grid, np.linspace(0, 1, len(weights[source])), weights[source]
        )
        expected = row.target * curve[grid <= row.position].sum() / curve.sum()
        assert cumulative_sizes[source] + row.taken / 2 == pytest.approx(
            expected, abs=0.5
        )
        cumulative_sizes[source] += row.taken
    sampled_df = get_sampled_documents(curriculum_df)
    assert sampled_df.columns == input_df.columns
    assert [row.doc_id for row in sampled_df.collect()] == [
        row.document.doc_id for row in sampled_rows
    ]


def test_rejects_negative_weight(spark):
    schedules_df = create_df(
        spark, [("a", [1.0, -1.0])], "source string, weights array<double>"
    )
    with pytest.raises(Exception, match="not negative"):
        build_curriculum(
            make_documents_df(spark, [(1, "", "a")]), F.lit(1), schedules_df
        )


def test_running_totals_distribute_skewed_group_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    totals_df = RunningTotals(spark.range(5000), F.lit("only"), F.lit(2), ["id"]).rows()
    assert rows_of(totals_df, "before") == [
        (prefix_sum,) for prefix_sum in range(0, 10_000, 2)
    ]
    assert max_partition_fraction(totals_df) < 0.2
