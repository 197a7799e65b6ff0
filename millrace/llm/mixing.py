"""Mixing sources to target weights that change in the course of training. Only built-in functions are used.

A schedule gives a source's `weights` at evenly spaced points from the start of training (0) to its end (1), with
straight lines between them. Its integral is the source's demand: the whole integral decides how much the source
contributes, and the inverse of the running integral decides when each of its documents is due.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.running_totals import RunningTotals
from millrace.operators.ordered import with_row_index
from millrace.storage.scratch import materialize


def assign_schedules_round_robin(
    documents: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Hand out the schedules of `cycle` in turn to the sources, in code-point order with null last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("is_null", F.isnull("source").cast("int"))
    )
    numbered = with_row_index(
        materialize(sources, "sources"), ["is_null", "source"], "number"
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in cycle)
    )
    return numbered.select(
        "source", schedules[(F.col("number") % len(cycle)).cast("int")].alias("weights")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add the `areas` under each schedule up to each of its points, in units of one segment, and its mean `weight`."""
    checked = """CASE
        WHEN NOT forall(weights, w -> (w >= 0 AND w < double('inf')) IS TRUE)
            THEN raise_error('schedule weights must be finite and not negative')
        WHEN size(weights) = 1 THEN weights || weights
        ELSE weights END"""
    areas = """transform(weights, (w, i) ->
        aggregate(slice(weights, 1, i + 1), 0D, (total, x) -> total + x) - (weights[0] + w) / 2)"""
    return (
        schedules.filter("size(weights) > 0")
        .select(
            F.struct("source").alias("group"),
            F.expr(checked).cast("array<double>").alias("weights"),
        )
        .withColumn("areas", F.expr(areas))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(weights) - 1)"))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Share the budget by `weight`, and what exceeds a source's limit among the others, until none is above."""
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_full = (weight > 0) & (weight * size_per_weight >= limit)
        all_sizes, full_sizes, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)),
            # A sum of decimals does not depend on the order of its terms.
            F.sum(F.when(~is_full, weight.cast("decimal(38, 18)"))),
        ).first()
        reshared = (
            (budget_share * all_sizes - max_epochs * full_sizes) / float(open_weight)
            if open_weight
            else 0.0
        )
        if reshared <= size_per_weight:
            return sources.withColumn(
                "target", F.least(limit, weight * size_per_weight).cast("double")
            )
        size_per_weight = reshared


def _with_schedule_position(draws: DataFrame) -> DataFrame:
    """Add the `position` at which the running integral of the schedule reaches the middle of each draw.

    Within a segment the integral is quadratic. This form of its root also holds where the weight is constant.
    """
    return (
        draws.withColumn(
            "demand", F.expr("IF(taken > 0, (drawn_before + taken / 2) / quota, NULL)")
        )
        .withColumn("demand", F.expr("demand * element_at(areas, -1)"))
        .withColumn(
            "segment",
            F.expr("greatest(size(filter(areas, area -> area < demand)) - 1, 0)"),
        )
        .withColumns(
            {
                "rest": F.expr("demand - areas[segment]"),
                "opening": F.expr("weights[segment]"),
            }
        )
        .withColumn(
            "square",
            F.expr("opening * opening + 2 * (weights[segment + 1] - opening) * rest"),
        )
        .withColumn(
            "part", F.expr("try_divide(2 * rest, opening + sqrt(greatest(square, 0)))")
        )
        .withColumn("position", F.expr("(segment + part) / (size(weights) - 1)"))
    )


def build_curriculum(
    documents: DataFrame,
    size: Column,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The draws of a training mix, range-sorted by their `position` from 0 to 1.

    `documents` has `doc_id` and `source`, `size` measures a document in words or tokens, and `schedules` has one row
    of `source` and `weights` per source. The sources share `budget_share` times the size of all documents, but none
    gives more than `max_epochs` times its own. A source goes through its documents in an order shuffled by `seed`,
    and again from the start, until its `target` is met to the nearest whole unit.

    A draw has the whole input row as `document`, its `size`, the `source_size` and `target`, the `offset` of the
    document in its source's order, the `epoch` from 0, and the amount `taken`. That is the whole size except in a
    source's last draw. A document that is never drawn has one row with nothing taken and no position.

    Null is a source like any other, and a source without a schedule has the weight 0. A null size is 0, and such a
    document is never drawn. Repeated rows are separate documents. Ties in position go by a hash of the id.
    """
    totals = RunningTotals(
        documents, F.struct("source"), F.zeroifnull(size), [F.lit(seed), "doc_id"]
    )
    sources = totals.totals().withColumnRenamed("total", "source_size")
    sources = sources.join(
        _integrate_schedules(schedules).hint("merge"), "group", "left"
    ).fillna({"weight": 0.0})
    sources = _with_targets(materialize(sources, "sources"), budget_share, max_epochs)
    draws = (
        totals.rows(sources.withColumn("quota", F.round("target").cast("long")))
        .withColumnsRenamed({"row": "document", "amount": "size", "before": "offset"})
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))),
        )
        .withColumn("drawn_before", F.expr("epoch * source_size + offset"))
        .withColumn("taken", F.expr("greatest(least(size, quota - drawn_before), 0)"))
        .filter("taken > 0 OR epoch = 0")
    )
    return (
        _with_schedule_position(draws)
        .orderBy(F.col("position").asc_nulls_last(), "lot", "epoch")
        .select(
            "position",
            "document",
            "size",
            "source_size",
            "target",
            "offset",
            "epoch",
            "taken",
        )
    )


def get_sampled_documents(draws: DataFrame) -> DataFrame:
    """The documents of a `curriculum` in training order, once per draw. A last draw stays if it takes half or more."""
    return draws.filter("taken > 0 AND 2 * taken >= size").select("document.*")
