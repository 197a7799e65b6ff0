"""Audit a CDC feed for field-level changes, late arrivals, missing events and schema drift.

Unless stated otherwise, `changes` holds parsed envelopes with the `line_id` and `landed_at` of their source lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from millrace.functions.instants import from_epoch_millis, utc_date, utc_hour
from millrace.functions.json_values import (
    integer_at,
    number_at,
    object_at,
    parse_document,
)
from millrace.functions.once import pushdown_barrier
from millrace.functions.sql_text import quote_name, quote_text
from millrace.operators import envelope
from millrace.operators.envelope import EVENT_KEY, Fields, source_fields
from millrace.operators.merge_rules import drop_null_rows
from millrace.operators.ordered import with_lag, with_running_max
from millrace.storage.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The quantile rank error is at most 0.01% of the row count.
_QUANTILE_ACCURACY = 10_000


def _after_fields(names: Sequence[str]) -> list[str]:
    return [f"after.{quote_name(name)}" for name in names]


def changed_fields(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per update and changed field. Fractional fields are reported as numbers, others as text."""
    diff_exprs = []
    for field in changes.schema["after"].dataType:
        old = f"before.{quote_name(field.name)}"
        new = f"after.{quote_name(field.name)}"
        is_fractional = isinstance(field.dataType, FractionalType)
        old_text, new_text = ("NULL", "NULL") if is_fractional else (old, new)
        old_number, new_number = (old, new) if is_fractional else ("NULL", "NULL")
        diff_exprs.append(
            f"IF({old} <=> {new}, NULL, struct({quote_text(field.name)} AS field, "
            f"string({old_text}) AS old_text, string({new_text}) AS new_text, "
            f"double({old_number}) AS old_number, double({new_number}) AS new_number))"
        )
    return (
        changes.filter("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
        .selectExpr(
            "line_id",
            *_after_fields(keys),
            f"inline(array_compact(array({', '.join(diff_exprs)})))",
        )
        .select(
            "line_id",
            "field",
            *keys,
            "old_text",
            "new_text",
            "old_number",
            "new_number",
        )
    )


def find_late_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changes that landed after a newer change to the same key.

    Rows with the same `landed_at` are ordered by event time, so a running maximum greater than a row's own
    timestamp can only come from a row that landed earlier.
    """
    events = changes.select(
        "line_id", *_after_fields(keys), "landed_at", envelope.updated_ts()
    )
    events = materialize(drop_null_rows(events, [*keys, "updated_ts"]), "timed_changes")
    return (
        with_running_max(
            events,
            keys,
            ["landed_at", "updated_ts", "line_id"],
            "updated_ts",
            "newest_ts",
        )
        .filter("updated_ts < newest_ts")
        .withColumn(
            "behind_ms", F.unix_millis("newest_ts") - F.unix_millis("updated_ts")
        )
    )


def find_chain_breaks(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return events whose before-image differs from the after-image of the key's previous event in the log."""
    dedup_keys = [*keys, "change_lsn"]
    keyed = changes.select(
        *(envelope.affected_row_image()[key].alias(key) for key in keys),
        "source.change_lsn",
        "line_id",
        F.struct("op", "before", "after").alias("event"),
    )
    deduplicated = (
        drop_null_rows(keyed, dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.min_by("event", "line_id").alias("event"))
    )
    events = materialize(deduplicated.select(*dedup_keys, "event.*"), "events")
    with_previous = with_lag(
        events,
        keys,
        ["change_lsn"],
        previous_lsn="change_lsn",
        previous_op="op",
        expected="after",
    )
    fields = map(quote_name, changes.schema["after"].dataType.names)
    mismatch_count_sql = " + ".join(
        f"IF(before.{name} <=> expected.{name}, 0, 1)" for name in fields
    )
    return (
        with_previous.filter("previous_lsn IS NOT NULL AND NOT before <=> expected")
        .select(
            *dedup_keys,
            "op",
            "previous_lsn",
            "previous_op",
            pushdown_barrier(F.expr(mismatch_count_sql)).alias("n_fields"),
        )
        .filter("n_fields > 0")
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between records in each broker partition."""
    offsets = records.select("topic", "partition_no", "msg_offset", "appended_at")
    with_previous = with_lag(
        offsets,
        ["topic", "partition_no"],
        ["msg_offset"],
        previous="msg_offset",
        before_at="appended_at",
    )
    return with_previous.filter("msg_offset - 1 > previous").selectExpr(
        "topic",
        "partition_no",
        "previous + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - previous - 1 AS n_missing",
        "before_at",
        "appended_at AS after_at",
    )


def reconcile_sources(file_changes: DataFrame, broker_changes: DataFrame) -> DataFrame:
    """Count the changes delivered by each of two parsed feeds, per database and commit hour."""

    def tag_source(changes: DataFrame, is_file: bool) -> DataFrame:
        commit_ts = from_epoch_millis("source.ts_ms").alias("commit_ts")
        return changes.select(
            *source_fields(*EVENT_KEY), commit_ts, F.lit(is_file).alias("is_file")
        )

    combined = drop_null_rows(
        tag_source(file_changes, True).unionByName(tag_source(broker_changes, False)),
        [*EVENT_KEY, "commit_ts"],
    )
    per_change = combined.groupBy(*EVENT_KEY).agg(
        utc_hour(F.min("commit_ts")).alias("commit_hour"),
        F.expr("count_if(is_file) AS in_files"),
        F.expr("count_if(NOT is_file) AS in_broker"),
    )
    return per_change.groupBy("db", "commit_hour").agg(
        F.expr("count_if(in_files > 0 AND in_broker > 0) AS n_both"),
        F.expr("count_if(in_broker = 0) AS n_files_only"),
        F.expr("count_if(in_files = 0) AS n_broker_only"),
        F.expr(
            "sum(greatest(in_files - 1, 0) + greatest(in_broker - 1, 0)) AS n_extra_copies"
        ),
    )


def lag_quantiles(changes: DataFrame) -> DataFrame:
    """Compute quantiles of the commit-to-landing lag in milliseconds, per database and landing date."""
    lags = changes.select(
        "source.db",
        utc_date("landed_at").alias("landed_date"),
        F.try_subtract(F.unix_millis("landed_at"), "source.ts_ms").alias("lag_ms"),
    )
    summary = (
        drop_null_rows(lags, ["db", "lag_ms"])
        .groupBy("db", "landed_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "q"
            ),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )
    return summary.selectExpr(
        "db",
        "landed_date",
        "n_lines",
        "q[0] AS p50_ms",
        "q[1] AS p95_ms",
        "q[2] AS p99_ms",
        "max_lag_ms",
    )


def daily_distinct_tags(changes: DataFrame) -> DataFrame:
    """Estimate the distinct machines and tags that changed each day, and the cumulative distinct tag count.

    A single scan aggregates the data into daily sketches; the running union only processes those sketches.
    """
    machine_col, sensor_col = envelope.TAG_KEY
    events = changes.select(
        utc_date(from_epoch_millis("ts_ms")).alias("event_date"),
        *_after_fields(envelope.TAG_KEY),
    )
    daily_sketches = (
        drop_null_rows(events, events.columns)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(machine_col, _SKETCH_BITS).alias("machines"),
            F.hll_sketch_agg(F.xxhash64(machine_col, sensor_col), _SKETCH_BITS).alias(
                "tags"
            ),
        )
    )
    return daily_sketches.select(
        "event_date",
        "n_lines",
        F.hll_sketch_estimate("machines").alias("n_machines"),
        F.hll_sketch_estimate("tags").alias("n_tags"),
        F.hll_sketch_estimate(
            F.hll_union_agg("tags").over(Window.orderBy("event_date"))
        ).alias("n_tags_so_far"),
    )


def detect_schema_drift(
    lines: DataFrame, image: Fields = envelope.TAG_IMAGE
) -> DataFrame:
    """Report unknown keys and numeric type mismatches in the raw `line_text`, which parsing silently turns into nulls.

    Lines with the same keys and types have the same problems, so only one line per distinct schema is inspected.
    """
    blocks = {
        "payload": ("$.payload", envelope.payload_fields(image)),
        "after": ("$.payload.after", image),
        "before": ("$.payload.before", image),
        "source": ("$.payload.source", envelope.SOURCE_BLOCK),
    }
    field, value = F.col("field"), F.col("value")

    def classify_drift(declared: Fields):
        def is_declared_as(data_type: str):
            return field.isin(
                [name for name in declared if declared[name] == data_type]
            )

        return (
            F.when(~field.isin(*declared), "unknown")
            .when(F.is_variant_null(value), None)
            .when(is_declared_as("bigint") & integer_at(value).isNull(), "misfit")
            .when(is_declared_as("double") & number_at(value).isNull(), "misfit")
        )

    entries = [
        F.struct(
            F.lit(block).alias("block"), object_at("document", path).alias("entries")
        )
        for block, (path, _) in blocks.items()
    ]
    problems = [
        F.when(F.col("block") == block, classify_drift(declared))
        for block, (_, declared) in blocks.items()
    ]
    schema_samples = lines.groupBy(
        F.xxhash64(F.schema_of_variant(parse_document("line_text")))
    ).agg(
        F.any_value("line_text").alias("example"),
        F.expr(
            "struct(count(*) AS n_lines, min(landed_at) AS first, max(landed_at) AS last) AS seen"
        ),
    )
    return (
        schema_samples.withColumn(
            "document", pushdown_barrier(parse_document("example"))
        )
        .select("seen", F.inline(F.array(*entries)))
        .select("seen", "block", F.explode("entries").alias("field", "value"))
        .withColumn("problem", F.coalesce(*problems))
        .filter("problem IS NOT NULL")
        .groupBy("block", "field", "problem")
        .agg(
            F.sum("seen.n_lines").alias("n_lines"),
            F.min("seen.first").alias("first_landed"),
            F.max("seen.last").alias("last_landed"),
        )
    )
