"""Audit reports on the recorded CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import change_audits, envelope
from millrace.operators.envelope import (
    MACHINE_KEY,
    TAG_IMAGE,
    TAG_KEY,
    TAG_VALUE,
    select_fields,
)
from millrace.operators.history import build_daily_snapshots
from millrace.plans.changes.feeds import CHANGE_TOPIC
from millrace.sources.archive import Archive
from millrace.sources.messages import decode_recorded_messages


def _read_changes(spark: SparkSession, data_dir: str, *image_fields: str) -> DataFrame:
    image = select_fields(TAG_IMAGE, *image_fields) if image_fields else TAG_IMAGE
    return envelope.parse_changes(
        Archive(spark, data_dir).table("change_lines"), "line_text", image
    )


def cdc_daily_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of each machine's state, forward-filling days without changes."""
    changes_df = _read_changes(spark, data_dir, *TAG_KEY, "blnEnabled", TAG_VALUE)
    after_images_df = changes_df.select(
        "after.*", envelope.updated_ts(), "source.change_lsn"
    )
    return build_daily_snapshots(
        after_images_df, MACHINE_KEY, "updated_ts", ["change_lsn"]
    ).drop("change_lsn")


def cdc_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the old and new value of every field changed by an update."""
    return change_audits.changed_fields(_read_changes(spark, data_dir), MACHINE_KEY)


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields and type-mismatched numbers dropped by the envelope schema, and when they occurred."""
    return change_audits.detect_schema_drift(
        Archive(spark, data_dir).table("change_lines")
    )


def cdc_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after a newer change for the same machine, and report how late they were."""
    return change_audits.find_late_changes(
        _read_changes(spark, data_dir, *MACHINE_KEY), MACHINE_KEY
    )


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in each tag's change log that indicate a missing or corrupt event."""
    return change_audits.find_chain_breaks(_read_changes(spark, data_dir), TAG_KEY)


def cdc_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, per hour, the changes delivered by the file source, the broker or both."""
    messages_df = decode_recorded_messages(
        Archive(spark, data_dir).table("broker_records"), CHANGE_TOPIC
    )
    broker_changes_df = envelope.parse_changes(
        messages_df, image=select_fields(TAG_IMAGE, *MACHINE_KEY)
    )
    return change_audits.reconcile_sources(
        _read_changes(spark, data_dir, *MACHINE_KEY), broker_changes_df
    )


def cdc_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of commit-to-landing lag per database and day."""
    return change_audits.lag_quantiles(_read_changes(spark, data_dir, *MACHINE_KEY))


def cdc_daily_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct changed keys, for sizing state tables."""
    return change_audits.daily_distinct_tags(_read_changes(spark, data_dir, *TAG_KEY))


def broker_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets skipped by a consumer that tolerates data loss."""
    return change_audits.find_offset_gaps(
        Archive(spark, data_dir).scan("broker_records")
    )
