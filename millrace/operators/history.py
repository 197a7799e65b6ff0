"""Build version history and daily snapshots from the changes to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.instants import utc_date
from millrace.operators.merge_rules import get_latest_per_key
from millrace.operators.ordered import with_lead
from millrace.storage.scratch import materialize, materialize_with_metrics


def build_version_history(
    changes_df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and `valid_from`, with `valid_to` set to the next version's start."""
    versions_df = materialize(
        get_latest_per_key(changes_df, [*keys, "valid_from"], tiebreakers), "versions"
    )
    return with_lead(versions_df, keys, ["valid_from"], valid_to="valid_from")


def build_daily_snapshots(
    changes_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Return each key's latest change as of the end of every `state_date` on which any key changed.

    Changes are first deduplicated by key and day, which limits each key to one row per day. Each row is then
    forward-filled until the key's next change; `idle_days` is the number of days since the last change.
    """
    dated_df = changes_df.withColumn("_day", F.unix_date(utc_date(timestamp_col)))
    end_of_day_df, metrics = materialize_with_metrics(
        get_latest_per_key(dated_df, [*keys, "_day"], [timestamp_col, *tiebreakers]),
        "closing",
        days=F.collect_set("_day"),
    )
    days = sorted(metrics["days"])
    days_array = F.from_json(F.lit(str(days)), "array<int>")
    end_index = F.lead("_from", default=len(days) + 1).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    start_index = F.array_position(days_array, F.col("_day")).cast("int")
    intervals_df = end_of_day_df.withColumn("_from", start_index).withColumn(
        "_until", end_index
    )
    snapshot_day = F.explode(
        F.slice(days_array, F.col("_from"), F.col("_until") - F.col("_from"))
    )
    return intervals_df.withColumn("_state_day", snapshot_day).select(
        F.date_from_unix_date("_state_day").alias("state_date"),
        *changes_df.columns,
        (F.col("_state_day") - F.col("_day")).alias("idle_days"),
    )
