"""Jobs that load the recorded CDC feed into tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import envelope
from millrace.operators.envelope import (
    EVENT_KEY,
    MACHINE_KEY,
    TAG_IMAGE,
    TAG_KEY,
    TAG_VALUE,
    Fields,
    select_fields,
)
from millrace.operators.merge_rules import get_latest_per_key, drop_null_rows
from millrace.sources.archive import Archive
from millrace.sources.messages import (
    MessageFiles,
    RecordedTopic,
    decode_recorded_messages,
)
from millrace.sources.replay import append_broker_records, write_message_files
from millrace.storage.scratch import materialize
from millrace.storage.tables import ResetNotAllowedError, Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.change_feed import ChangeFeed, CurrentState
from millrace.streaming.change_tables import (
    DeduplicatedChanges,
    HourlyStats,
    Replica,
    SilverByEventDate,
    VersionHistory,
)
from millrace.streaming.episodes import LimitEpisodes
from millrace.streaming.routing import RoutedTables, ValidatedChanges
from millrace.streaming.sinks import await_queries, start_append

log = logging.getLogger(__name__)

CHANGE_TOPIC = "plant.analog"
ADDRESS_FEED_SETTINGS = {
    "millrace.feed.image": (
        "sinMachID bigint, vchAddress string, vchFirmware string, reaSlope double, reaLastWriteValue double"
    ),
    "millrace.feed.keys": "sinMachID, vchAddress",
    "millrace.feed.bronze_partition_by": "",
    "millrace.feed.silver_partition_by": "db",
}
_READING_IMAGE = select_fields(TAG_IMAGE, *TAG_KEY, TAG_VALUE)


def _stream_file_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Archive(spark, data_dir)
        .stream("change_lines")
        .withColumnRenamed("line_text", "value")
    )


def _stream_broker_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_recorded_messages(
        Archive(spark, data_dir).stream("broker_records"), CHANGE_TOPIC
    )


def _stream_changes(
    spark: SparkSession, data_dir: str, image: Fields = TAG_IMAGE
) -> DataFrame:
    return envelope.to_bronze(_stream_file_messages(spark, data_dir), image)


def _load_file_feed(
    spark: SparkSession, data_dir: str, layers: Sequence[str], **options
) -> ChangeFeed:
    warehouse = Warehouse.scratch(spark, "changes")
    landing_dir = warehouse.root / "landing"
    write_message_files(Archive(spark, data_dir).table("change_lines"), landing_dir)
    feed = ChangeFeed(warehouse, MessageFiles(landing_dir.path), **options)
    feed.catch_up(layers)
    return feed


def _topic_settings(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "millrace.feed.source": "recorded_broker",
        "millrace.feed.path": Archive(spark, data_dir).pattern("broker_records"),
        "millrace.feed.topic": CHANGE_TOPIC,
        "millrace.feed.starting_offsets": "earliest",
    }


def _time_range_aggregates(ts_col: Column | str) -> list[Column]:
    return [F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts")]


def cdc_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change files into bronze as one parsed envelope per line, partitioned by processing date."""
    return _load_file_feed(spark, data_dir, ["bronze"]).bronze.read()


def cdc_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change files through bronze into the flattened, append-only silver table, one row per line."""
    return _load_file_feed(spark, data_dir, ["bronze", "silver"]).silver.read()


def cdc_broker_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker topic into silver, one row per record, selecting the source through settings alone."""
    feed = ChangeFeed.configured(
        Warehouse.scratch(spark, "changes"), _topic_settings(spark, data_dir)
    )
    feed.catch_up(["bronze", "silver"])
    return feed.silver.read()


def cdc_configured_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, str] = ADDRESS_FEED_SETTINGS,
) -> DataFrame:
    """Run a feed whose row image, keys and partition columns come from `settings`, and count changes per key."""
    feed = ChangeFeed.configured(
        Warehouse.scratch(spark, "changes"),
        {**_topic_settings(spark, data_dir), **settings},
    )
    feed.catch_up()
    keys = list(feed.state.rule.keys)
    counts_df = feed.silver.read().groupBy(*keys).agg(F.count("*").alias("n_changes"))
    return (
        feed.state.read()
        .join(counts_df, keys)
        .select("db", *feed.image, "updated_ts", "n_changes")
    )


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change files through bronze into a state table with the latest row per machine."""
    return _load_file_feed(spark, data_dir, ["bronze", "state"]).state.read()


def cdc_keyed_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw message in bronze under a random key so that it can be reparsed later."""
    feed = _load_file_feed(spark, data_dir, ["bronze"], keep=["key", "value"])
    return feed.bronze.read().select("key", "value", "op", "ts_ms")


def cdc_reparse_widened(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("reaOffset", "reaSlope", "reaValThresh"),
) -> DataFrame:
    """Rebuild silver from the raw messages, widening the integer `fields` to double to recover fractional values."""
    bronze = _load_file_feed(spark, data_dir, ["bronze"], keep=["key", "value"]).bronze
    reparsed_df = envelope.reparse(
        bronze.read(), {**TAG_IMAGE, **dict.fromkeys(fields, "double")}
    )
    return Table(bronze.warehouse, "changes_silver_widened").replace(
        envelope.flatten_to_silver(reparsed_df)
    )


def _count_table_rows(feed: ChangeFeed, run_no: int) -> DataFrame:
    tables = {
        "bronze": envelope.flatten_to_silver(feed.bronze.read()),
        "silver": feed.silver.read(),
        "state": feed.state.read(),
    }
    count_dfs = [
        df.selectExpr(
            f"{run_no} AS run_no",
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count(DISTINCT sinMachID) AS n_machines",
            "max(updated_ts) AS latest_ts",
        )
        for name, df in tables.items()
    ]
    return materialize(reduce(DataFrame.union, count_dfs), "table_sizes")


def cdc_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2024, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Run the feed up to `stop_at`, then on all files, then with no new input, and report row counts after each run."""
    warehouse = Warehouse.scratch(spark, "changes")
    landing_dir = warehouse.root / "landing"
    lines_df = Archive(spark, data_dir).table("change_lines")
    arrival_filters = {
        1: F.col("landed_at") < stop_at,
        2: F.col("landed_at") >= stop_at,
    }
    count_dfs = []
    for run_no in (1, 2, 3):
        if run_no in arrival_filters:
            write_message_files(
                lines_df.filter(arrival_filters[run_no]),
                landing_dir,
                f"arrival-{run_no}",
            )
        feed = ChangeFeed(warehouse, MessageFiles(landing_dir.path))
        feed.catch_up()
        count_dfs.append(_count_table_rows(feed, run_no))
    return reduce(DataFrame.union, count_dfs)


def cdc_full_refresh(
    spark: SparkSession,
    data_dir: str,
    retained_from: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Request a full refresh of two bronze tables after old source files expire, and count their rows by `op`.

    The resettable table is rebuilt from the retained files only. The protected table keeps its full history.
    """
    warehouse = Warehouse.scratch(spark, "changes")
    landing_dir = warehouse.root / "landing"
    lines_df = Archive(spark, data_dir).table("change_lines")
    expiring_files = write_message_files(
        lines_df.filter(F.col("landed_at") < retained_from), landing_dir, "old"
    )
    write_message_files(
        lines_df.filter(F.col("landed_at") >= retained_from), landing_dir, "recent"
    )
    feeds = {
        name: ChangeFeed(
            warehouse, MessageFiles(landing_dir.path), name, reset_allowed=reset_allowed
        )
        for name, reset_allowed in (("resettable", True), ("protected", False))
    }
    await_queries(*(feed.start_bronze() for feed in feeds.values()))
    expiring_files.remove()
    refreshed_names = set()
    for name, feed in feeds.items():
        try:
            feed.reset()
            refreshed_names.add(name)
        except ResetNotAllowedError as exc:
            log.warning("%s", exc)
    await_queries(*(feed.start_bronze() for feed in feeds.values()))
    bronze_dfs = [
        feed.bronze.read().select(
            F.lit(name).alias("table_name"),
            F.coalesce("op", F.lit("none")).alias("op"),
            F.lit(name in refreshed_names).alias("refreshed"),
            envelope.updated_ts(),
        )
        for name, feed in feeds.items()
    ]
    grouped_by_op = reduce(DataFrame.union, bronze_dfs).groupBy(
        "table_name", "op", "refreshed"
    )
    return grouped_by_op.agg(
        F.count("*").alias("n_rows"), *_time_range_aggregates("updated_ts")
    )


def broker_start_latest_resume(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = datetime(2024, 3, 12, 12, tzinfo=UTC),
    stop_at: datetime = datetime(2024, 3, 13, 12, tzinfo=UTC),
) -> DataFrame:
    """Subscribe at the latest offsets, stop, and resume without skipping records published during the downtime."""
    warehouse = Warehouse.scratch(spark, "changes")
    broker_log = warehouse.root / "broker_log"
    records_df = Archive(spark, data_dir).scan("broker_records")
    topic = RecordedTopic(broker_log.path, CHANGE_TOPIC, "latest")
    bronze = Table(warehouse, "changes_bronze")

    def subscribe(run_no: int) -> DataFrame:
        messages_df = topic.stream(spark, bronze.progress()).withColumn(
            "run_no", F.lit(run_no)
        )
        return envelope.to_bronze(
            messages_df, keep=["partition_no", "msg_offset", "run_no"]
        )

    appended_at = F.col("appended_at")
    append_broker_records(records_df.filter(appended_at < start_at), broker_log)
    first_run_df = subscribe(1)
    append_broker_records(
        records_df.filter((appended_at >= start_at) & (appended_at < stop_at)),
        broker_log,
    )
    await_queries(start_append(first_run_df, bronze))
    append_broker_records(records_df.filter(appended_at >= stop_at), broker_log)
    await_queries(start_append(subscribe(2), bronze))
    return bronze.read().select("partition_no", "msg_offset", "run_no", "op", "ts_ms")


def cdc_latest_per_tag(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = TAG_KEY,
    sequence: Sequence[str] = ("commit_lsn", "change_lsn"),
) -> DataFrame:
    """Backfill a state table in one batch with the latest change per `keys`, ordered by `sequence`."""
    changes_df = envelope.parse_changes(
        Archive(spark, data_dir).table("change_lines"), "line_text"
    )
    after_images_df = changes_df.select(
        "after.*", "source.commit_lsn", "source.change_lsn", envelope.updated_ts()
    )
    state = Table(
        Warehouse.scratch(spark, "changes"),
        "tag_state",
        comment="The last change of each tag",
    )
    return state.replace(
        get_latest_per_key(drop_null_rows(after_images_df, sequence), keys, sequence)
    )


def cdc_tag_state_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the source tag table, applying deletes."""
    replica = Replica(Warehouse.scratch(spark, "changes"), "tag_replica", TAG_KEY)
    await_queries(replica.follow(_stream_changes(spark, data_dir)))
    return replica.read()


def cdc_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history with every version of each machine and its validity interval."""
    history = VersionHistory(
        Warehouse.scratch(spark, "changes"), "machine_history", MACHINE_KEY
    )
    await_queries(history.follow(_stream_changes(spark, data_dir)))
    return history.read()


def cdc_hourly_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly statistics of each tag's readings, updating them when late changes arrive."""
    stats = HourlyStats(
        Warehouse.scratch(spark, "changes"), "hourly_tag_stats", TAG_KEY, TAG_VALUE
    )
    await_queries(stats.follow(_stream_changes(spark, data_dir, _READING_IMAGE)))
    return stats.read()


def cdc_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the episodes in which a tag was outside its limits. Late readings can extend, split or close an episode."""
    episodes = LimitEpisodes(
        Warehouse.scratch(spark, "changes"), "limit_episodes", TAG_KEY
    )
    changes_df = _stream_changes(
        spark,
        data_dir,
        select_fields(TAG_IMAGE, *TAG_KEY, TAG_VALUE, "reaLimitLo", "reaLimitHi"),
    )
    await_queries(
        episodes.follow(changes_df, TAG_VALUE, low="reaLimitLo", high="reaLimitHi")
    )
    return episodes.read()


def cdc_merge_broker_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the state table from files to the overlapping broker topic, and report the merge action per machine."""
    state = CurrentState(Warehouse.scratch(spark, "changes"), "machine_state")
    version = F.struct(*state.rule.sequence)
    await_queries(state.follow(_stream_changes(spark, data_dir), feed="files"))
    before_df = materialize(
        state.stored_rows().select(*MACHINE_KEY, version.alias("before")),
        "before_switch",
    )
    await_queries(
        state.follow(
            envelope.to_bronze(_stream_broker_messages(spark, data_dir)), feed="broker"
        )
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == version, "kept")
        .otherwise("updated")
    )
    joined_df = state.stored_rows().join(before_df, list(MACHINE_KEY), "left")
    return joined_df.select(*TAG_IMAGE, "updated_ts", action.alias("action"))


def cdc_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the file and broker streams and append the deduplicated changes to one table."""
    messages_df = (
        _stream_file_messages(spark, data_dir)
        .select("value")
        .union(_stream_broker_messages(spark, data_dir).select("value"))
    )
    changes_df = envelope.parse_changes(messages_df, image=_READING_IMAGE).select(
        *envelope.source_fields(*EVENT_KEY),
        "op",
        *(envelope.affected_row_image()[key].alias(key) for key in TAG_KEY),
        f"after.{TAG_VALUE}",
        envelope.updated_ts(),
    )
    deduplicated = DeduplicatedChanges(
        Warehouse.scratch(spark, "changes"), "distinct_changes"
    )
    await_queries(deduplicated.follow(changes_df))
    return deduplicated.read()


def cdc_silver_late_backfill(
    spark: SparkSession,
    data_dir: str,
    first_load_at: datetime = datetime(2024, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Load silver by event date in two batches, and count the rows the second batch inserted and skipped per date."""
    silver = SilverByEventDate(
        Warehouse.scratch(spark, "changes"), "silver_by_event_date"
    )
    messages_df = (
        Archive(spark, data_dir)
        .table("change_lines")
        .withColumnRenamed("line_text", "value")
    )
    in_first_load = F.col("landed_at") < first_load_at

    def count_by_date(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("event_date").agg(F.count("*").alias(count_col))

    silver.insert_new(
        silver.rows_of(envelope.to_bronze(messages_df.filter(in_first_load)))
    )
    counts_before_df = materialize(
        count_by_date(silver.read(), "n_before"), "before_merge"
    )
    second_load_df = materialize(
        silver.rows_of(envelope.to_bronze(messages_df.filter(~in_first_load))),
        "second_load",
    )
    silver.insert_new(second_load_df, is_stored=True)
    return (
        count_by_date(silver.read(), "n_after")
        .join(counts_before_df, "event_date", "left")
        .join(count_by_date(second_load_df, "n_offered"), "event_date", "left")
        .fillna(0)
        .withColumn("n_inserted", F.col("n_after") - F.col("n_before"))
        .selectExpr(
            "event_date",
            "n_before",
            "n_inserted",
            "n_offered - n_inserted AS n_skipped",
            "n_after",
        )
    )


def cdc_route_by_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed to one silver table per source table, and report counts and the time range for each."""
    routed_tables = RoutedTables(Warehouse.scratch(spark, "changes"), "silver")
    silver_df = envelope.flatten_to_silver(_stream_changes(spark, data_dir))
    await_queries(routed_tables.follow(silver_df))
    return (
        routed_tables.read_all(silver_df.schema)
        .groupBy("route")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sinMachID").alias("n_machines"),
            *_time_range_aggregates("updated_ts"),
        )
    )


def cdc_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid messages into bronze, and return the quarantined messages with their rejection reasons."""
    validated = ValidatedChanges(Warehouse.scratch(spark, "changes"), "changes")
    await_queries(
        validated.follow(_stream_file_messages(spark, data_dir).drop("landed_at"))
    )
    return validated.quarantine.read().withColumnRenamed("value", "line_text")
