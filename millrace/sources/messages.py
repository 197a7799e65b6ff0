"""Streaming sources of text messages, backed by JSON Lines files or a Kafka topic.

Every source returns string columns `key` and `value`, so downstream jobs can use them interchangeably.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sizing import estimate_size_bytes, repartition_if_underutilized
from millrace.sources.archive import SCHEMAS
from millrace.storage.location import Location
from millrace.storage.tables import FILE_STREAM_OPTIONS

SETTINGS_PREFIX = "millrace.feed."
# Settings under this prefix that configure a feed's tables rather than its source.
TABLE_SETTINGS = ("image", "keys", "bronze_partition_by", "silver_partition_by")

_OPTION_PREFIX = "option."


class MessageSource(Protocol):
    def stream(self, spark: SparkSession, checkpoint_dir: Location) -> DataFrame:
        """Return the message stream for the single streaming query that checkpoints to `checkpoint_dir`."""


@dataclass(frozen=True)
class MessageFiles:
    """File source that emits one message, with a random key, per line of each new file matching `pattern`."""

    folder: str
    pattern: str = "*.jsonl"
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint_dir: Location) -> DataFrame:
        options = dict(FILE_STREAM_OPTIONS)
        if self.max_files_per_batch:
            del options["maxBytesPerTrigger"]
            options["maxFilesPerTrigger"] = str(self.max_files_per_batch)
        lines_df = spark.readStream.options(**options).text(
            f"{self.folder}/{self.pattern}"
        )
        return lines_df.selectExpr("uuid() AS key", "value")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode binary Kafka records to text messages with partition and offset. Invalid UTF-8 becomes null."""
    return records_df.selectExpr(
        "try_validate_utf8(CAST(key AS STRING)) AS key",
        "try_validate_utf8(CAST(value AS STRING)) AS value",
        "`partition` AS partition_no",
        "`offset` AS msg_offset",
    )


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka source that uses SASL_SSL/PLAIN when `username` is set. Requires Spark's Kafka connector.

    A partition with more than `max_records_per_task` records in a batch is split across several tasks.
    `options` are passed to the reader unchanged and override the other settings. `options` and `password` are
    excluded from the repr, and Spark redacts the option that contains the password.
    """

    servers: str
    topic: str
    username: str = ""
    password: str = field(default="", repr=False)
    request_timeout_ms: int = 60_000
    session_timeout_ms: int = 120_000
    max_offsets_per_batch: int = 5_000
    max_records_per_task: int = 100_000
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "kafka.request.timeout.ms": str(self.request_timeout_ms),
            "kafka.session.timeout.ms": str(self.session_timeout_ms),
            "maxOffsetsPerTrigger": str(self.max_offsets_per_batch),
            "maxRecordsPerPartition": str(self.max_records_per_task),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.username:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
            )
        return {**options, **self.options}

    def stream(self, spark: SparkSession, checkpoint_dir: Location) -> DataFrame:
        return decode_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


def decode_recorded_messages(records_df: DataFrame, topic: str) -> DataFrame:
    """Filter recorded broker records to `topic` and decode them to text messages."""
    kafka_df = records_df.filter(F.col("topic") == topic).selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        "partition_no AS `partition`",
        "msg_offset AS `offset`",
    )
    return decode_records(kafka_df)


@dataclass(frozen=True)
class RecordedTopic:
    """Source that replays a topic from existing or newly arriving Parquet files of broker records at `path`.

    As in Kafka, `latest` skips existing records on the first start only, not on restarts.
    """

    path: str
    topic: str
    starting_offsets: str = "latest"

    def __post_init__(self):
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"starting_offsets must be 'earliest' or 'latest', not {self.starting_offsets!r}"
            )

    def stream(self, spark: SparkSession, checkpoint_dir: Location) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS["broker_records"]).options(
            **FILE_STREAM_OPTIONS
        )
        records_df = reader.parquet(self.path)
        existing_df = spark.read.schema(SCHEMAS["broker_records"]).parquet(self.path)
        if self.starting_offsets == "latest":
            records_df = records_df.filter(
                self._follows_first_start(
                    existing_df, checkpoint_dir / "first-start.json"
                )
            )
        return decode_recorded_messages(
            repartition_if_underutilized(
                records_df, "msg_offset", n_bytes=estimate_size_bytes(existing_df)
            ),
            self.topic,
        )

    def _follows_first_start(
        self, existing_df: DataFrame, offsets_file: Location
    ) -> Column:
        """Build a filter for records past the partition end offsets saved to `offsets_file` on the first start."""
        if not offsets_file.exists():
            end_offsets = existing_df.filter(F.col("topic") == self.topic).groupBy(
                "partition_no"
            )
            end_offsets = end_offsets.agg(
                F.array(F.max("msg_offset"), F.max(F.unix_micros("appended_at")))
            )
            offsets_file.publish_text(json.dumps(dict(end_offsets.collect())))
        end_offsets = F.from_json(
            F.lit(offsets_file.read_text()), "map<string, array<bigint>>"
        )
        end = F.try_element_at(end_offsets, F.col("partition_no").cast("string"))
        # The timestamp check keeps new records from partitions whose offsets were reset.
        return (
            end.isNull()
            | (F.col("msg_offset") > end[0])
            | (F.unix_micros("appended_at") > end[1])
        )


_SOURCE_TYPES = {
    "files": MessageFiles,
    "broker": KafkaTopic,
    "recorded_broker": RecordedTopic,
}


def _get_prefixed_settings(prefix: str, settings: Mapping[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }


def create_source_from_settings(settings: Mapping[str, str]) -> MessageSource:
    """Create a message source from `settings`, such as `spark.conf.getAll`.

    `millrace.feed.source` is `files` (the default), `broker` or `recorded_broker`. Each field of that
    source maps to a setting such as `millrace.feed.topic`. Settings for other source types are ignored.
    `millrace.feed.option.NAME` passes an additional option NAME to the Kafka reader.
    """
    feed_settings = _get_prefixed_settings(SETTINGS_PREFIX, settings)
    source_type = feed_settings.pop("source", "files")
    if source_type not in _SOURCE_TYPES:
        raise ValueError(
            f"{SETTINGS_PREFIX}source must be one of {sorted(_SOURCE_TYPES)}, not {source_type!r}"
        )
    known_keys = {
        setting.name
        for source_cls in _SOURCE_TYPES.values()
        for setting in fields(source_cls)
    } - {"options"}
    if (
        unknown_keys := {
            key for key in feed_settings if not key.startswith(_OPTION_PREFIX)
        }
        - known_keys
        - set(TABLE_SETTINGS)
    ):
        raise ValueError(
            f"unknown settings under {SETTINGS_PREFIX}: {sorted(unknown_keys)}"
        )
    feed_settings["options"] = _get_prefixed_settings(_OPTION_PREFIX, feed_settings)
    source_cls = _SOURCE_TYPES[source_type]
    return source_cls(
        **{
            setting.name: feed_settings[setting.name]
            for setting in fields(source_cls)
            if setting.name in feed_settings
        }
    )
