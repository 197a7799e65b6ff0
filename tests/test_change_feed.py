"""Tests for CDC message parsing and streaming CDC tables across batches, restarts and replays."""

from __future__ import annotations

import json
import random
import subprocess
import sys
from datetime import UTC, datetime
from itertools import groupby, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.operators import change_audits, envelope
from millrace.operators.envelope import MACHINE_KEY, TAG_IMAGE, TAG_KEY, TAG_VALUE
from millrace.operators.joins import lookup
from millrace.sources.archive import SCHEMAS
from millrace.sources.messages import (
    KafkaTopic,
    MessageFiles,
    RecordedTopic,
    create_source_from_settings,
    decode_recorded_messages,
)
from millrace.sources.replay import append_broker_records
from millrace.storage.tables import ResetNotAllowedError
from millrace.streaming.change_feed import ChangeFeed
from millrace.streaming.change_tables import (
    DeduplicatedChanges,
    HourlyStats,
    Replica,
    SilverByEventDate,
    VersionHistory,
)
from millrace.streaming.episodes import LimitEpisodes
from millrace.streaming.routing import RoutedTables, ValidatedChanges
from millrace.streaming.sinks import await_queries
from tests.support import (
    make_change_message,
    delete_last_commit,
    create_df,
    max_partition_fraction,
    local_path,
    rows_of,
)

READING_IMAGE = envelope.select_fields(TAG_IMAGE, *TAG_KEY, TAG_VALUE)
HOUR, DAY = 3_600_000, 86_400_000


class LandingZone:
    """A landing directory that tests write CDC files to."""

    def __init__(self, warehouse):
        self.warehouse = warehouse
        self.folder = local_path((warehouse.root / "landing").make_folder())
        self.source = MessageFiles(str(self.folder))

    def add(self, *lines: str) -> None:
        """Write `lines` to a new file whose name sorts before all earlier files."""
        file = self.folder / f"{99 - len(list(self.folder.iterdir()))}.jsonl"
        file.write_text("".join(f"{line}\n" for line in lines))

    def messages(self):
        return self.source.stream(self.warehouse.spark, self.warehouse.root)

    def changes(self):
        return envelope.to_bronze(self.messages(), READING_IMAGE)


@pytest.fixture
def landing(warehouse) -> LandingZone:
    return LandingZone(warehouse)


def parse_change_lines(spark, *lines, image_schema=TAG_IMAGE):
    return envelope.parse_changes(
        create_df(spark, list(enumerate(lines)), "line_id long, value string"),
        image=image_schema,
    )


def test_type_mismatches_become_null_and_valid_fields_are_preserved(spark):
    line = make_change_message(
        1,
        5,
        "2.5",
        reaSlope=0.5,
        blnTrim=True,
        intColor="3",
        reaOffset=2**63,
        reaLimitHi=26,
        SINLINEID=4,
    )
    after = parse_change_lines(spark, line).first().after.asDict()
    assert {name: value for name, value in after.items() if value is not None} == {
        "sinMachID": 1,
        "sinAnalogID": 1,
        "reaLimitHi": "26",
    }


def test_classifies_invalid_messages_by_rejection_reason(spark):
    valid = make_change_message(1, 5)
    # The invalid messages are deliberately malformed for this test.
    expected_reasons = {
        valid: None,
        f" {valid}\t": None,
        make_change_message(1, 5, op="d"): None,
        make_change_message(1, 5, reaSlope="steep"): None,
        **dict.fromkeys(["", " \t"], "blank"),
        **dict.fromkeys(
            [
                "hello",
                valid[:-1],
                valid + "}",
                valid + valid,
                f"{valid},{valid}",
                f"{valid}] x",
            ],
            "not_json",
        ),
        **dict.fromkeys(
            [
                valid.replace('"', "'"),
                valid.replace("null", "NaN"),
                valid.replace("dbo", "d\\qo"),
            ],
            "not_json",
        ),
        **dict.fromkeys(
            [
                "null",
                "7",
                f"[{valid}]",
                '{"payload": []}',
                '{"Payload": {}}',
                '{"a": 1, "a": 2}',
            ],
            "no_payload",
        ),
        **dict.fromkeys(
            [
                make_change_message(1, None),
                *(valid.replace(": 5}", f": {t}}}") for t in ("5.0", '"5"', 2**63)),
            ],
            "no_time",
        ),
        **dict.fromkeys(
            [
                make_change_message(None, 5),
                make_change_message("1", 5),
                make_change_message(1.0, 5),
            ],
            "no_key",
        ),
    }
    classified_df = parse_change_lines(spark, *expected_reasons).withColumn(
        "reason", envelope.rejection_reason("value", MACHINE_KEY)
    )
    assert dict(classified_df.select("value", "reason").collect()) == expected_reasons
    unparseable_df = classified_df.filter(
        "reason IN ('blank', 'not_json', 'no_payload')"
    )
    assert set(rows_of(unparseable_df, *envelope.PAYLOAD_COLUMNS)) == {(None,) * 5}


def test_timestamps_are_exact_and_null_on_overflow(spark):
    timestamps = [1_704_067_203_123, -1, 2_200_000_000_001, 2**62]
    actual_df = parse_change_lines(
        spark, *(make_change_message(1, ts_ms) for ts_ms in timestamps)
    ).select(F.unix_micros(envelope.updated_ts()))
    assert [row[0] for row in actual_df.collect()] == [
        1_704_067_203_123_000,
        -1000,
        2_200_000_000_001_000,
        None,
    ]


def test_feed_processes_messages_exactly_once_across_restarts(
    spark, warehouse, landing
):
    feed = ChangeFeed(warehouse, landing.source, keep=["key"])
    feed.catch_up()
    assert feed.silver.read().isEmpty() and feed.state.read().isEmpty()
    landing.add(
        make_change_message(1, 1000, 1.5),
        make_change_message(1, 3123, 2.5),
        make_change_message(2, 1000, 7.0),
    )
    (landing.folder / "notes.txt").write_text(make_change_message(9, 1))
    feed.catch_up()
    landing.add(
        make_change_message(1, 2000, 9.9),
        make_change_message(1, 3123, 2.5),
        make_change_message(2, 4000, op="d"),
        "not json",
    )
    feed.catch_up()
    keys = rows_of(feed.bronze.read(), "key")
    for table in (feed.bronze, feed.silver, feed.state):
        delete_last_commit(table.progress())
    feed = ChangeFeed(warehouse, landing.source, keep=["key"])
    feed.catch_up()
    assert rows_of(feed.bronze.read(), "key") == keys and len(set(keys)) == 7
    assert rows_of(feed.silver.read(), "sinMachID") == [
        (None,),
        (None,),
        (1,),
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    assert rows_of(feed.state.read(), "sinMachID", TAG_VALUE) == [(1, 2.5), (2, 7.0)]
    assert feed.state.read().columns == feed.silver.read().columns
    assert feed.bronze.data.child_names("processed_dt=")
    assert feed.silver.stored_properties()["quality"] == "silver"
    assert spark.catalog.getTable(feed.view_name).isTemporary


def test_feed_runs_with_processing_time_trigger(warehouse, landing):
    feed = ChangeFeed(warehouse, landing.source, image=READING_IMAGE)
    queries = feed.start(every="200 milliseconds")
    try:
        for ts_ms in (1, 2):
            landing.add(make_change_message(1, ts_ms, float(ts_ms)))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows_of(feed.silver.read(), TAG_VALUE) == [(1.0,), (2.0,)]
    assert rows_of(feed.state.read(), TAG_VALUE) == [(2.0,)]


def test_full_refresh_rebuilds_all_tables_and_resumes_ingestion(warehouse, landing):
    feed = ChangeFeed(warehouse, landing.source, image=READING_IMAGE)
    landing.add(make_change_message(1, 1))
    landing.add(make_change_message(2, 2))
    feed.catch_up()
    (landing.folder / "99.jsonl").write_text("")
    feed = ChangeFeed(warehouse, landing.source)
    feed.reset()
    assert feed.state.read().isEmpty()
    feed.catch_up()
    landing.add(make_change_message(3, 3, vchUnits="°C"))
    feed.catch_up()
    for table in (feed.silver, feed.state):
        assert rows_of(table.read(), "sinMachID", "vchUnits") == [(2, None), (3, "°C")]


def test_protected_table_blocks_full_refresh_of_all_tables(warehouse, landing):
    landing.add(make_change_message(1, 1))
    ChangeFeed(warehouse, landing.source, reset_allowed=False).catch_up(["bronze"])
    feed = ChangeFeed(warehouse, landing.source)
    feed.catch_up(["silver"])
    with pytest.raises(ResetNotAllowedError, match="changes_bronze"):
        feed.reset()
    assert feed.bronze.read().count() == feed.silver.read().count() == 1


def test_deletes_persist_across_restarts(warehouse, landing):
    batches = [
        [
            make_change_message(1, 10, 1.0),
            make_change_message(1, 20, op="d"),
            make_change_message(2, 10, op="d"),
            make_change_message(3, 10, 3.0),
            make_change_message(4, 10, 4.0),
        ],
        [
            make_change_message(1, 15, 1.5),
            make_change_message(2, 11, 2.0),
            make_change_message(3, 10, op="d"),
            make_change_message(4, 9, op="d"),
        ],
    ]
    for lines in batches:
        landing.add(*lines)
        replica = Replica(warehouse, "replica", TAG_KEY)
        await_queries(replica.follow(landing.changes()))
    assert rows_of(replica.read(), "sinMachID", TAG_VALUE) == [(2, 2.0), (4, 4.0)]


def test_late_versions_split_validity_intervals(warehouse, landing, either_join):
    rng = random.Random(4)
    events = [
        (rng.choice([7, rng.randrange(12)]), rng.randrange(60), f"{n:04d}")
        for n in range(240)
    ]
    latest_values = {
        (machine_id, ts_ms): float(lsn) for machine_id, ts_ms, lsn in events
    }
    rng.shuffle(events)
    history = VersionHistory(warehouse, "history", MACHINE_KEY, small_segment_bytes=0)
    for batch in (events[:150], events[150:220], events[200:]):
        landing.add(
            *(
                make_change_message(machine_id, ts_ms, float(lsn), lsn=lsn)
                for machine_id, ts_ms, lsn in batch
            )
        )
        await_queries(history.follow(landing.changes()))
    delete_last_commit(history.progress())
    await_queries(history.follow(landing.changes()))
    valid_to = {
        key: min(
            (t for m, t in latest_values if m == key[0] and t > key[1]), default=None
        )
        for key in latest_values
    }
    actual = rows_of(
        history.read(),
        "sinMachID",
        F.unix_millis("valid_from"),
        F.unix_millis("valid_to"),
        TAG_VALUE,
        "is_current",
    )
    assert actual == sorted(
        (*key, valid_to[key], value, valid_to[key] is None)
        for key, value in latest_values.items()
    )


def test_hourly_stats_include_late_events_without_double_counting(warehouse, landing):
    stats = HourlyStats(warehouse, "stats", TAG_KEY, TAG_VALUE)
    for lines in (
        [
            make_change_message(1, 5, 1.0),
            make_change_message(1, 400 * DAY),
            make_change_message(1, -1, 9.0),
        ],
        [make_change_message(1, 6, 4.0), make_change_message(1, 7)],
    ):
        landing.add(*lines)
        await_queries(stats.follow(landing.changes()))
    delete_last_commit(stats.progress())
    await_queries(stats.follow(landing.changes()))
    metric_columns = "n_events", "n_values", "min_value", "max_value", "avg_value"
    assert rows_of(stats.read(), F.unix_millis("hour_start"), *metric_columns) == [
        (-HOUR, 1, 1, 9.0, 9.0, 9.0),
        (0, 3, 2, 1.0, 4.0, 2.5),
        (400 * DAY, 1, 0, None, None, None),
    ]


def test_deduplicates_across_restarts(warehouse, landing, either_join):
    for lines in (
        [
            make_change_message(1, 1),
            make_change_message(1, 1),
            make_change_message(3, 3),
            "not json",
        ],
        [make_change_message(1, 1), make_change_message(2, 2)],
    ):
        landing.add(*lines)
        deduplicated = DeduplicatedChanges(warehouse, "distinct")
        await_queries(
            deduplicated.follow(landing.changes().select("after.sinMachID", "source.*"))
        )
    assert rows_of(deduplicated.read(), "sinMachID") == [(1,), (2,), (3,)]


def test_backfill_writes_only_date_partitions_with_new_rows(spark, warehouse):
    silver = SilverByEventDate(warehouse, "silver")

    def load_and_list_files(*timestamps: int) -> set[str]:
        messages_df = create_df(
            spark,
            [(make_change_message(1, ts_ms),) for ts_ms in timestamps],
            "value string",
        )
        silver.insert_new(silver.rows_of(envelope.to_bronze(messages_df)))
        return set(silver.read().inputFiles())

    files_before = load_and_list_files(1, DAY + 1, DAY + 1)
    files_after = load_and_list_files(1, DAY + 2)
    assert files_before < files_after and all(
        "event_date=1970-01-02" in path for path in files_after - files_before
    )
    assert load_and_list_files(1, DAY + 2) == files_after
    assert silver.read().count() == 3


def test_routes_rows_to_separate_tables_exactly_once(spark, warehouse, landing):
    for source_tables in (["a b", "a/b", "A B", "a b"], ["a b", "../é'", None]):
        landing.add(
            *(make_change_message(1, 1, table=table) for table in source_tables)
        )
        routed = RoutedTables(warehouse, "silver")
        await_queries(routed.follow(envelope.flatten_to_silver(landing.changes())))
    delete_last_commit(routed.folder / "progress")
    landing.add()
    await_queries(routed.follow(envelope.flatten_to_silver(landing.changes())))
    row_counts = {
        route: table.read().count()
        for route, table in RoutedTables(warehouse, "silver").tables().items()
    }
    assert row_counts == {
        "plant.dbo.a b": 3,
        "plant.dbo.a/b": 1,
        "plant.dbo.A B": 1,
        "plant.dbo.../é'": 1,
        "unrouted": 1,
    }


def test_batch_exceeding_max_routes_writes_nothing(spark, warehouse):
    messages_df = create_df(
        spark,
        [(make_change_message(1, 1, table=table),) for table in "abc"],
        "value string",
    )
    routed = RoutedTables(warehouse, "silver", max_routes=2)
    with pytest.raises(ValueError, match="max_routes"):
        routed.append(
            envelope.flatten_to_silver(envelope.to_bronze(messages_df, READING_IMAGE)),
            0,
        )
    assert routed.tables() == {}


def test_writes_each_message_to_bronze_or_quarantine_exactly_once(warehouse, landing):
    validated = ValidatedChanges(warehouse, "changes")
    landing.add(make_change_message(1, 1), "oops", "oops", "")
    await_queries(validated.follow(landing.messages()))
    delete_last_commit(validated.bronze.progress())
    await_queries(validated.follow(landing.messages()))
    assert rows_of(validated.bronze.read(), "after.sinMachID") == [(1,)]
    assert rows_of(validated.quarantine.read(), "value", "reason") == [
        ("", "blank"),
        *[("oops", "not_json")] * 2,
    ]


def test_creates_source_from_settings_and_hides_passwords_in_repr(spark):
    # These are dummy credentials for the test.
    config = {
        "folder": "/in",
        "servers": "broker.example:9093",
        "topic": "t",
        "username": "me",
        "password": 'pa"ss',
    }
    config = {f"millrace.feed.{name}": value for name, value in config.items()}
    assert create_source_from_settings(config) == MessageFiles("/in")
    topic = create_source_from_settings({**config, "millrace.feed.source": "broker"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "subscribe": "t",
        "kafka.request.timeout.ms": "60000",
        "kafka.session.timeout.ms": "120000",
        "maxOffsetsPerTrigger": "5000",
        "maxRecordsPerPartition": "100000",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            'org.apache.kafka.common.security.plain.PlainLoginModule required username="me" password="pa\\"ss";'
        ),
    }
    assert 'pa"ss' not in repr(topic)
    extra_options = {
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.ssl.truststore.password": "made-up",
    }
    extra_config = {
        f"millrace.feed.option.{name}": value for name, value in extra_options.items()
    }
    custom_topic = create_source_from_settings(
        {**config, **extra_config, "millrace.feed.source": "broker"}
    )
    assert (
        custom_topic.reader_options() == topic.reader_options() | extra_options
        and "made-up" not in repr(custom_topic)
    )
    assert (
        "kafka.sasl.mechanism"
        not in KafkaTopic("broker.example:9092", "t").reader_options()
    )
    for invalid_config in (
        {"millrace.feed.source": "pigeon"},
        {"millrace.feed.topik": "t"},
    ):
        with pytest.raises(ValueError):
            create_source_from_settings({**config, **invalid_config})


def broker_records(spark, *records):
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (topic, partition, offset, timestamp, None, value)
        for topic, partition, offset, value in records
    ]
    return create_df(spark, rows, SCHEMAS["broker_records"])


def test_invalid_utf8_is_unparseable_even_inside_valid_json(spark):
    # The second value is deliberately corrupted for this test.
    values = [
        make_change_message(1, 1).encode(),
        make_change_message(1, 1).encode().replace(b"dbo", b"d\xffo"),
        None,
    ]
    messages_df = decode_recorded_messages(
        broker_records(spark, *(("t", 0, i, value) for i, value in enumerate(values))),
        "t",
    )
    assert rows_of(envelope.parse_changes(messages_df), "msg_offset", "op") == [
        (0, "u"),
        (1, None),
        (2, None),
    ]


def test_latest_starting_offsets_skip_only_records_before_first_start(spark, warehouse):
    broker_log = warehouse.root / "log"
    feed = ChangeFeed(
        warehouse,
        RecordedTopic(broker_log.path, "t"),
        keep=["partition_no", "msg_offset"],
    )
    for records in (
        [("t", 0, 5, b"")],
        [("t", 0, 9, b""), ("t", 1, 2, b""), ("T", 0, 99, b"")],
        [("t", 0, 10, None)],
    ):
        append_broker_records(broker_records(spark, *records), broker_log)
        feed.catch_up(["bronze"])
    assert rows_of(feed.bronze.read(), "partition_no", "msg_offset") == [
        (0, 9),
        (0, 10),
        (1, 2),
    ]


def test_schema_drift_reports_unknown_fields_and_numeric_type_mismatches(spark):
    after = {
        "sinMachId": None,
        "intColor": 2**63,
        "reaSlope": 1.0,
        TAG_VALUE: 3,
        "vchUnits": 5,
        "blnTrim": None,
    }
    line = json.dumps(
        {
            "extra": 1,
            "payload": {
                "after": after,
                "before": {TAG_VALUE: "3"},
                "source": [],
                "ts_ms": "5",
            },
        }
    )
    lines_df = create_df(
        spark,
        [(text, None) for text in (line, line, line + "x")],
        "line_text string, landed_at timestamp",
    )
    assert rows_of(
        change_audits.detect_schema_drift(lines_df),
        "block",
        "field",
        "problem",
        "n_lines",
    ) == [
        ("after", "intColor", "misfit", 2),
        ("after", "reaSlope", "misfit", 2),
        ("after", "sinMachId", "unknown", 2),
        ("before", TAG_VALUE, "misfit", 2),
        ("payload", "ts_ms", "misfit", 2),
    ]


def test_parses_json_once_when_filtering_on_multiple_fields(spark):
    messages_df = spark.range(5).selectExpr("string(id) AS value")
    changes_df = envelope.parse_changes(messages_df)
    filtered_df = changes_df.filter(
        "op = 'u' AND ts_ms > 0 AND after.sinMachID = 7"
    ).select("after.*")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_rejects_message_with_forged_end_sentinel(spark):
    """Read the sentinel in a separate process to simulate what an attacker with the source code could learn."""
    script = "from millrace.functions import json_values; print(json_values._END)"
    guessed_sentinel = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], text=True
    ).strip()
    # Synthetic malicious input for this test.
    forged_df = create_df(
        spark,
        [(f'{make_change_message(1, 5)},{{"{guessed_sentinel}":true}}] junk',)],
        "value string",
    )
    assert rows_of(
        envelope.to_bronze(forged_df, keep=["value"]),
        envelope.rejection_reason("value", MACHINE_KEY),
    ) == [("not_json",)]


def test_hot_key_history_lookup_avoids_partition_skew(
    spark, warehouse, landing, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    history = VersionHistory(warehouse, "history", MACHINE_KEY)
    partition_fractions = []

    def lookup_spy(df, *args):
        joined_df = lookup(df, *args)
        partition_fractions.extend(
            [max_partition_fraction(df), max_partition_fraction(joined_df)]
        )
        return joined_df

    monkeypatch.setattr("millrace.streaming.change_tables.lookup", lookup_spy)
    for timestamps in (range(10, 4000), [5, 0]):
        landing.add(
            *(
                make_change_message(7 if ts_ms % 10 else ts_ms, ts_ms)
                for ts_ms in timestamps
            )
        )
        await_queries(history.follow(landing.changes()))
    assert (
        history.read().count() == 3992
        and len(partition_fractions) == 2
        and max(partition_fractions) < 0.5
    )


def test_late_readings_extend_split_merge_and_close_episodes(warehouse, landing):
    rng = random.Random(4)
    values = rng.choices([-9, 0, 7, 8, 9], k=120)
    readings = [
        (rng.randrange(3), rng.randrange(25), f"{lsn:03d}", value)
        for lsn, value in enumerate(values)
    ]
    rng.shuffle(readings)
    episodes = LimitEpisodes(warehouse, "episodes", MACHINE_KEY)

    def compute_expected_episodes(ingested_readings) -> list[tuple]:
        latest_readings = sorted(
            {
                (machine_id, ts_ms): value
                for machine_id, ts_ms, _, value in sorted(ingested_readings)
            }.items()
        )
        by_limit_state = groupby(
            latest_readings, lambda item: (item[0][0], (item[1] > 5) - (item[1] < -5))
        )
        runs = [(key, list(run)) for key, run in by_limit_state]
        end_times = [
            run[0][0][1] if key[0] == prev_key[0] else None
            for (prev_key, _), (key, run) in pairwise(runs)
        ] + [None]
        return [
            (
                machine_id,
                run[0][0][1],
                end,
                "high" if sign > 0 else "low",
                len(run),
                sign * max(abs(v) for _, v in run),
            )
            for ((machine_id, sign), run), end in zip(runs, end_times)
            if sign
        ]

    def run_stream() -> list[tuple]:
        await_queries(
            episodes.follow(
                envelope.to_bronze(landing.messages()),
                TAG_VALUE,
                "reaLimitLo",
                "reaLimitHi",
            )
        )
        return rows_of(
            episodes.read().withColumns(
                {name: F.unix_millis(name) for name in ("started_ts", "ended_ts")}
            )
        )

    limits = {"reaLimitHi": "5", "reaLimitLo": -5}
    for start, end in pairwise([0, 60, 112, 117, 120]):
        landing.add(
            *(
                make_change_message(m, t, value, lsn=lsn, **limits)
                for m, t, lsn, value in readings[start:end]
            )
        )
        assert run_stream() == compute_expected_episodes(readings[:end])
        delete_last_commit(episodes.progress())
    episodes.reset()
    assert run_stream() == compute_expected_episodes(readings)
