"""Tests that retrying a partially completed task (e.g. after executor loss) neither loses nor duplicates data."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from millrace.flows.layers import FlowTable
from millrace.flows.specs import SilverSpec
from millrace.operators.downloads import download_files
from millrace.sources.messages import MessageFiles
from millrace.sources.rest import create_requests_df
from millrace.sources.transport import Response, Transport
from millrace.storage.location import Location
from millrace.storage.scratch import materialize_with_count
from millrace.streaming.change_feed import ChangeFeed
from tests.support import make_change_message, fail_first_task_attempt, rows_of


def test_change_feed_writes_one_row_per_message(warehouse, tmp_path):
    class FlakyMessageFiles(MessageFiles):
        def stream(self, spark, progress):
            return fail_first_task_attempt(super().stream(spark, progress))

    for file_no in range(3):
        (tmp_path / f"{file_no}.jsonl").write_text(
            "\n".join(make_change_message(machine, file_no) for machine in range(50))
        )
    feed = ChangeFeed(warehouse, FlakyMessageFiles(str(tmp_path)), keep=["key"])
    feed.catch_up()
    assert (
        feed.silver.read().count()
        == feed.bronze.read().select("key").distinct().count()
        == 150
    )
    assert feed.state.read().count() == 50


@pytest.mark.parametrize("cluster_by", [[], ["id"]])
def test_data_quality_metrics_count_each_row_once(spark, warehouse, cluster_by):
    spec = SilverSpec(
        "silver",
        "1",
        "A",
        "raw.t",
        "clean.t",
        {"even": "id % 2 = 0"},
        "v1",
        "tester",
        None,
        cluster_by,
    )
    table = FlowTable(warehouse, spec)
    df = spark.range(100, numPartitions=3)
    table.declare(df.schema)
    table.append_checked(fail_first_task_attempt(df), 0, cluster_by, quarantine=False)
    assert rows_of(table.account(), "n_in", "n_dropped", "n_out") == [(100, 50, 50)]


def test_materialized_results_are_complete(spark):
    materialized_df, n_rows = materialize_with_count(
        fail_first_task_attempt(spark.range(100, numPartitions=3)), "numbers"
    )
    assert n_rows == materialized_df.count() == 100


def test_interrupted_download_is_retried(spark, tmp_path):
    class FlakyTransport(Transport):
        def send(self, request, attempt, timeout_seconds):
            def iter_chunks():
                yield b"first half, "
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("lost on purpose")
                yield b"second half"

            return Response(200, iter_chunks())

    requests = create_requests_df(
        spark, [{"url": "https://a.example/x", "file_name": "x.csv"}]
    )
    assert rows_of(
        download_files(requests, Location(spark, str(tmp_path)), FlakyTransport()),
        "landed",
    ) == [(True,)]
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "x.csv": "first half, second half"
    }
