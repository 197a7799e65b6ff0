"""End-to-end tests for each CLI command, from argument parsing to the output table."""

from __future__ import annotations

import json

import pytest

from millrace import cli
from millrace.sources.rest import create_requests_df
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from tests.support import make_change_message, make_logging_transport, rows_of


@pytest.fixture
def lake(spark, warehouse) -> Warehouse:
    return Warehouse(spark, warehouse.root, f"{warehouse.prefix}cli")


@pytest.fixture
def run(spark, lake, monkeypatch):
    """Return a CLI runner for `lake` that uses isolated sessions so settings do not leak into other tests."""

    def build_isolated_session(master, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return session

    monkeypatch.setattr(cli, "build_session", build_isolated_session)

    def run_command(command: str, *args) -> None:
        warehouse_args = (
            []
            if command == "job"
            else ["--warehouse", lake.root.path, "--database", lake.database]
        )
        cli.main([command, *map(str, args), *warehouse_args])

    return run_command


def test_feed_ingests_files_once_and_reloads_on_full_refresh(run, lake, tmp_path):
    (tmp_path / "a.jsonl").write_text(make_change_message(1, 5))
    run("feed", "--conf", f"millrace.feed.folder={tmp_path}")
    (tmp_path / "a.jsonl").write_text(make_change_message(2, 5))
    for options, expected_machine_id in (([], 1), (["--full-refresh"], 2)):
        run("feed", "--conf", f"millrace.feed.folder={tmp_path}", *options)
        assert rows_of(Table(lake, "changes_silver").read(), "sinMachID") == [
            (expected_machine_id,)
        ]


def test_feed_reads_image_schema_keys_and_partitioning_from_settings(
    run, spark, lake, tmp_path
):
    (tmp_path / "a.jsonl").write_text(
        "\n".join(
            make_change_message(None, ts_ms, sku="x", price=ts_ms / 2)
            for ts_ms in (3, 1)
        )
    )

    def run_feed(*options: str, **settings: str) -> list[list[str]]:
        settings = {
            "folder": tmp_path,
            "image": "sku string, price decimal(5, 2)",
            "keys": "sku",
            **settings,
        }
        run(
            "feed",
            *(
                f"--conf=millrace.feed.{name}={value}"
                for name, value in settings.items()
            ),
            *options,
        )
        assert rows_of(
            spark.table(lake.catalog_name("changes_state")), "sku", "price"
        ) == [("x", 1.5)]
        tables = [Table(lake, f"changes_{layer}") for layer in ("bronze", "silver")]
        assert [table.read().count() for table in tables] == [2, 2]
        return [
            [name.partition("=")[0] for name in table.data.child_names() if "=" in name]
            for table in tables
        ]

    assert run_feed(bronze_partition_by="", silver_partition_by="db") == [[], ["db"]]
    with pytest.raises(ValueError, match="full refresh"):
        run_feed()
    assert run_feed("--full-refresh") == [["processed_dt"], []]


def test_fetch_and_download(run, spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda calls_at_once: make_logging_transport({"a": "A"}, tmp_path / "calls"),
    )
    create_requests_df(
        spark, [{"url": "a", "file_name": "a.csv"}, {"url": "b"}]
    ).write.parquet(str(tmp_path / "requests"))
    run("fetch", tmp_path / "requests")
    run("download", tmp_path / "requests", "--into", tmp_path / "landing")
    assert rows_of(Table(lake, "responses").read(), "status", "response") == [
        (200, "A"),
        (404, None),
    ]
    assert rows_of(Table(lake, "download_manifest").read(), "path") == [
        (str(tmp_path / "landing/a.csv"),)
    ]


def test_onboard_and_run_both_layers(run, lake, tmp_path):
    flow = {
        "data_flow_id": "1",
        "data_flow_group": "A",
        "source_format": "csv",
        "source_details": {"source_path_dev": "in"},
        "bronze_database_dev": lake.database,
        "bronze_table": "raw",
        "silver_database_dev": lake.database,
        "silver_table": "clean",
    }
    (tmp_path / "flows.json").write_text(json.dumps([flow]))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("id,depth\n1,2.5\n")
    run(
        "onboard",
        "flows.json",
        "--root",
        tmp_path,
        "--env",
        "dev",
        "--version",
        "v1",
        "--author",
        "tester",
    )
    for layer in ("bronze", "silver"):
        run("run-layer", layer, "--root", tmp_path, "--group", "A")
    assert rows_of(Table(lake, "clean").read()) == [(1, 2.5, None)]
    (tmp_path / "flows.json").write_text(
        json.dumps([{**flow, "silver_table": "renamed"}])
    )
    for options in (["--dry-run"], []):
        run(
            "deploy",
            "flows.json",
            "--root",
            tmp_path,
            "--env",
            "dev",
            "--version",
            "v2",
            "--author",
            "me",
            *options,
        )
        assert Table(lake, "renamed").exists() == (not options)


def test_match_files_without_ids(run, lake, tmp_path):
    (tmp_path / "records.csv").write_text("name,city\nred barn,Elm\n")
    (tmp_path / "entities.csv").write_text("name,city\nBlue Mill,Oak\nRed Barn,Elm\n")
    run("match", tmp_path / "records.csv", tmp_path / "entities.csv")
    assert rows_of(Table(lake, "matches").read(), "from", "to") == [
        ("red barn | Elm", "Red Barn | Elm")
    ]


def test_job_writes_output_as_parquet(run, spark, data_dir, tmp_path):
    run("job", "onboard_flow_specs", data_dir, "--output", tmp_path / "specs")
    assert set(rows_of(spark.read.parquet(str(tmp_path / "specs")), "layer")) == {
        ("bronze",),
        ("silver",),
    }
