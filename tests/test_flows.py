"""Tests for onboarding flows and running their bronze and silver layers from the spec tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from millrace.flows.deployment import Deployment
from millrace.flows.layers import FlowRunner
from millrace.flows.onboarding import InvalidFlowsError, SpecTables
from millrace.operators.expectations import (
    drop_invalid_rows,
    get_invalid_rows,
    rule_report,
)
from millrace.storage.tables import SourceRebuiltError
from tests.support import delete_last_commit, create_df, rows_of, count_shuffled_rows

CONFIG = {
    "zones.ddl": "id bigint, depth double",
    "rules.json": json.dumps(
        {"expect_or_drop": {"has_id": "id IS NOT NULL", "deep": "metres > 1"}}
    ),
    "misspelt.json": json.dumps({"expect_or_dorp": {"has_id": "id IS NOT NULL"}}),
    "columns.json": json.dumps(
        [{"target_table": "zones_1", "select_exp": ["id", "depth * 2 AS metres"]}]
    ),
}


def make_flow_spec(flow_id: str, group: str = "A", **overrides) -> dict:
    return {
        "data_flow_id": flow_id,
        "data_flow_group": group,
        "source_format": "files",
        "source_details": {"source_path_dev": "in", "source_schema_path": "zones.ddl"},
        "bronze_database_dev": "raw",
        "bronze_table": f"zones_{flow_id}",
        "bronze_reader_options": {
            "files.format": "csv",
            "files.rescuedDataColumn": "_extra",
            "header": "true",
        },
        **overrides,
    }


SILVER_FLOW = make_flow_spec(
    "1",
    silver_database_dev="clean",
    silver_table="zones_1",
    silver_transformation_json_dev="columns.json",
    silver_data_quality_expectations_json_dev="rules.json",
    silver_cluster_by=["id"],
)


@pytest.fixture
def onboard(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in CONFIG.items():
        (tmp_path / name).write_text(text)

    def onboard_flows(*flows: dict, **options) -> SpecTables:
        (tmp_path / "flows.json").write_text(json.dumps(flows, indent=2))
        specs = SpecTables(warehouse)
        specs.onboard(str(tmp_path), "flows.json", "dev", "v1", "tester", **options)
        return specs

    return onboard_flows


def test_rule_fails_on_false_or_null(spark):
    df = create_df(spark, [(1, 1), (1, None), (-1, -1), (None, 1)], "a int, b int")
    rules = {"b_positive": "b > 0", "a_positive": "a > 0"}
    assert rows_of(drop_invalid_rows(df, rules)) == [(1, 1)]
    assert rows_of(get_invalid_rows(df, rules), "failed_rules") == [
        ("a_positive",),
        ("a_positive,b_positive",),
        ("b_positive",),
    ]
    assert rows_of(rule_report(df, rules)) == [
        ("a_positive", 4, 2, 1, 1),
        ("b_positive", 4, 2, 1, 1),
    ]
    assert rows_of(rule_report(df.limit(0), {"any": "a > 0"})) == [("any", 0, 0, 0, 0)]
    assert drop_invalid_rows(df, {}).count() == 4 and get_invalid_rows(df, {}).isEmpty()


def test_overwrite_removes_existing_specs_and_upsert_keeps_them(onboard):
    onboard(
        SILVER_FLOW,
        make_flow_spec("2"),
        make_flow_spec("3", bronze_database_dev=None, bronze_database_prod="raw"),
    )
    for _ in range(2):
        specs = onboard(make_flow_spec("2", "B"), make_flow_spec("4"), overwrite=False)
    assert rows_of(specs["bronze"].read(), "data_flow_id", "data_flow_group") == [
        ("1", "A"),
        ("2", "B"),
        ("4", "A"),
    ]
    assert rows_of(specs["silver"].read(), "source", "target") == [
        ("raw.zones_1", "clean.zones_1")
    ]
    specs = onboard(make_flow_spec("5"))
    assert (
        rows_of(specs["bronze"].read(), "data_flow_id") == [("5",)]
        and specs["silver"].read().isEmpty()
    )


def test_onboarding_reports_all_validation_errors(warehouse, onboard):
    with pytest.raises(InvalidFlowsError) as exc_info:
        onboard(
            make_flow_spec("1", bronze_table=""),
            make_flow_spec("2", source_details={}),
            make_flow_spec(
                "3", bronze_data_quality_expectations_json_dev="nowhere.json"
            ),
            make_flow_spec("4"),
            make_flow_spec("4"),
            make_flow_spec(
                "5", bronze_data_quality_expectations_json_dev="misspelt.json"
            ),
            make_flow_spec(
                "6",
                silver_database_dev="clean",
                silver_table="t",
                silver_transformation_json_dev="zones.ddl",
            ),
        )
    assert "misspelt.json must be" in str(
        exc_info.value
    ) and "zones.ddl must be" in str(exc_info.value)
    for expected_error in (
        "flow 1, bronze: no table",
        "flow 2, bronze: no source",
        "nowhere.json",
        "flow 4 has more than one",
    ):
        assert expected_error in str(exc_info.value)
    assert not SpecTables(warehouse)["bronze"].exists()


@pytest.mark.parametrize(
    ("layer", "spec_table"),
    [(None, "bronze_specs"), ("gold", "bronze_specs"), ("silver", "bronze_specs")],
)
def test_rejects_missing_unknown_or_mismatched_layer(
    warehouse, onboard, tmp_path, layer, spec_table
):
    onboard(make_flow_spec("1"))
    with pytest.raises(ValueError, match="layer"):
        FlowRunner(warehouse, str(tmp_path)).run(layer, spec_table)


def test_layers_ingest_files_exactly_once_and_row_counts_reconcile(
    warehouse, onboard, tmp_path
):
    onboard(SILVER_FLOW, make_flow_spec("2", "B"))

    def run_layers(run_id: str):
        runner = FlowRunner(warehouse, str(tmp_path), quarantine=True)
        return [
            runner.run(layer, f"{layer}_specs", "A", run_id=run_id)["1"]
            for layer in ("bronze", "silver")
        ]

    (tmp_path / "in" / "c.csv").write_text("id,depth\n")
    run_layers("header only")
    (tmp_path / "in" / "b.csv").write_text("id,depth\n1,2\nx,3\n2,deep\n")
    run_layers("first")
    (tmp_path / "in" / "a.csv").write_text("depth,note,id\n4,hi,3\n")
    for table in run_layers("second"):
        delete_last_commit(table.progress())
    bronze, silver = run_layers("third")
    assert rows_of(bronze.read(), "id", "_extra", "_run_id") == [
        (None, '{"id":"x"}', "first"),
        (1, None, "first"),
        (2, '{"depth":"deep"}', "first"),
        (3, '{"note":"hi"}', "second"),
    ]
    assert rows_of(silver.read(), "id", "metres") == [(1, 4.0), (3, 8.0)]
    assert rows_of(
        silver.quarantine.read(), "_source_line", "_source_text", "failed_rules"
    ) == [
        (3, "x,3", "has_id"),
        (4, "2,deep", "deep"),
    ]
    assert rows_of(silver.account()) == [("silver", "1", "A", "clean.zones_1", 4, 2, 2)]
    assert not warehouse.folder("raw.zones_2").exists()


def test_silver_requires_full_refresh_after_bronze_rebuild(
    warehouse, onboard, tmp_path
):
    onboard(SILVER_FLOW)
    (tmp_path / "in" / "a.csv").write_text("id,depth\n1,2\n")
    runner = FlowRunner(warehouse, str(tmp_path))
    runner.run("bronze", "bronze_specs")
    runner.run("silver", "silver_specs")
    runner.run("bronze", "bronze_specs", full_refresh=True)
    with pytest.raises(SourceRebuiltError):
        runner.run("silver", "silver_specs")
    assert rows_of(
        runner.run("silver", "silver_specs", full_refresh=True)["1"].read()
    ) == [(1, 4.0)]


def test_inferred_schema_is_reused_for_later_files(warehouse, onboard, tmp_path):
    onboard(
        make_flow_spec("1", source_details={"source_path_dev": str(tmp_path / "in")})
    )
    runner = FlowRunner(warehouse, "/unused")
    assert rows_of(
        runner.run("bronze", "bronze_specs")["1"].account(), "n_in", "n_out"
    ) == [(0, 0)]
    for name, text in (("a.csv", "gauge no\n7\n"), ("b.csv", "gauge no\n7.5\n")):
        (tmp_path / "in" / name).write_text(text)
        table = runner.run("bronze", "bronze_specs")["1"]
    assert rows_of(table.read()) == [(None, '{"gauge no":"7.5"}'), (7, None)]


def test_applies_supported_reader_options_and_rejects_others(
    warehouse, onboard, tmp_path
):
    (tmp_path / "in" / "a.csv").write_text("1;2.5\n2;1,5\n")
    onboard(
        make_flow_spec(
            "1", bronze_reader_options={"format": "csv", "header": "false", "sep": ";"}
        ),
        make_flow_spec(
            "2", "B", bronze_reader_options={"format": "csv", "multiLine": "true"}
        ),
    )
    runner = FlowRunner(warehouse, str(tmp_path))
    bronze = runner.run("bronze", "bronze_specs", "A")["1"]
    assert rows_of(bronze.read()) == [(1, 2.5, None), (2, None, '{"depth":"1,5"}')]
    with pytest.raises(ValueError, match="multiline"):
        runner.run("bronze", "bronze_specs", "B")


def test_rules_apply_before_shuffle_and_files_have_disjoint_key_ranges(
    spark, warehouse, onboard, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    onboard(SILVER_FLOW)
    lines = (f"{i * 37 % 1000 if i % 4 else ''},3" for i in range(1000))
    (tmp_path / "in/a.csv").write_text("\n".join(["id,depth", *lines]))
    runner = FlowRunner(warehouse, str(tmp_path))
    (silver,) = [runner.run(layer, f"{layer}_specs") for layer in ("bronze", "silver")][
        1
    ].values()
    assert rows_of(silver.account(), "n_in", "n_dropped", "n_out") == [(1000, 250, 750)]
    key_ranges_df = (
        silver.read()
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .drop("file_path")
    )
    bounds = [bound for key_range in rows_of(key_ranges_df) for bound in key_range]
    assert len(bounds) > 8 and bounds == sorted(set(bounds))
    output_df = silver.stored_form(
        spark.range(100).selectExpr("id", "double(id % 5) AS metres"), ["id"]
    )
    assert len(output_df.collect()) == count_shuffled_rows(output_df) == 60


def test_deployment_rebuilds_only_affected_tables_and_ingestion_resumes(
    warehouse, onboard, tmp_path
):
    specs = onboard(SILVER_FLOW, make_flow_spec("2"))
    runner = FlowRunner(warehouse, str(tmp_path))

    def ingest_file(name: str, text: str) -> dict:
        (tmp_path / "in" / name).write_text(text)
        return {
            layer: runner.run(layer, f"{layer}_specs") for layer in ("bronze", "silver")
        }

    def deploy(*flows: dict) -> list[str]:
        (tmp_path / "update.json").write_text(json.dumps(flows))
        deployment = Deployment(
            specs, specs.build(str(tmp_path), "update.json", "dev", "v2", "editor")
        )
        deployment.apply(runner)
        return [change.action for change in deployment.changes]

    tables = ingest_file("a.csv", "id,depth\n1,0.1\n2,5\n")
    initial_files = tables["bronze"]["1"].read().inputFiles()
    updated_flows = {
        **SILVER_FLOW,
        "data_flow_group": "B",
        "silver_data_quality_expectations_json_dev": None,
    }, make_flow_spec("3")
    assert deploy(*updated_flows) == ["kept", "kept", "created", "rebuilt"]
    assert deploy(*updated_flows) == ["kept"] * 4
    assert tables["bronze"]["1"].read().inputFiles() == initial_files
    assert deploy({**updated_flows[0], "bronze_reader_options": {"format": "csv"}}) == [
        "rebuilt",
        "kept",
        "kept",
        "rebuilt",
    ]
    assert rows_of(
        ingest_file("b.csv", "id,depth\n3,0\n")["silver"]["1"].read(), "id"
    ) == [(1,), (2,), (3,)]


def test_max_specs_limit_is_configurable(warehouse, onboard, tmp_path):
    onboard(make_flow_spec("1"), make_flow_spec("2"))
    with pytest.raises(InvalidFlowsError, match="max_specs"):
        SpecTables(warehouse, max_specs=1).build(
            str(tmp_path), "flows.json", "dev", "v1", "tester"
        )
    with pytest.raises(ValueError, match="max_specs"):
        FlowRunner(warehouse, str(tmp_path), max_specs=1).run("bronze", "bronze_specs")
