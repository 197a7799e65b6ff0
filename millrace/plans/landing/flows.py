"""Jobs that onboard the recorded flow configuration and run it over the recorded landing folders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.flows.deployment import Deployment
from millrace.flows.dry_run import DryRun
from millrace.flows.layers import FlowRunner, FlowTable
from millrace.flows.onboarding import SpecTables, build_specs
from millrace.flows.specs import Spec, describe_specs, select_specs
from millrace.operators.clustering import cluster_whole_keys, key_layout
from millrace.operators.downloads import download_files
from millrace.operators.joins import lookup
from millrace.sources import replay
from millrace.sources.archive import Archive
from millrace.sources.transport import RecordedTransport
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse

ONBOARDING_FILE = "config/onboarding.json"
UPDATE_FILE = "config/onboarding_update.json"
FLOOD_GROUP = "A1"
FLOOD_FLOW = "100"
HAZARD_FLOW = "200"
_LAYERS = ("bronze", "silver")


class _FlowEnvironment:
    """A scratch warehouse initialized with the recorded configuration files."""

    def __init__(self, spark: SparkSession, data_dir: str, **runner_options):
        self.archive = Archive(spark, data_dir)
        self.warehouse = Warehouse.scratch(spark, "flows")
        self.root = self.warehouse.root / "files"
        self.specs = SpecTables(self.warehouse)
        self.runner = FlowRunner(self.warehouse, self.root, **runner_options)
        replay.write_config_files(self.archive.scan("config_files"), self.root)

    def onboarded(self, env: str = "dev") -> _FlowEnvironment:
        self.specs.onboard(
            self.root, ONBOARDING_FILE, env, version="v1", author="loader"
        )
        return self

    def described_specs(self) -> DataFrame:
        return describe_specs(self.specs["bronze"].read(), self.specs["silver"].read())

    def folders(self, **filters) -> list[str]:
        return sorted(
            {
                spec.source
                for spec in select_specs(
                    self.specs["bronze"].read(), "bronze", **filters
                )
            }
        )

    def run(
        self, layers: Sequence[str] = _LAYERS, **filters
    ) -> dict[str, dict[str, FlowTable]]:
        return {
            layer: self.runner.run(layer, self.specs[layer].name, **filters)
            for layer in layers
        }

    def land_and_run(
        self, layers: Sequence[str] = _LAYERS, **filters
    ) -> dict[str, dict[str, FlowTable]]:
        replay.write_csv_files(
            self.archive.scan("landing_lines"), self.root, self.folders(**filters)
        )
        return self.run(layers, **filters)

    def dry_run(self) -> DryRun:
        specs = build_specs(
            self.root / ONBOARDING_FILE, self.root, "dev", version="v1", author="loader"
        )
        return DryRun(specs, self.archive.csv_lines())


def onboard_flow_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `dev` spec tables from the onboarding file and the files it references."""
    return _FlowEnvironment(spark, data_dir).onboarded().described_specs()


def onboard_specs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard `prod`, then upsert the flows from a second onboarding file, leaving the others unchanged."""
    flow_env = _FlowEnvironment(spark, data_dir).onboarded("prod")
    flow_env.specs.onboard(
        flow_env.root,
        UPDATE_FILE,
        "prod",
        version="v2",
        author="editor",
        overwrite=False,
    )
    return flow_env.described_specs()


def spec_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze layer of the flood group, and return the typed flood rows with their rescued data."""
    return (
        _FlowEnvironment(spark, data_dir)
        .onboarded()
        .land_and_run(["bronze"], group=FLOOD_GROUP)["bronze"][FLOOD_FLOW]
        .read()
    )


def spec_silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers of the flood group, and return the projected, validated and clustered flood table."""
    return (
        _FlowEnvironment(spark, data_dir)
        .onboarded()
        .land_and_run(group=FLOOD_GROUP)["silver"][FLOOD_FLOW]
        .read()
    )


def spec_select_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hazard table by applying its configured select expressions, then its expectations."""
    return (
        _FlowEnvironment(spark, data_dir)
        .onboarded()
        .land_and_run(flow_ids=[HAZARD_FLOW])["silver"][HAZARD_FLOW]
        .read()
    )


def spec_run_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers of all groups, and report input and output row counts for each table."""
    tables_by_layer = _FlowEnvironment(spark, data_dir).onboarded().land_and_run()
    return reduce(
        DataFrame.union,
        (
            table.account()
            for tables in tables_by_layer.values()
            for table in tables.values()
        ),
    )


def spec_redeploy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flows, deploy an updated onboarding file, and report each table's action and before/after row counts."""
    flow_env = _FlowEnvironment(spark, data_dir).onboarded()
    loaded_folders = flow_env.folders()
    flow_env.land_and_run()
    deployment = Deployment(
        flow_env.specs,
        flow_env.specs.build(
            flow_env.root, UPDATE_FILE, "dev", version="v2", author="editor"
        ),
    )
    folders = {
        change.spec.source
        for change in deployment.changes
        if change.spec.layer == "bronze"
    }
    if new_folders := sorted(folders.difference(loaded_folders)):
        replay.write_csv_files(
            flow_env.archive.scan("landing_lines"), flow_env.root, new_folders
        )

    def count_rows(spec: Spec) -> int:
        table = FlowTable(flow_env.warehouse, spec)
        return table.read().count() if table.exists() else 0

    counts_before = [
        change.stored and count_rows(change.stored) for change in deployment.changes
    ]
    deployment.apply(flow_env.runner)
    report_rows = [
        (spec.layer, spec.data_flow_id, spec.target, action, n_before, count_rows(spec))
        for (spec, _, action), n_before in zip(deployment.changes, counts_before)
    ]
    schema = "layer string, data_flow_id string, target string, action string, n_before bigint, n_after bigint"
    return spark.createDataFrame(report_rows, schema)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each configured expectation checks and rejects, in a dry run that loads no tables."""
    return _FlowEnvironment(spark, data_dir).dry_run().rule_report()


def expectation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hazard flow, and return the rows quarantined from silver with the expectations they failed."""
    tables_by_layer = (
        _FlowEnvironment(spark, data_dir, quarantine=True)
        .onboarded()
        .land_and_run(flow_ids=[HAZARD_FLOW])
    )
    quarantined_df = tables_by_layer["silver"][HAZARD_FLOW].quarantine.read()
    return quarantined_df.select(
        replay.recorded_path("_source_file").alias("file_path"),
        replay.recorded_line_no("_source_file", "_source_line").alias("line_no"),
        F.col("_source_text").alias("line_text"),
        "OBJECTID",
        "zone",
        "hectares",
        "failed_rules",
    )


def csv_incremental_restart(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Run the flood flow at `first_run_at`, after all files land, and once more; report which run loaded each file."""
    flow_env = _FlowEnvironment(spark, data_dir, lineage=True).onboarded()
    lines_df = flow_env.archive.scan("landing_lines")
    folders = flow_env.folders(flow_ids=[FLOOD_FLOW])
    arrival_run_no = F.when(F.min("landed_at") < first_run_at, 1).otherwise(2)
    arrivals_df = lines_df.groupBy("file_path").agg(arrival_run_no.alias("arrival"))
    lines_df = lookup(
        lines_df,
        materialize(arrivals_df, "arrivals"),
        ["file_path"],
        spread_by=["line_no"],
    )
    for run_no in (1, 2, 3):
        if run_no < 3:
            replay.write_csv_files(
                lines_df.filter(F.col("arrival") == run_no), flow_env.root, folders
            )
        tables_by_layer = flow_env.run(flow_ids=[FLOOD_FLOW], run_id=str(run_no))
    group_cols = [
        replay.recorded_path("_source_file").alias("file_path"),
        F.expr("int(_run_id) AS loaded_in_run"),
    ]
    bronze_grouped, silver_grouped = (
        tables_by_layer[layer][FLOOD_FLOW].read().groupBy(*group_cols)
        for layer in _LAYERS
    )
    bronze_counts_df = bronze_grouped.agg(
        F.count("*").alias("n_bronze"), F.count("_rescued_data").alias("n_rescued")
    )
    return bronze_counts_df.join(
        silver_grouped.agg(F.count("*").alias("n_silver")),
        ["file_path", "loaded_in_run"],
        "left",
    ).fillna(0)


def download_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the requested files into the flood flow's landing folder, then run both of its layers."""
    flow_env = _FlowEnvironment(spark, data_dir).onboarded()
    (folder,) = flow_env.folders(flow_ids=[FLOOD_FLOW])
    transport = RecordedTransport(flow_env.archive.scan("api_endpoints"))
    manifest_df = download_files(
        flow_env.archive.table("api_requests"), flow_env.root / folder, transport
    )
    Table(flow_env.warehouse, "download_manifest").replace(manifest_df)
    return flow_env.run(flow_ids=[FLOOD_FLOW])["silver"][FLOOD_FLOW].read()


def silver_cluster_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flood silver table in one clustered load, and report which file contains each key."""
    flow_env = _FlowEnvironment(spark, data_dir)
    dry_run = flow_env.dry_run()
    spec = dry_run.specs["silver", FLOOD_FLOW]
    table = FlowTable(flow_env.warehouse, spec, cluster_whole_keys)
    checked_df = dry_run.checked_rows("silver", FLOOD_FLOW)
    table.declare(checked_df.schema)
    table.append_checked(checked_df, 0, spec.cluster_by, quarantine=False)
    return key_layout(table.read(), spec.cluster_by)
