"""Run the bronze or silver layer of the flows in a spec table. Adding a flow requires only configuration."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.flows.specs import (
    MAX_SPECS_PER_RUN,
    BronzeSpec,
    CsvOptions,
    SilverSpec,
    Spec,
    select_specs,
)
from millrace.functions.sql_text import quote_text
from millrace.operators.clustering import Layout, cluster
from millrace.operators.csv_binding import apply_schema
from millrace.operators.csv_profile import infer_schema
from millrace.operators.expectations import (
    RULE_COUNTS_SCHEMA,
    build_rule_metrics,
    drop_invalid_rows,
    get_invalid_rows,
)
from millrace.sources.csv_lines import CsvLines, stream_lines
from millrace.storage.location import Location
from millrace.storage.scratch import scratch_scope
from millrace.storage.tables import BatchTable, Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import await_queries, start_foreach_batch

log = logging.getLogger(__name__)


class FlowTable(BatchTable):
    """A spec's target table, with per-batch data quality metrics and an optional quarantine for invalid rows."""

    def __init__(self, warehouse: Warehouse, spec: Spec, layout: Layout = cluster):
        label = f"{spec.layer} layer of flow {spec.data_flow_id}"
        super().__init__(
            warehouse,
            spec.target,
            comment=f"The {label}",
            properties={"quality": spec.layer},
        )
        self.spec = spec
        self.layout = layout
        self.quarantine = BatchTable(
            warehouse,
            f"{spec.target}_quarantine",
            comment=f"Rows dropped by the {label}",
        )

    def stored_form(self, df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
        """Return the valid rows, clustered. Invalid rows are dropped first to avoid shuffling or sampling them."""
        return self.layout(drop_invalid_rows(df, self.spec.rules), cluster_by)

    def append_checked(
        self, df: DataFrame, batch_id: int, cluster_by: Sequence[str], quarantine: bool
    ) -> None:
        """Append the valid rows, committing them last so a visible batch has its metrics and quarantined rows."""
        if quarantine and self.spec.rules:
            self.quarantine.append(get_invalid_rows(df, self.spec.rules), batch_id)
        metrics = F.to_json(
            F.struct(
                F.lit(batch_id).alias("batch_id"), *build_rule_metrics(self.spec.rules)
            )
        )
        staging_dir = self.draft()
        if cluster_by:
            # Range sampling also reads the rows, so compute metrics in a separate pass over only the rule columns.
            self.stored_form(df, cluster_by).write.parquet(staging_dir.path)
            (metrics_json,) = df.agg(metrics).first()
        else:
            observation = Observation()
            drop_invalid_rows(
                df.observe(observation, metrics.alias("counts")), self.spec.rules
            ).write.parquet(staging_dir.path)
            metrics_json = observation.get["counts"]
        (self.generation / f"counts/batch-{batch_id}.json").write_text(metrics_json)
        staging_dir.move_to(self.batch_folder(batch_id))

    def counts(self) -> DataFrame:
        """Return one row per batch with the metrics from `build_rule_metrics`."""
        schema = f"batch_id bigint, n_checked bigint, n_dropped bigint, rules {RULE_COUNTS_SCHEMA}"
        return self.spark.read.json(
            (self.generation / "counts").make_folder().path, schema
        )

    def account(self) -> DataFrame:
        """Return a single reconciliation row with the input, dropped and stored row counts."""
        counts_df = self.counts().selectExpr(
            "n_checked AS n_in", "n_dropped", "0L AS n_out"
        )
        if self.exists():
            counts_df = counts_df.union(self.read().selectExpr("0L", "0L", "1L"))
        spec_fields = ("layer", "data_flow_id", "data_flow_group", "target")
        spec_columns = [
            F.lit(getattr(self.spec, name)).alias(name) for name in spec_fields
        ]
        return counts_df.agg(
            *spec_columns,
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns),
        )

    def reset(self) -> None:
        super().reset()
        self.quarantine.reset()


def apply_transformations(
    bronze_df: DataFrame, spec: SilverSpec, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply the spec's select expressions to `bronze_df`, retaining `passthrough_columns`."""
    expressions = spec.select_exp or ["*"]
    selected_columns = bronze_df.selectExpr(*expressions).columns
    return bronze_df.selectExpr(
        *expressions,
        *(name for name in passthrough_columns if name not in selected_columns),
    )


class FlowRunner:
    """Run specs as streaming queries that process the available data and stop. Each target has its own checkpoint.

    With `lineage`, rows include `_source_file`, `_source_line` and the `_run_id` that loaded them. With
    `quarantine` they also include `_source_text`, and rows that fail a rule are written to `<target>_quarantine`.
    `layout` clusters each batch of a silver table: use `cluster`, or `cluster_whole_keys` if there are no hot keys.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_root: str | Location,
        *,
        lineage: bool = False,
        quarantine: bool = False,
        layout: Layout = cluster,
        flows_at_once: int = 8,
        max_specs: int = MAX_SPECS_PER_RUN,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing_root = Location(self.spark, landing_root)
        self.quarantine = quarantine
        self.layout = layout
        self.flows_at_once = flows_at_once
        self.max_specs = max_specs
        self._lineage = StructType()
        if lineage or quarantine:
            self._lineage.add("_source_file", "string").add("_source_line", "long").add(
                "_run_id", "string"
            )
        if quarantine:
            self._lineage.add("_source_text", "string")

    def run(
        self,
        layer: str | None,
        spec_table: str,
        group: str | None = None,
        flow_ids: Sequence[str] | None = None,
        run_id: str = "",
        full_refresh: bool = False,
    ) -> dict[str, FlowTable]:
        """Run `layer` for the specs in `group` (default: all groups) and return the target tables by flow id.

        With `full_refresh`, the targets are rebuilt from the data still available in their sources.
        """
        specs = select_specs(
            Table(self.warehouse, spec_table).read(),
            layer,
            group,
            flow_ids,
            self.max_specs,
        )
        targets = {
            spec.data_flow_id: FlowTable(self.warehouse, spec, self.layout)
            for spec in specs
        }
        if len({table.catalog_name for table in targets.values()}) < len(specs):
            raise ValueError("two flows write the same table")

        def run_flow(table: FlowTable) -> None:
            if full_refresh:
                table.reset()
            if layer == "bronze":
                self._load(table, table.spec, run_id)
            else:
                self._refine(table, table.spec)

        with ThreadPoolExecutor(self.flows_at_once) as pool:
            futures = [pool.submit(run_flow, table) for table in targets.values()]
        for future in futures:
            future.result()
        return targets

    def _declare(self, table: FlowTable, schema: StructType) -> None:
        table.declare(schema)
        if self.quarantine:
            table.quarantine.declare(
                StructType(list(schema)).add("failed_rules", "string")
            )

    def _file_schema(
        self, table: FlowTable, spec: BronzeSpec, source_dir: Location, separator: str
    ) -> StructType:
        """Return the spec's schema or, if it has none, infer one from the first files and save it for later loads."""
        if spec.schema_ddl:
            return StructType.fromDDL(spec.schema_ddl)
        schema_file = table.generation / "inferred.ddl"
        if schema_file.exists():
            return StructType.fromDDL(schema_file.read_text())
        with scratch_scope(self.spark):
            schema = infer_schema(
                CsvLines.from_folder(self.spark, source_dir.path, separator)
            )
        if schema:
            schema_file.publish_text(schema.toDDL())
        return schema

    def _load(self, table: FlowTable, spec: BronzeSpec, run_id: str) -> None:
        options = CsvOptions.of(spec)
        source_dir = self.landing_root.resolve(spec.source)
        schema = self._file_schema(table, spec, source_dir, options.separator)
        if not schema:
            log.warning(
                "flow %s waits for a first file in %s to infer its schema from",
                spec.data_flow_id,
                source_dir,
            )
            return
        lineage_sources = {
            "_source_file": "file_path",
            "_source_line": "line_no",
            "_source_text": "line_text",
            "_run_id": quote_text(run_id),
        }
        lineage_exprs = [
            f"{lineage_sources[name]} AS {name}" for name in self._lineage.names
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.holds(batch_id):
                csv = CsvLines.from_batch(
                    batch_df,
                    options.separator,
                    None if options.has_header else schema.names,
                )
                table.append_checked(
                    apply_schema(csv, schema, options.rescue_into, lineage_exprs),
                    batch_id,
                    (),
                    self.quarantine,
                )

        self._declare(
            table,
            StructType(
                [
                    *schema,
                    *StructType().add(options.rescue_into, "string"),
                    *self._lineage,
                ]
            ),
        )
        await_queries(
            start_foreach_batch(
                stream_lines(self.spark, source_dir.path), table.progress(), write_batch
            )
        )

    def _refine(self, table: FlowTable, spec: SilverSpec) -> None:
        bronze_table = BatchTable(self.warehouse, spec.source)
        if not bronze_table.exists():
            log.warning(
                "flow %s waits for its bronze table %s", spec.data_flow_id, spec.source
            )
            return
        silver_df = apply_transformations(
            bronze_table.read_stream(), spec, self._lineage.names
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.holds(batch_id):
                table.append_checked(
                    batch_df, batch_id, spec.cluster_by or (), self.quarantine
                )

        self._declare(table, silver_df.schema)
        table.check_follows(bronze_table)
        await_queries(start_foreach_batch(silver_df, table.progress(), write_batch))
