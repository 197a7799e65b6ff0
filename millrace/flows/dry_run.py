"""Evaluate flows on recorded CSV lines without writing tables, to test data quality rules before enforcing them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.flows.layers import apply_transformations
from millrace.flows.specs import CsvOptions, select_specs
from millrace.operators.csv_binding import apply_schema
from millrace.operators.csv_profile import infer_schema
from millrace.operators.expectations import drop_invalid_rows, rule_report
from millrace.sources.csv_lines import CsvLines

_REPORT_SCHEMA = (
    "layer string, data_flow_id string, rule_name string, n_checked bigint, n_failed bigint, n_null bigint, "
    "n_only bigint"
)


class DryRun:
    """Preview the rows in each layer of each flow. `spec_dfs` maps each layer to its spec table."""

    def __init__(self, spec_dfs: Mapping[str, DataFrame], csv: CsvLines):
        self.csv = csv
        self.specs = {
            (layer, spec.data_flow_id): spec
            for layer, df in spec_dfs.items()
            for spec in select_specs(df, layer)
        }

    def checked_rows(self, layer: str, flow_id: str) -> DataFrame:
        """Return the layer's rows before its data quality rules are applied."""
        spec = self.specs[layer, flow_id]
        if layer == "silver":
            return apply_transformations(self.kept_rows("bronze", flow_id), spec)
        csv = self.csv.in_folder(spec.source)
        options = CsvOptions.of(spec)
        if options.separator != csv.separator or not options.has_header:
            raise ValueError(
                f"flow {flow_id} reads its files with other options than the recording"
            )
        schema = (
            StructType.fromDDL(spec.schema_ddl)
            if spec.schema_ddl
            else infer_schema(csv)
        )
        return apply_schema(csv, schema, options.rescue_into)

    def kept_rows(self, layer: str, flow_id: str) -> DataFrame:
        """Return the valid rows that the layer would write."""
        return drop_invalid_rows(
            self.checked_rows(layer, flow_id), self.specs[layer, flow_id].rules
        )

    def rule_report(self) -> DataFrame:
        """Return the checked and rejected row counts for each layer, flow and rule."""
        reports = [
            rule_report(self.checked_rows(layer, flow_id), spec.rules).select(
                F.lit(layer), F.lit(flow_id), "*"
            )
            for (layer, flow_id), spec in self.specs.items()
            if spec.rules
        ]
        return reduce(
            DataFrame.union,
            reports,
            self.csv.lines.sparkSession.createDataFrame([], _REPORT_SCHEMA).limit(0),
        )
