"""Deploy an updated onboarding file, creating or rebuilding only the affected tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.flows.layers import FlowRunner, FlowTable
from millrace.flows.onboarding import SpecTables
from millrace.flows.specs import SPEC_TYPES, Spec, select_specs

# Spec fields that do not affect the data in the target table.
_METADATA_FIELDS = {"data_flow_group", "source_system", "version", "author"}


class SpecChange(NamedTuple):
    """A `spec`, the `stored` spec it replaces, and the `action` for its table: `created`, `rebuilt` or `kept`."""

    spec: Spec
    stored: Spec | None
    action: str


def _functional_fields(spec: Spec) -> dict:
    return {
        name: value or None
        for name, value in asdict(spec).items()
        if name not in _METADATA_FIELDS
    }


class Deployment:
    """A plan for upserting specs from `SpecTables.build` into the spec tables. `changes` lists bronze first."""

    def __init__(self, specs: SpecTables, incoming: Mapping[str, DataFrame]):
        self.specs, self.incoming = specs, incoming
        self.changes: list[SpecChange] = []
        affected_tables = set()
        for layer in SPEC_TYPES:
            stored = (
                self._by_flow(specs[layer].read(), layer)
                if specs[layer].exists()
                else {}
            )
            for flow_id, spec in sorted(
                {**stored, **self._by_flow(incoming[layer], layer)}.items()
            ):
                if flow_id not in stored:
                    action = "created"
                elif (
                    _functional_fields(spec) != _functional_fields(stored[flow_id])
                    or spec.source.lower() in affected_tables
                ):
                    action = "rebuilt"
                else:
                    action = "kept"
                self.changes.append(SpecChange(spec, stored.get(flow_id), action))
            affected_tables = {
                change.spec.target.lower()
                for change in self.changes
                if change.action != "kept"
            }

    def _by_flow(self, specs_df: DataFrame, layer: str) -> dict[str, Spec]:
        return {
            spec.data_flow_id: spec
            for spec in select_specs(specs_df, layer, max_specs=self.specs.max_specs)
        }

    def apply(self, runner: FlowRunner) -> None:
        """Reset the affected tables, upsert the specs and reload those tables.

        This order ensures an interruption leaves no stale rows under a new spec. The next regular run finishes loading.
        """
        affected_specs = [
            change.spec for change in self.changes if change.action != "kept"
        ]
        for spec in reversed(affected_specs):
            FlowTable(runner.warehouse, spec).reset()
        self.specs.store(self.incoming, overwrite=False)
        for layer in SPEC_TYPES:
            if flow_ids := [
                spec.data_flow_id for spec in affected_specs if spec.layer == layer
            ]:
                runner.run(layer, self.specs[layer].name, flow_ids=flow_ids)
