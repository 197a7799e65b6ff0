"""Change data capture (CDC) pipeline that loads messages into bronze, then into silver and current-state tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.envelope import (
    MACHINE_KEY,
    ORIGIN_COLUMNS,
    TAG_IMAGE,
    Fields,
    image_from_ddl,
    to_bronze,
    flatten_to_silver,
)
from millrace.operators.merge_rules import KeepLatest, drop_null_rows
from millrace.sources.messages import (
    SETTINGS_PREFIX,
    TABLE_SETTINGS,
    MessageSource,
    create_source_from_settings,
)
from millrace.storage.keyed import KeyedTable
from millrace.storage.tables import Table
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import await_queries, start_append, start_merge

LAYERS = ("bronze", "silver", "state")


class CurrentState(KeyedTable):
    """An SCD Type 1 table with the latest silver row per key. Delete events do not remove rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str] = MACHINE_KEY,
        **options,
    ):
        rule = KeepLatest(keys, ["updated_ts", "change_lsn"])
        super().__init__(
            warehouse, name, rule, shown=["* EXCEPT (change_lsn)"], **options
        )

    def follow(
        self, bronze_df: DataFrame, feed: str = "main", every: str | None = None
    ) -> StreamingQuery:
        """Upsert a stream of bronze rows. Feeds may contain overlapping data but must run one at a time."""
        changes_df = drop_null_rows(
            flatten_to_silver(bronze_df, keep=["source.change_lsn"]),
            [*self.rule.keys, "updated_ts"],
        )
        return start_merge(changes_df, self, feed, every)


class ChangeFeed:
    """A pipeline of three tables with independent checkpoints, so each can stop, lag or be added later.

    - `bronze`: one parsed envelope per message, plus the source columns listed in `keep`.
    - `silver`: one flattened row per bronze row, appended through a temporary view.
    - `state`: the latest silver row for each combination of `keys`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: MessageSource,
        name: str = "changes",
        *,
        image: Fields = TAG_IMAGE,
        keys: Sequence[str] = MACHINE_KEY,
        keep: Sequence[str] = (),
        bronze_partition_by: Sequence[str] = ("processed_dt",),
        silver_partition_by: Sequence[str] = (),
        reset_allowed: bool = True,
    ):
        if not keys or not set(keys) <= {*image, *ORIGIN_COLUMNS}:
            raise ValueError(
                f"the keys {list(keys)} must be among the fields {[*image, *ORIGIN_COLUMNS]}"
            )
        self.spark = warehouse.spark
        self.source = source
        self.image = image
        self.keep = keep
        self.view_name = warehouse.view_name(f"{name}_flattened")

        def build_options(quality: str, comment: str) -> dict:
            return {
                "comment": comment,
                "properties": {"quality": quality},
                "reset_allowed": reset_allowed,
            }

        bronze_opts = build_options("bronze", "Parsed change messages")
        silver_opts = build_options("silver", "One flat row per change")
        self.bronze = Table(
            warehouse, f"{name}_bronze", partition_by=bronze_partition_by, **bronze_opts
        )
        self.silver = Table(
            warehouse, f"{name}_silver", partition_by=silver_partition_by, **silver_opts
        )
        self.state = CurrentState(
            warehouse,
            f"{name}_state",
            keys,
            **build_options("silver", "The latest row of each key"),
        )

    @classmethod
    def configured(
        cls, warehouse: Warehouse, settings: Mapping[str, str], name: str = "changes"
    ) -> ChangeFeed:
        """Create a feed from `settings`, building its source with `create_source_from_settings`.

        `millrace.feed.image` is the row image schema as DDL. `millrace.feed.keys`, `bronze_partition_by` and
        `silver_partition_by` are comma-separated column names. An empty string disables partitioning.
        """
        options = {}
        for option in TABLE_SETTINGS:
            if (value := settings.get(SETTINGS_PREFIX + option)) is not None:
                columns = [part.strip() for part in value.split(",") if part.strip()]
                options[option] = (
                    image_from_ddl(value) if option == "image" else columns
                )
        return cls(warehouse, create_source_from_settings(settings), name, **options)

    def start_bronze(self, every: str | None = None) -> StreamingQuery:
        messages_df = self.source.stream(self.spark, self.bronze.progress())
        return start_append(
            to_bronze(messages_df, self.image, self.keep), self.bronze, every
        )

    def start_silver(self, every: str | None = None) -> StreamingQuery:
        flatten_to_silver(self.bronze.read_stream()).createOrReplaceTempView(
            self.view_name
        )
        return start_append(
            self.spark.readStream.table(self.view_name), self.silver, every
        )

    def start_state(self, every: str | None = None) -> StreamingQuery:
        return self.state.follow(self.bronze.read_stream(), every=every)

    def start(
        self, layers: Sequence[str] = LAYERS, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start concurrent streaming queries for `layers`."""
        if unknown_layers := set(layers) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
            )
        start_methods = {
            "bronze": self.start_bronze,
            "silver": self.start_silver,
            "state": self.start_state,
        }
        return [start_methods[layer](every) for layer in LAYERS if layer in layers]

    def catch_up(self, layers: Sequence[str] = LAYERS) -> None:
        """Process all available data for `layers`, bronze first, and then stop."""
        await_queries(*self.start([layer for layer in layers if layer == "bronze"]))
        await_queries(*self.start([layer for layer in layers if layer != "bronze"]))

    def reset(self) -> None:
        """Request a full refresh: the next run rebuilds every table from the data the source still retains.

        The tables are reset together; otherwise silver would treat the rebuilt bronze rows as new. If any
        table does not allow a reset, this raises `ResetNotAllowedError` and changes nothing.
        """
        tables = (self.state, self.silver, self.bronze)
        for table in tables:
            table.check_reset_allowed()
        for table in tables:
            table.reset()
