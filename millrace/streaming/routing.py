"""Route a CDC stream to multiple tables, reading and parsing it only once."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.envelope import (
    MACHINE_KEY,
    TAG_IMAGE,
    Fields,
    rejection_reason,
    to_bronze,
)
from millrace.storage.location import OwnedFolder
from millrace.storage.tables import BatchTable
from millrace.storage.warehouse import Warehouse
from millrace.streaming.sinks import start_foreach_batch

FALLBACK_ROUTE = "unrouted"

_MAX_CONCURRENT_TABLES = 16


class ValidatedChanges:
    """Writes valid messages to `bronze` and invalid ones, with rejection reason and raw payload, to `quarantine`."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        image: Fields = TAG_IMAGE,
        keys: Sequence[str] = MACHINE_KEY,
    ):
        self.image = image
        self.keys = keys
        self.bronze = BatchTable(
            warehouse, f"{name}_bronze", comment="Usable change messages"
        )
        self.quarantine = BatchTable(
            warehouse, f"{name}_quarantine", comment="Unusable change messages"
        )

    def follow(
        self, messages_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that validates each message's `value`. Other columns are preserved in both tables."""
        parsed_df = to_bronze(messages_df, self.image, keep=messages_df.columns)
        validated_df = parsed_df.withColumn(
            "reason", rejection_reason("value", self.keys)
        )
        validated_df = validated_df.withColumn(
            "value", F.when(F.col("reason").isNotNull(), F.col("value"))
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            """Write the files for both tables in one pass. Each table exposes only the columns in its schema."""
            staging_dir = self.bronze.draft()
            batch_df.withColumn("usable", F.col("reason").isNull()).write.partitionBy(
                "usable"
            ).parquet(staging_dir.path)
            self.quarantine.adopt(staging_dir / "usable=false", batch_id)
            self.bronze.adopt(staging_dir / "usable=true", batch_id)
            staging_dir.remove()

        self.bronze.declare(validated_df.drop("value", "reason").schema)
        self.quarantine.declare(
            validated_df.select(*messages_df.columns, "reason").schema
        )
        return start_foreach_batch(
            validated_df, self.bronze.progress(), write_batch, every
        )


def _route_name() -> Column:
    return F.coalesce(
        F.concat("db", F.lit("."), "schema", F.lit("."), "table"), F.lit(FALLBACK_ROUTE)
    )


def _route_id(route: Column) -> Column:
    """Build a readable route ID. A hash suffix distinguishes routes that differ only in case or punctuation."""
    slug = F.lower(F.left(F.regexp_replace(route, "[^A-Za-z0-9]+", "_"), F.lit(48)))
    return F.concat_ws("_", slug, F.left(F.md5(route), F.lit(16)))


class RoutedTables:
    """Maintains one silver table per source table in a stream, created when its first change arrives.

    Each route adds a catalog table, so a batch exceeding `max_routes` raises an error and commits nothing.
    """

    def __init__(self, warehouse: Warehouse, name: str, max_routes: int = 10_000):
        self.max_routes = max_routes
        self.warehouse = warehouse
        self.name = name
        self.folder = warehouse.folder(name)
        self._route_files = self.folder / "routes"
        self._tables: dict[str, BatchTable] = {}

    def _table(self, route_id: str, route: str) -> BatchTable:
        if route not in self._tables:
            self._tables[route] = BatchTable(
                self.warehouse, f"{self.name}_{route_id}", comment=f"Changes of {route}"
            )
        return self._tables[route]

    def tables(self) -> dict[str, BatchTable]:
        """Return the tables from this and earlier runs, keyed by route (`db.schema.table` or `unrouted`)."""
        for file_name in self._route_files.child_names("route-"):
            self._table(
                file_name.removeprefix("route-"),
                (self._route_files / file_name).read_text(),
            )
        return dict(self._tables)

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all tables in one scan and add a `route` column. `schema` must include `db`, `schema` and `table`."""
        paths = [table.data.path for table in self.tables().values()]
        reader = self.warehouse.spark.read.schema(schema).options(
            **BatchTable.read_options
        )
        return reader.parquet(*paths).withColumn("route", _route_name())

    def follow(self, silver_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            silver_df, self.folder / "progress", self.append, every
        )

    def append(self, silver_df: DataFrame, batch_id: int) -> None:
        """Stage the batch in one pass, without a shuffle, then commit each route's partition to its table."""
        staging_dir = OwnedFolder(self.folder, "_draft")
        routed_df = silver_df.withColumn("route_id", _route_id(_route_name()))
        routed_df.write.partitionBy("route_id").parquet(staging_dir.path)
        staged_df = silver_df.sparkSession.read.schema(routed_df.schema).parquet(
            staging_dir.path
        )
        routes = (
            staged_df.select("route_id", _route_name())
            .distinct()
            .limit(self.max_routes + 1)
            .collect()
        )

        def commit_route(route_id: str, route: str) -> None:
            table = self._table(route_id, route)
            route_file = self._route_files / f"route-{route_id}"
            table.declare(silver_df.schema)
            if not route_file.exists():
                route_file.publish_text(route)
            table.adopt(staging_dir / f"route_id={route_id}", batch_id)

        try:
            if len(routes) > self.max_routes:
                raise ValueError(
                    f"a batch has more than {self.max_routes} source tables; see max_routes"
                )
            self.warehouse.create_database_of(self.name)
            with ThreadPoolExecutor(_MAX_CONCURRENT_TABLES) as pool:
                list(pool.map(lambda row: commit_route(*row), routes))
        finally:
            staging_dir.remove()
