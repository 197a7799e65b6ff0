"""Mapping between catalog table names and storage directories."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from millrace.functions.sql_text import quote_name, quote_text
from millrace.session import prepare_session
from millrace.storage.location import Location
from millrace.storage.scratch import new_scratch_folder

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


class Warehouse:
    """A root directory and the catalog databases whose tables are stored under it.

    Tables are named `table`, `database.table` or `catalog.database.table`. `prefix` is prepended to every
    database name, so a test run can use production configuration without affecting production tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        database: str = "default",
        prefix: str = "",
    ):
        self.spark = prepare_session(spark)
        self.root = Location(spark, root).absolute()
        self.database = database
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, isolated from other runs."""
        return cls(
            spark,
            new_scratch_folder(spark, label),
            database=label,
            prefix=f"run_{uuid.uuid4().hex[:12]}_",
        )

    def _parts(self, name: str) -> list[str]:
        qualified_name = name if "." in name else f"{self.database}.{name}"
        if not _TABLE_NAME_PATTERN.fullmatch(qualified_name):
            raise ValueError(
                f"{qualified_name!r} is not a table name: use letters, digits and underscores"
            )
        return qualified_name.lower().split(".")

    def _database_of(self, name: str) -> str:
        *catalog, database, _ = self._parts(name)
        return ".".join(map(quote_name, [*catalog, self.prefix + database]))

    def catalog_name(self, name: str) -> str:
        """Return the quoted, qualified table name for use in `spark.table` and SQL."""
        return f"{self._database_of(name)}.{quote_name(self._parts(name)[-1])}"

    def view_name(self, name: str) -> str:
        """Return a temporary view name that does not collide with those of other warehouses."""
        return self.prefix + "_".join(self._parts(name))

    def folder(self, name: str) -> Location:
        return self.root / "/".join(self._parts(name))

    def create_database_of(self, name: str) -> None:
        db_dir = self.root / "/".join(self._parts(name)[:-1])
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database_of(name)} LOCATION {quote_text(db_dir.path)}"
        )
