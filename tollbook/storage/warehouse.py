"""A directory of tables and the catalog database that exposes them to SQL users."""

import atexit
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from tollbook.storage import files, scratch
from tollbook.storage.facts import FactTable
from tollbook.storage.table import Table, quote_sql_string

FACT_TABLE = "usage_events"


class Warehouse:
    """A warehouse stored under ``root`` and registered as ``database``, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "tollbook"
    ) -> None:
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"'{database}' is not a valid database name.")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_string(self.root)}"
        )
        registered_location = unquote(spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(spark, registered_location) != self.root:
            raise ValueError(
                f"The database '{database}' already belongs to the folder '{registered_location}'."
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch space that is removed when the application exits."""
        warehouse = cls(
            spark, scratch.new_folder(spark), f"tollbook_{uuid.uuid4().hex}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_unregister, warehouse.database)
        return warehouse

    def reopened(self) -> Self:
        """Return a new instance of this warehouse with no cached state, as after a process restart."""
        return type(self)(self.spark, self.root, self.database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def sql_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    @cached_property
    def facts(self) -> FactTable:
        return FactTable(self.spark, self.sql_name(FACT_TABLE), self.path(FACT_TABLE))

    def table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        """Open a table, creating it with the given schema if it does not exist."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, self.sql_name(name), self.path(name), schema, partition_by
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name, falling back to its Parquet directory if it is not in the catalog."""
        if name in self._tables or self.spark.catalog.tableExists(self.sql_name(name)):
            return self.spark.table(self.sql_name(name))
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"The warehouse at '{self.root}' has no table or view '{name}'."
            )
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a log-style table, such as the alert or quarantine table."""
        self.table(name, rows.schema).append(rows)

    def has(self, name: str) -> bool:
        """Return whether the table's directory exists and is not empty."""
        return files.exists(self.spark, self.path(name)) and bool(
            files.list_entries(self.spark, self.path(name), 1)
        )

    def append_missing(
        self, name: str, rows: DataFrame, keys: Sequence[str], among: str = "true"
    ) -> None:
        """Append only the rows whose ``keys`` are not already in the table, so that retries are idempotent.

        Key comparison is null-safe. ``among`` is a SQL predicate that limits which existing rows are compared.
        """
        table = self.table(name, rows.schema)
        if self.has(name):
            existing_keys = (
                table.read().filter(among).select(struct(*keys).alias("_stored"))
            )
            rows = rows.join(existing_keys, struct(*keys) == col("_stored"), "anti")
        table.append(table.balanced(rows))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return its new contents. ``rows`` must not be read from that table."""
        table = self.table(name, rows.schema, [partition_by] if partition_by else [])
        if partition_by:
            old_partitions = table.partitions()
            observation = Observation()
            partition_values = collect_set(col(partition_by).cast("string")).alias(
                "values"
            )
            table.overwrite(table.balanced(rows).observe(observation, partition_values))
            table.drop_partitions(set(old_partitions) - set(observation.get["values"]))
        else:
            table.overwrite(rows)
        return table.read()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. The view is not materialized, so it always reflects current data."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")


def _unregister(temporary_database: str) -> None:
    """Drop a temporary warehouse's database so that its metastore entry does not outlive its files."""
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {temporary_database} CASCADE")
