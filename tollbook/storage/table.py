"""A Parquet table in the Spark catalog."""

import json
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, nullif, to_json
from pyspark.sql.types import StructType

from tollbook.schema import to_ddl
from tollbook.session import overridden
from tollbook.storage import files

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task almost always writes to one or two partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Hexadecimal keys make up most of an event's size. Zstandard halves them, while Snappy saves nothing.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

ROWS_PER_FILE = 2_000_000
# Staged rows are small on disk, so a default-sized split would hold too many for one task to sort.
_STAGING_FILE_SETTINGS = {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)}
_STAGING_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "24m"}


def quote_sql_string(value: object) -> str:
    """Quote a value as a SQL string literal, for statements that can't be parameterized."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A Parquet table at ``location``, created if it doesn't exist.

    The files are the only persistent state: opening the table recovers its partitions from storage, so a new
    session or a run after a crash sees all written data. Rows are only ever deleted by
    ``INSERT OVERWRITE``. Plain Parquet has no locking, so a table must have one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.columns = schema.fieldNames()
        self.partition_by = tuple(partition_by)
        is_new = files.ensure_folder(spark, location)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {quote_sql_string(location)}"
        )
        if partition_by and not is_new:
            spark.catalog.recoverPartitions(name)
        # Keep the commit marker outside the table directory, which an overwrite may clear.
        self._note = f"{location}_replacing"
        self._may_be_unfinished = not is_new
        self._finish_replacement()

    def read(self) -> DataFrame:
        self._finish_replacement()
        return self.spark.table(self.name)

    def partitions(self) -> list[str]:
        """Return the distinct values of the first partition column from the catalog."""
        self._finish_replacement()
        return sorted({spec[0] for spec in self._specs()})

    def ordered(self, df: DataFrame) -> DataFrame:
        """Sort rows within partitions by the table's sort order, if it defines one."""
        return df

    def derived(self) -> dict[str, Column]:
        """Return the expressions for derived columns, which a rewrite recomputes instead of copying."""
        return {}

    def lean(self, df: DataFrame) -> DataFrame:
        """Null out ``derived`` values that can be recomputed. Mismatches are kept so that audits still detect them."""
        return df.withColumns(
            {name: nullif(name, expr) for name, expr in self.derived().items()}
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for well-sized output files, coalescing small partitions and splitting large ones."""
        return df.hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(df, overwrite=True)

    def replace_partitions(
        self, partition_values: Collection[object], df: DataFrame
    ) -> None:
        """Replace the given partitions, or the whole table if it is unpartitioned, with ``df``.

        ``df`` may read from this table. It is first written to a staging table, then a commit marker records that
        staging is complete. If the process fails after that, the next table access completes the replacement.
        """
        self._finish_replacement()
        staging_table = self._aside()
        observation = Observation()
        spec = array(*(col(column).cast("string") for column in self.partition_by))
        with overridden(df.sparkSession, _STAGING_FILE_SETTINGS):
            staging_table.overwrite(
                self.lean(df).observe(
                    observation, collect_set(to_json(spec)).alias("specs")
                )
            )
        staged_specs = {tuple(json.loads(spec)) for spec in observation.get["specs"]}
        replaced_values = set(map(str, partition_values))
        specs_to_drop = [
            spec for spec in self._specs() - staged_specs if spec[0] in replaced_values
        ]
        self._may_be_unfinished = True
        files.write_text_file(self.spark, self._note, json.dumps(specs_to_drop) + "\n")
        self._finish_replacement()

    def drop_partitions(self, partition_values: Collection[object]) -> None:
        """Drop whole partitions from storage and the catalog without reading them."""
        if values_to_drop := {str(value) for value in partition_values}:
            self._drop({spec for spec in self._specs() if spec[0] in values_to_drop})

    def _aside(self) -> "Table":
        return Table(
            self.spark, f"{self.name}_aside", f"{self.location}_aside", self.schema
        )

    def _finish_replacement(self) -> None:
        if not self._may_be_unfinished:
            return
        self._may_be_unfinished = False
        try:
            if (marker_text := files.read_text_file(self.spark, self._note)).endswith(
                "\n"
            ):
                staging_table = self._aside()
                self.spark.catalog.refreshTable(staging_table.name)
                restored_columns = {
                    name: coalesce(name, expr) for name, expr in self.derived().items()
                }
                with overridden(self.spark, _STAGING_SPLIT_SETTINGS):
                    self.overwrite(
                        self.ordered(staging_table.read()).withColumns(restored_columns)
                    )
                self._drop(json.loads(marker_text))
                files.write_text_file(self.spark, self._note, "")
                self.spark.sql(
                    f"INSERT OVERWRITE {staging_table.name} {staging_table._no_rows()}"
                )
        except BaseException:
            self._may_be_unfinished = True
            raise

    def _specs(self) -> set[tuple[str, ...]]:
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.partition_by
            else []
        )
        return {
            tuple(
                unquote(segment.partition("=")[2])
                for segment in row.partition.split("/")
            )
            for row in partition_rows
        }

    def _drop(self, specs: Collection[Sequence[str]]) -> None:
        for spec in sorted(specs):
            assignments = (
                f"{column} = {quote_sql_string(value)}"
                for column, value in zip(self.partition_by, spec, strict=True)
            )
            partition_clause = f"PARTITION ({', '.join(assignments)})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_clause} {self._no_rows()}"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")

    def _no_rows(self) -> str:
        return f"SELECT {', '.join(['NULL'] * (len(self.columns) - len(self.partition_by)))} WHERE false"

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self._finish_replacement()
        data_columns = [name for name in self.columns if name not in self.partition_by]
        with overridden(df.sparkSession, _WRITE_SETTINGS):
            df.select(*data_columns, *self.partition_by).write.insertInto(
                self.name, overwrite
            )
        # Streaming queries write through a cloned session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)
