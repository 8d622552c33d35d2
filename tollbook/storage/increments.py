"""Tables updated in numbered, idempotent increments.

An increment reads only the output of earlier increments and overwrites only its own partition, so rerunning
it after a failure at any point produces the same rows. This gives streams and refreshes exactly-once
semantics on plain Parquet and keeps the cost of a write proportional to the size of the change.

Old increments are compacted in tiers: four into one, four of those into one, and so on. A million increments
leave at most about thirty partitions, and no row is rewritten more than ten times.
"""

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tollbook.storage.warehouse import Warehouse

COMPACTION_FACTOR = 4


def prune_partitions(
    existing_df: DataFrame, incoming_df: DataFrame, partition_column: str
) -> DataFrame:
    """Filter ``existing_df`` to the partitions present in ``incoming_df``."""
    partition_values = [
        value for (value,) in incoming_df.select(partition_column).distinct().collect()
    ]
    return existing_df.filter(col(partition_column).isin(partition_values))


class IncrementLog:
    """An append-only table partitioned by increment. Compacted rows take the last increment number of their group."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Open the log. ``compact_fn`` may drop rows superseded by others in the same compaction group."""
        log_schema = StructType([*schema, StructField("increment", LongType())])
        self.table = warehouse.table(name, log_schema, ["increment", *partition_by])
        self._condense = compact_fn
        self._current: tuple[int, bool] | None = None

    def has_rows_before(self, increment: int) -> bool:
        """Return whether any earlier increment wrote rows.

        The first call for an increment also compacts earlier increments, which can no longer be rerun.
        """
        if not self._current or self._current[0] != increment:
            existing_increments = sorted(map(int, self.table.partitions()))
            if existing_increments and increment < existing_increments[-1]:
                raise ValueError(
                    f"Increment {increment} can't follow {existing_increments[-1]} in {self.table.name}."
                )
            # Never compact the latest increment, so that the check above protects every compacted partition.
            for _, group in groupby(
                existing_increments[:-1],
                lambda past_increment: _get_compaction_range(past_increment, increment),
            ):
                self._fold(list(group))
            self._current = (
                increment,
                bool(existing_increments) and existing_increments[0] < increment,
            )
        return self._current[1]

    def before(self, increment: int) -> DataFrame:
        """Return the rows of earlier increments. If there are none, a constant filter lets Spark eliminate joins."""
        predicate = (
            f"increment < {increment}" if self.has_rows_before(increment) else "false"
        )
        return self.table.read().filter(predicate)

    def write(self, increment: int, rows: DataFrame) -> DataFrame:
        """Write an increment's rows and return them as read back from the table."""
        self.has_rows_before(increment)
        self.table.overwrite(rows.withColumn("increment", lit(increment)))
        return self.table.read().filter(col("increment") == increment).drop("increment")

    def _fold(self, increments: list[int]) -> None:
        if len(increments) > 1:
            compacted_df = self._condense(
                self.table.read().filter(col("increment").isin(increments))
            )
            renumbered_df = compacted_df.withColumn("increment", lit(increments[-1]))
            self.table.replace_partitions(
                increments, self.table.balanced(renumbered_df)
            )


def _get_compaction_range(
    past_increment: int, current_increment: int
) -> tuple[int, int]:
    """Return the (size, index) of the largest completed range containing ``past_increment``.

    Ranges are aligned blocks of ``COMPACTION_FACTOR ** n`` increments.
    """
    size = 1
    while size <= current_increment and past_increment // (size * COMPACTION_FACTOR) < (
        current_increment - 1
    ) // (size * COMPACTION_FACTOR):
        size *= COMPACTION_FACTOR
    return size, past_increment // size


class UpsertTable:
    """A keyed, merge-on-read table in which each increment writes only the rows it changes.

    Row versions are stored in ``<name>_versions``; the view ``<name>`` exposes the latest version of each key.
    If given, ``period`` also partitions the versions. It must be a string expression that depends only on the row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        period: Column | None = None,
    ) -> None:
        self.keys = list(keys)
        self._warehouse = warehouse
        self._name = name
        self._periods = {} if period is None else {"period": period}
        period_fields = (StructField(column, StringType()) for column in self._periods)
        versions_schema = StructType(
            [*schema, StructField("is_deleted", BooleanType()), *period_fields]
        )
        self.versions = IncrementLog(
            warehouse,
            f"{name}_versions",
            versions_schema,
            [*self._periods],
            self._without_superseded,
        )
        self._newest_versions_sql = f"""
            SELECT {", ".join(schema.fieldNames())}, increment
            FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY increment DESC) AS age
                  FROM {{versions}})
            WHERE age = 1 AND NOT is_deleted"""
        warehouse.publish_view(
            name, self._newest_versions_sql.format(versions=self.versions.table.name)
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``increment`` at or before which it last changed."""
        return self._warehouse.read(self._name)

    def before(
        self,
        increment: int,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return a snapshot of the table as of the start of ``increment``.

        ``prefilter`` is applied before the latest version is selected, to avoid reading and shuffling versions
        of unaffected keys. If it keeps a version, it must also keep all newer versions of that key.
        """
        versions_df = self.versions.before(increment)
        versions_df = (
            prefilter(versions_df)
            if self.versions.has_rows_before(increment)
            else versions_df
        )
        return versions_df.sparkSession.sql(
            self._newest_versions_sql, versions=versions_df
        ).drop("increment")

    def upsert(self, increment: int, rows: DataFrame) -> DataFrame:
        """Upsert rows by key, deleting those flagged ``is_deleted``, and return them as read back from storage."""
        flagged_df = (
            rows
            if "is_deleted" in rows.columns
            else rows.withColumn("is_deleted", lit(False))
        )
        partitioned_df = (
            flagged_df.withColumns(self._periods).hint("rebalance", "period")
            if self._periods
            else flagged_df
        )
        return self.versions.write(increment, partitioned_df).drop("period")

    def _without_superseded(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("increment"))
        )
        return versions_df.withColumn("age", version_rank).filter("age = 1")
