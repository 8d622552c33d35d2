"""The fact table: one row per usage event, partitioned by the UTC month of its start time."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size, spark_partition_id
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tollbook.functions import utc
from tollbook.functions.keys import event_key
from tollbook.operators.skew import is_skewed
from tollbook.schema import USAGE_COLUMNS, USAGE_SCHEMA
from tollbook.session import overridden
from tollbook.storage.table import ROWS_PER_FILE, Table

FACT_SCHEMA = StructType(
    [
        StructField("event_uuid", StringType()),
        *USAGE_SCHEMA,
        StructField("source_kind", StringType()),
        StructField("source_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("event_month", StringType()),
    ]
)

# A Parquet split of this size holds about a million events, which one task can sort in memory.
_SORT_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}
_MAX_ROWS_PER_SPLIT = 2 * ROWS_PER_FILE
_MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class InsertResult:
    """The load timestamp, row count and affected months of one append to the fact table."""

    loaded_at: datetime
    rows: int
    months: tuple[str, ...]


class FactTable(Table):
    """Usage events with their key and lineage: source file or batch (``source_kind``, ``source_id``) and load time."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        super().__init__(
            spark, name, location, FACT_SCHEMA, partition_by=["event_month"]
        )

    def events(self) -> DataFrame:
        """Return the key and the nine usage columns of every event."""
        return self.read().select("event_uuid", *USAGE_COLUMNS)

    def in_months(self, months: Collection[str]) -> DataFrame:
        return self.read().filter(col("event_month").isin(*months))

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the events that start in ``[start, end)``, pruning month partitions outside that range."""
        months = set(self.months_until(end) if end else self.partitions())
        predicates = (
            [f"event_start_time < {utc.timestamp_literal_sql(end)}"] if end else []
        )
        if start:
            start_utc = utc.as_utc(start)
            months = {
                month
                for month in months
                if _parse_year_month(month) >= (start_utc.year, start_utc.month)
            }
            predicates.append(f"event_start_time >= {utc.timestamp_literal_sql(start)}")
        return self.in_months(months).filter(" AND ".join(predicates) or "true")

    def months_until(self, cutoff: datetime) -> list[str]:
        """Return the month partitions that may contain events at or before ``cutoff``."""
        cutoff_utc = utc.as_utc(cutoff)
        return [
            month
            for month in self.partitions()
            if _parse_year_month(month) <= (cutoff_utc.year, cutoff_utc.month)
        ]

    def layout(self) -> list[str | Column]:
        """Return the sort keys for data skipping: event month, month label, week, event type, customer and start time.

        Each key has low cardinality within the preceding keys, so the min/max statistics of Parquet
        files and pages are selective for all of them.
        """
        return [
            "event_month",
            "month",
            _week_number(),
            "event_type",
            "customer_id",
            "event_start_time",
        ]

    def ordered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.layout())

    def derived(self) -> dict[str, Column]:
        return {"event_uuid": event_key()}

    def insert(
        self,
        events: DataFrame,
        source_column: str | None = None,
        from_files: bool = False,
    ) -> InsertResult:
        """Append events, which must be complete, deduplicated and not already in the table.

        Rows are rebalanced by week, which avoids a sampling pass over ``events`` and splits skewed weeks.
        Set ``from_files`` for events read directly from files, which are cheap to count first. If their input splits
        already give balanced tasks and well-sized files, each task sorts and writes its own input without a shuffle.
        """
        loaded_at = datetime.now(UTC)
        with_week_df = events.select(
            *USAGE_COLUMNS, *filter(None, [source_column]), _week_number().alias("week")
        )
        observation = Observation()
        with overridden(
            events.sparkSession, _SORT_SPLIT_SETTINGS if from_files else {}
        ):
            balanced_df = (
                with_week_df
                if from_files and _is_well_split(events)
                else with_week_df.hint("rebalance", "week")
            )
            # Add keys after the shuffle, as they would increase its size by a third. Observing metrics in the
            # write stage keeps the count exact when tasks are retried.
            observed_df = self.ordered(
                balanced_df.withColumn("event_month", utc.month_of())
            ).observe(
                observation,
                count("*").alias("rows"),
                collect_set("event_month").alias("months"),
            )
            self.append(with_lineage(observed_df, source_column, loaded_at))
        metrics = observation.get
        return InsertResult(
            loaded_at, metrics["rows"], tuple(sorted(metrics["months"]))
        )

    def inserted_by(self, insert_result: InsertResult) -> DataFrame:
        """Return the rows written by one append. Files from other appends are skipped using min/max statistics."""
        return self.in_months(insert_result.months).filter(
            col("loaded_at") == utc.instant(insert_result.loaded_at)
        )


def with_lineage(
    events: DataFrame, source_column: str | None, loaded_at: datetime
) -> DataFrame:
    """Add the event key and lineage columns. ``source_column`` is file_id, batch_id or ``None``."""
    return events.withColumns(
        {
            "event_uuid": event_key(),
            "source_kind": lit(
                source_column and source_column.removesuffix("_id")
            ).cast("string"),
            "source_id": (
                col(source_column) if source_column else lit(None).cast("bigint")
            ),
            "loaded_at": utc.instant(loaded_at),
        }
    )


def _is_well_split(events: DataFrame) -> bool:
    """Return whether the input splits can be written without a shuffle.

    No split may be skewed or oversized, and the output files (one per split and month) must be large enough on average.
    """
    split_stats_df = events.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), size(collect_set(utc.month_of())).alias("files")
    )
    max_rows, total_rows, num_files = split_stats_df.agg(
        F.max("rows"), F.sum("rows"), F.sum("files")
    ).first()
    if not total_rows or is_skewed(events.sparkSession, max_rows, total_rows):
        return False
    return (
        max_rows <= _MAX_ROWS_PER_SPLIT and total_rows >= num_files * _MIN_ROWS_PER_FILE
    )


def _week_number() -> Column:
    return utc.bucket_index(timedelta(weeks=1))


def _parse_year_month(year_month: str) -> tuple[int, int]:
    year, _, month = year_month.rpartition("-")
    return int(year), int(month)
