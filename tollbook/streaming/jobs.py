"""Streaming jobs over a dataset directory.

The dataset is replayed into a landing directory in several waves. After each wave the query restarts
using only its checkpoint and tables, processes the available data, and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.sources import replay
from tollbook.sources.dataset import read_table, create_temp_warehouse
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming import aggregates, customers, file_load, runner

WAVES = 3


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into the fact table as they arrive, and return the table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    inbox = scratch.new_folder(spark)
    for _ in replay.deliver_in_waves(
        read_table(spark, data_dir, "usage_lines"), inbox, WAVES
    ):
        file_load.load_on_arrival(
            warehouse, inbox, line_ending=replay.LINE_ENDING
        ).awaitTermination()
    return warehouse.facts.events()


def stream_usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate usage by service and rate plan from the stream of staged rows."""
    warehouse = _stream_staged_rows(
        spark, data_dir, aggregates.maintain_usage_distribution
    )
    return warehouse.read(aggregates.DISTRIBUTION_TABLE).select(
        "service_type",
        "rate_plan_id",
        "event_count",
        "total_duration",
        "total_charge",
        "customer_count",
    )


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly event counts and revenue by plan family, updating past hours as late events arrive."""
    start_query = partial(
        aggregates.maintain_hourly_usage,
        rate_plans=read_table(spark, data_dir, "rate_plans"),
    )
    return (
        _stream_staged_rows(spark, data_dir, start_query)
        .read(aggregates.HOURLY_TABLE)
        .drop("increment")
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the missing-value check on the stream over a 24-hour window that slides hourly."""
    return _stream_staged_rows(
        spark, data_dir, aggregates.maintain_quality_windows
    ).read(aggregates.QUALITY_TABLE)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by customer, merging sessions that a late event connects."""
    warehouse = _stream_staged_rows(spark, data_dir, customers.maintain_sessions)
    return warehouse.read(customers.SESSION_TABLE).drop("increment")


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per customer and month, as soon as cumulative charges exceed the customer's spend limit."""
    start_query = partial(
        customers.raise_spend_alerts,
        subscribers=read_table(spark, data_dir, "subscribers"),
    )
    return (
        _stream_staged_rows(spark, data_dir, start_query)
        .read(customers.SPEND_ALERT_TABLE)
        .drop("increment")
    )


def _stream_staged_rows(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch.new_folder(spark)
    for wave_df in replay.split_into_waves(
        read_table(spark, data_dir, "usage_staged"), "batch_id", WAVES
    ):
        wave_df.write.mode("append").parquet(landing_dir)
        start_query(
            warehouse, runner.read_staged_stream(spark, landing_dir)
        ).awaitTermination()
    return warehouse
