"""Dimension jobs that read from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.dimensions import star, subscribers
from tollbook.sources.dataset import read_table, read_tables
from tollbook.storage.warehouse import Warehouse


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the star schema, and report from it by quarter, weekend, segment and plan family."""
    warehouse = Warehouse.temporary(spark)
    star.build(
        warehouse,
        *read_tables(spark, data_dir, "usage_facts", "subscribers", "rate_plans")
    )
    return star.quarterly_report(warehouse)


def subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber dimension, merge the change feed into it, and return the result."""
    dimension = subscribers.SubscriberDimension(Warehouse.temporary(spark))
    dimension.reset(read_table(spark, data_dir, "subscribers"))
    dimension.apply(read_table(spark, data_dir, "subscriber_updates"))
    return dimension.read()


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 subscriber history, with a validity period for each version."""
    history = subscribers.build_scd2_history(
        *read_tables(spark, data_dir, "subscribers", "subscriber_updates")
    )
    return Warehouse.temporary(spark).replace(subscribers.HISTORY_TABLE, history)


def segment_usage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly usage by the customer's segment and area as of event time."""
    tables = read_tables(
        spark, data_dir, "usage_facts", "subscribers", "subscriber_updates"
    )
    return subscribers.usage_by_segment(*tables)


def usage_outside_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage for customers who were unknown, deleted or not yet activated at event time."""
    tables = read_tables(
        spark, data_dir, "usage_facts", "subscribers", "subscriber_updates"
    )
    return subscribers.find_usage_without_subscription(*tables)
