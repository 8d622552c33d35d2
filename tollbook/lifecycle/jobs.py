"""Retention, compaction and privacy jobs for a dataset directory. They modify a working copy of its fact table."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions import utc
from tollbook.lifecycle import archive, clustering, privacy, retention
from tollbook.schema import USAGE_COLUMNS
from tollbook.sources import exports, replay
from tollbook.sources.dataset import (
    SNAPSHOT_TIME,
    read_table,
    read_tables,
    create_temp_warehouse,
)
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse


def retention_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events older than six months from the fact table and return the remaining rows."""
    facts = create_temp_warehouse(spark, data_dir).facts
    retention.apply_retention(facts, SNAPSHOT_TIME, enabled=True)
    return facts.read().select(*USAGE_COLUMNS)


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what retention periods of 0, 1, 3, 6 and 12 months would delete."""
    return retention.preview(read_table(spark, data_dir, "usage_facts"), SNAPSHOT_TIME)


def cluster_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in three appends, then compact and cluster it for lookups."""
    facts = Warehouse.temporary(spark).facts
    events = read_table(spark, data_dir, "usage_facts").withColumn(
        "day", utc.bucket_index(utc.DAY)
    )
    for batch in replay.split_into_waves(events, "day", 3):
        facts.insert(batch)
    clustering.cluster(facts)
    return facts.read().select(*USAGE_COLUMNS, "event_month")


def summarise_then_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive daily totals of events older than six months, delete those events, and report archived and live usage."""
    warehouse = create_temp_warehouse(spark, data_dir)
    archive.archive_and_delete(warehouse, retention.cutoff(SNAPSHOT_TIME))
    return archive.long_term_usage(warehouse)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete usage for customers who requested erasure and return the audit log."""
    return privacy.erase_customers(
        create_temp_warehouse(spark, data_dir),
        read_table(spark, data_dir, "customer_requests"),
    )


def itemised_usage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the itemised usage that customers requested to CSV, then read it back and return it."""
    items = privacy.itemise(
        *read_tables(spark, data_dir, "usage_facts", "customer_requests")
    )
    export_dir = f"{scratch.new_folder(spark)}/itemised_usage"
    exports.write_csv(items, export_dir)
    return exports.read_csv(spark, export_dir, items.schema)
