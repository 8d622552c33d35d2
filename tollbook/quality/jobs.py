"""Data quality and feed monitoring jobs over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from tollbook.quality import alerts, checks, feeds, profiles, redelivery
from tollbook.sources.dataset import (
    SNAPSHOT_TIME,
    read_past_events,
    read_table,
    read_tables,
)
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse


def quality_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored and staged rows for missing values and future dates, record alerts, and return the issues."""
    stored_results, staged_results = (
        checks.check_events(
            read_table(spark, data_dir, name), SNAPSHOT_TIME
        ).withColumn("source", lit(name))
        for name in ("usage_facts", "usage_staged")
    )
    check_results = scratch.materialize(stored_results.unionByName(staged_results))
    alerts.record_alerts(
        Warehouse.temporary(spark),
        alerts.WARNING,
        alerts.build_issue_alerts(check_results),
    )
    return check_results.select(col("source").alias("checked_table"), inline("issues"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last day's staged rows and how many have a null customer, time or type."""
    return checks.missing_values(
        read_table(spark, data_dir, "usage_staged"), SNAPSHOT_TIME
    )


def future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events dated after the snapshot time."""
    return checks.count_future_events(
        read_table(spark, data_dir, "usage_facts"), SNAPSHOT_TIME
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged batch as of its arrival, and record an alert for every batch with issues."""
    issue_alerts = alerts.build_issue_alerts(
        scratch.materialize(
            checks.check_batches(read_table(spark, data_dir, "usage_staged"))
        )
    )
    batch_alerts = issue_alerts.withColumn("source", expr("'batch ' || batch_id"))
    alerts.record_alerts(Warehouse.temporary(spark), alerts.WARNING, batch_alerts)
    return issue_alerts.selectExpr(
        "batch_id",
        "as_of",
        "subject",
        "size(issues) AS issue_count",
        "body AS issue_lines",
    )


def range_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative measures, out-of-range timestamps and invalid month labels in each staged batch."""
    return profiles.count_range_violations(read_table(spark, data_dir, "usage_staged"))


def month_label_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue whose month label differs from its event month."""
    return profiles.reconcile_month_labels(read_table(spark, data_dir, "usage_facts"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew in each usage column of the staged rows."""
    return profiles.profile_columns(read_table(spark, data_dir, "usage_staged"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and rate plans that have usage but no dimension row."""
    return profiles.find_orphan_keys(
        *read_tables(spark, data_dir, "usage_facts", "subscribers", "rate_plans")
    )


def delivery_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that are empty, or under half or over twice the mean size of the previous four."""
    return feeds.check_delivery_volumes(
        *read_tables(spark, data_dir, "usage_files", "usage_lines")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of deliveries in which one duplicates at least half of the other."""
    return redelivery.find_overlapping_files(read_table(spark, data_dir, "usage_lines"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's arrival delays and its number of distinct event months."""
    return feeds.profile_arrival_delays(read_table(spark, data_dir, "usage_staged"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two hours or more in a service's events, which may indicate outages or lost files."""
    return feeds.find_activity_gaps(read_past_events(spark, data_dir))


def service_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the drift (0 to 1) between each batch's service and plan distribution and the stored one."""
    return feeds.compute_distribution_drift(
        *read_tables(spark, data_dir, "usage_staged", "usage_facts")
    )
