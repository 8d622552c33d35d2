"""Ingestion jobs that read from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tollbook.functions import measures
from tollbook.functions.keys import event_key
from tollbook.ingest import (
    accounting,
    corrections,
    loading,
    parsing,
    repair,
    rollback,
    validation,
)
from tollbook.ingest.loading import OnError
from tollbook.lifecycle import clustering, privacy
from tollbook.operators import dedup
from tollbook.quality import alerts
from tollbook.schema import BATCH_ORDER, USAGE_COLUMNS
from tollbook.sources import replay
from tollbook.sources.database import EventDatabase
from tollbook.sources.dataset import read_table, read_tables, create_temp_warehouse
from tollbook.sources.deliveries import list_deliveries
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse

RESTART_STEPS = 3


def csv_scan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line into nine string fields and report its field count."""
    return parsing.split_fields(read_table(spark, data_dir, "usage_lines")).drop(
        "raw_line"
    )


def csv_typed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into typed rows, keeping only rows whose values are all valid."""
    return parsing.select_typed_rows(
        parsing.parse_lines(read_table(spark, data_dir, "usage_lines"))
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their rejection reason and the column that failed validation."""
    warehouse = Warehouse.temporary(spark)
    rejected_lines = parsing.select_rejected_lines(
        parsing.parse_lines(read_table(spark, data_dir, "usage_lines"))
    )
    loading.quarantine_lines(warehouse, rejected_lines)
    return warehouse.read(loading.LINE_QUARANTINE).select(*rejected_lines.columns)


def csv_head_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file in the manifest was delivered and that its first five lines have nine fields."""
    return validation.check_heads(
        *read_tables(spark, data_dir, "usage_files", "usage_lines")
    )


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a critical alert, with the cause and failing row, for each file that a strict load would reject."""
    manifest, lines = read_tables(spark, data_dir, "usage_files", "usage_lines")
    file_stats = validation.close_gaps(
        validation.tally_files(parsing.parse_lines(lines)), lines
    )
    failed_files = validation.judge_files(manifest, file_stats).filter(
        "subject IS NOT NULL"
    )
    failures = scratch.materialize(
        failed_files.select("file_id", "file_name", "subject", "bad_row", "body")
    )
    alerts.record_alerts(
        Warehouse.temporary(spark),
        alerts.CRITICAL,
        failures.withColumnRenamed("file_name", "source"),
    )
    return failures


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts in the key columns of each staged batch."""
    return validation.check_required_fields(read_table(spark, data_dir, "usage_staged"))


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content key of every staged row."""
    return read_table(spark, data_dir, "usage_staged").select(
        "row_id", event_key().alias("event_uuid")
    )


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each staged batch, keeping the first row per event and counting its occurrences."""
    staged = read_table(spark, data_dir, "usage_staged").drop("received_at")
    deduped = dedup.deduplicate_events(staged, order=["row_id"], within=["batch_id"])
    return deduped.select("row_id", "batch_id", *USAGE_COLUMNS, "copies")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that a load would insert or skip in each batch, broken down by skip reason."""
    return accounting.reconcile_row_counts(
        *read_tables(spark, data_dir, "usage_staged", "usage_facts")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose staged or stored duplicates differ in flags, duration or label."""
    return accounting.find_conflicting_duplicates(
        *read_tables(spark, data_dir, "usage_staged", "usage_facts")
    )


def csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into an empty fact table, accepting or rejecting each file as a whole."""
    manifest, lines = read_tables(spark, data_dir, "usage_files", "usage_lines")
    deliveries = list_deliveries(
        spark, replay.restore_deliveries(manifest, lines), manifest
    )
    warehouse = Warehouse.temporary(spark)
    loading.load_deliveries(warehouse, deliveries, OnError.REJECT, replay.LINE_ENDING)
    return warehouse.facts.events()


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into the fact table, quarantine invalid ones, and return per-file metrics."""
    landing_dir = replay.restore_files(read_table(spark, data_dir, "usage_lines"))
    warehouse = create_temp_warehouse(spark, data_dir)
    report = loading.load_deliveries(
        warehouse,
        list_deliveries(spark, landing_dir),
        OnError.QUARANTINE,
        replay.LINE_ENDING,
    )
    return report.select(
        "file_id",
        "lines_read",
        "lines_quarantined",
        "rows_inserted",
        "duplicates",
        "inserted_charge",
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged events into the fact table, leaving existing rows unchanged."""
    warehouse = create_temp_warehouse(spark, data_dir)
    loading.load_batches(
        warehouse, read_table(spark, data_dir, "usage_staged"), OnError.QUARANTINE
    )
    return warehouse.facts.events()


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a load after one step, rerun it over all batches, and return monthly control totals."""
    staged = read_table(spark, data_dir, "usage_staged")
    warehouse = Warehouse.temporary(spark)
    next(loading.load_in_steps(warehouse, staged, RESTART_STEPS, OnError.REJECT))
    reopened_warehouse = warehouse.reopened()
    list(
        loading.load_in_steps(reopened_warehouse, staged, RESTART_STEPS, OnError.REJECT)
    )
    return accounting.compute_control_totals(reopened_warehouse.facts.read())


def post_load_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows into a clustered table, reclustering only the month partitions with new events."""
    warehouse = create_temp_warehouse(spark, data_dir)
    clustering.cluster_pending_months(warehouse)
    loading.load_batches(
        warehouse, read_table(spark, data_dir, "usage_staged"), cluster=True
    )
    monthly_totals = accounting.compute_monthly_totals(
        warehouse.facts.read(),
        count("source_id").alias("rows_added"),
        expr("max(loaded_at) FILTER (WHERE source_id IS NOT NULL) AS loaded_through"),
        measures.total_charge(),
    )
    clustered_months = warehouse.read(clustering.CLUSTERING_LOG).withColumn(
        "reorganised", lit(True)
    )
    return (
        monthly_totals.join(clustered_months, ["event_month", "loaded_through"], "left")
        .fillna(False, ["reorganised"])
        .select(
            "event_month",
            "rows_added",
            "reorganised",
            "event_count",
            "key_count",
            "total_charge",
        )
    )


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, roll back those with future-dated events, and return the rollback log."""
    warehouse = create_temp_warehouse(spark, data_dir)
    staged = read_table(spark, data_dir, "usage_staged")
    loading.load_batches(warehouse, staged)
    return rollback.roll_back_batches(
        warehouse, rollback.find_future_dated_batches(staged), staged
    )


def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines, apply their corrections, and report the outcome of each quarantined line."""
    warehouse = create_temp_warehouse(spark, data_dir)
    loading.load_lines(warehouse, read_table(spark, data_dir, "usage_lines"))
    corrections.reload(warehouse, read_table(spark, data_dir, "usage_corrections"))
    return corrections.build_report(warehouse)


def erased_customer_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer erasure requests, then load the delivered files without reinserting erased events."""
    warehouse = create_temp_warehouse(spark, data_dir)
    privacy.erase_customers(warehouse, read_table(spark, data_dir, "customer_requests"))
    landing_dir = replay.restore_files(read_table(spark, data_dir, "usage_lines"))
    loading.load_deliveries(
        warehouse,
        list_deliveries(spark, landing_dir),
        OnError.QUARANTINE,
        replay.LINE_ENDING,
    )
    return warehouse.facts.events()


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged events into an embedded relational database twice, and read its table back."""
    staged = read_table(spark, data_dir, "usage_staged")
    with EventDatabase.embedded(spark) as database:
        loading.load_database(database, staged)
        loading.load_database(database, staged)
        return scratch.materialize(database.read())


def fact_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows, then verify that every stored event is unique and has the correct key and month partition."""
    facts = create_temp_warehouse(spark, data_dir).facts
    loading.insert_new_events(
        facts, read_table(spark, data_dir, "usage_staged"), BATCH_ORDER
    )
    return accounting.audit_constraints(facts.read())


def missing_plan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the customer's last billed rate plan for each staged row with a missing plan."""
    proposed_plans = repair.infer_missing_plans(
        *read_tables(spark, data_dir, "usage_staged", "usage_facts")
    )
    return proposed_plans.select(
        "row_id", "customer_id", "event_start_time", "proposed_plan_id", "plan_seen_at"
    )
