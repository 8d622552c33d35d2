"""End-to-end ETL jobs over a dataset folder. Archived deliveries are first restored as CSV files."""

from contextlib import suppress
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tollbook.functions import measures
from tollbook.ingest.validation import MissingInput
from tollbook.plans import etl, schedule
from tollbook.quality import alerts
from tollbook.reporting import views
from tollbook.sources import replay
from tollbook.sources.dataset import SNAPSHOT_TIME, read_tables, create_temp_warehouse
from tollbook.sources.deliveries import list_deliveries
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline once on all deliveries with six-month retention, and return its totals."""
    manifest, lines = read_tables(spark, data_dir, "usage_files", "usage_lines")
    input_path = replay.restore_deliveries(manifest, lines)
    warehouse = create_temp_warehouse(spark, data_dir)
    input_options = {
        "manifest": manifest,
        "line_ending": replay.LINE_ENDING,
        "require_input": False,
    }
    etl.run_etl(
        warehouse, input_path, SNAPSHOT_TIME, retention_enabled=True, **input_options
    )
    retained_totals = warehouse.read(views.USAGE_DISTRIBUTION_VIEW).agg(
        struct(
            measures.coalesce_zero(F.sum("event_count")).alias("rows_kept"),
            measures.money_sum("total_charge").alias("total_charge"),
        )
    )
    counts = (
        warehouse.read(etl.RUN_LOG_TABLE)
        .select([field.name for field in fields(etl.RunReport)])
        .drop("as_of", "issues")
    )
    return counts.withColumn("kept", retained_totals.scalar()).select(
        *counts.columns, "kept.*"
    )


def etl_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all deliveries as one run each, with a rolling retention cutoff, and return the run history."""
    manifest, lines = read_tables(spark, data_dir, "usage_files", "usage_lines")
    deliveries = list_deliveries(
        spark, replay.restore_deliveries(manifest, lines), manifest
    )
    warehouse = Warehouse.temporary(spark)
    history = schedule.catch_up(
        warehouse, deliveries, retention_enabled=True, line_ending=replay.LINE_ENDING
    )
    return history.drop("file_name", "received_at")


def etl_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: a run with no input, a run that fails after loading, and a retry that completes."""
    manifest, lines = read_tables(spark, data_dir, "usage_files", "usage_lines")
    warehouse = create_temp_warehouse(spark, data_dir)
    run_pipeline = partial(
        etl.run_etl, as_of=SNAPSHOT_TIME, retention_enabled=True, control_totals=True
    )
    with suppress(MissingInput):
        run_pipeline(warehouse, scratch.new_folder(spark))
    input_path = replay.restore_deliveries(manifest, lines)
    for after_load in (_inject_failure, None):
        with suppress(MissingInput, InterruptedError):
            run_pipeline(
                warehouse.reopened(),
                input_path,
                manifest=manifest,
                line_ending=replay.LINE_ENDING,
                after_load=after_load,
            )

    # The timeline has one row per run and one per alerted file.
    first_alerts = (
        warehouse.read(alerts.ALERT_TABLE)
        .groupBy("source_id")
        .agg(F.min("raised_at").alias("ended_at"))
    )
    running_window = Window.orderBy("ended_at")
    return (
        warehouse.read(etl.RUN_LOG_TABLE)
        .unionByName(first_alerts, allowMissingColumns=True)
        .select(
            count("exit_status").over(running_window).cast("int").alias("run_no"),
            *("exit_status", "subject", "rows_inserted", "rows_deleted"),
            count("source_id").over(running_window).alias("files_alerted"),
            *("table_rows", "total_charge"),
        )
        .filter("exit_status IS NOT NULL")
    )


def _inject_failure(_: etl.RunReport) -> None:
    raise InterruptedError("The recovery drill stops this run after its load.")
