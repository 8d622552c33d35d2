"""Backfill of pending deliveries, with the same result as one run per file at its arrival time.

Each run would load its file, count future-dated events and delete expired rows. Doing that file by file
repeatedly scans the table and rewrites a month partition. Instead, each incoming row is tagged with the run
that would delete it. Duplicates of an event with the same deleting run share one *lifetime* in the table,
which starts with the first copy; a copy that arrives after the deletion starts a new lifetime. All per-run
counts are derived from these lifetimes, and only the rows that no run deletes need to be written.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, lit
from pyspark.sql.types import StructType

from tollbook.functions import utc
from tollbook.ingest import registry
from tollbook.ingest.loading import OnError, ValidationResult, stage_deliveries
from tollbook.lifecycle import privacy, retention
from tollbook.operators import dedup
from tollbook.operators.skew import LookupTable
from tollbook.quality import alerts, checks
from tollbook.reporting import views
from tollbook.schema import EVENT_KEY_TIME_FIRST
from tollbook.sources.deliveries import Delivery, build_manifest
from tollbook.sources.local import create_local_df
from tollbook.storage import scratch
from tollbook.storage.facts import FactTable
from tollbook.storage.warehouse import Warehouse

HISTORY_TABLE = "scheduled_runs"
RUNS_PER_PASS = 64

_HISTORY_SCHEMA = """
    file_id bigint, file_name string, received_at timestamp, succeeded boolean, rows_staged bigint,
    rows_inserted bigint, future_date_count bigint, rows_deleted bigint, table_rows bigint"""


def catch_up(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    retention_enabled: bool = False,
    retention_months: int = retention.DEFAULT_RETENTION_MONTHS,
    line_ending: str | None = None,
) -> DataFrame:
    """Process each received delivery that has no run yet, in arrival order, and return the run history.

    A run's reference time is its file's ``received_at``. A run whose file fails validation leaves the fact table unchanged.
    """
    spark = warehouse.spark
    deliveries = registry.assign_file_ids(warehouse, deliveries)
    history = warehouse.table(HISTORY_TABLE, StructType.fromDDL(_HISTORY_SCHEMA))
    manifest = build_manifest(spark, deliveries).filter("received_at IS NOT NULL")
    pending_file_ids = {
        row.file_id
        for row in manifest.join(
            history.read(), manifest.columns, "left_anti"
        ).collect()
    }
    with scratch.scope(spark):
        backlog = [
            delivery for delivery in deliveries if delivery.file_id in pending_file_ids
        ]
        validation_results, rows = stage_deliveries(
            warehouse, backlog, OnError.REJECT, line_ending
        )
        rows, _ = privacy.split_erased_rows(warehouse, rows)
        validation_results.sort(key=lambda result: (result.received_at, result.file_id))
        for start in range(0, len(validation_results), RUNS_PER_PASS):
            runs = validation_results[start : start + RUNS_PER_PASS]
            run_metrics = _apply_runs(
                warehouse.facts,
                rows,
                runs,
                retention_months if retention_enabled else None,
            )
            history.append(run_metrics)
            check_results = run_metrics.select(
                col("file_name").alias("source"),
                checks.issues(checks.future_events_issue()),
            )
            alerts.record_alerts(
                warehouse, alerts.WARNING, alerts.build_issue_alerts(check_results)
            )
    views.publish(warehouse)
    return history.read()


def _apply_runs(
    facts: FactTable,
    rows: DataFrame,
    runs: list[ValidationResult],
    retention_months: int | None,
) -> DataFrame:
    """Apply the net effect of ``runs``, numbered from 0, to the fact table and return per-run metrics."""
    schedule = create_local_df(
        facts.spark,
        [
            (
                n,
                run.file_id,
                run.file_name,
                run.received_at,
                run.passed,
                run.rows_staged,
            )
            for n, run in enumerate(runs)
        ],
        "run int, file_id bigint, file_name string, received_at timestamp, succeeded boolean, rows_staged bigint",
    )
    # Month-end clamping can give a later run an earlier cutoff, so cutoffs are not assumed to be monotonic.
    cutoffs = {
        n: retention.cutoff(run.received_at, retention_months)
        for n, run in enumerate(runs)
        if run.passed and retention_months is not None
    }
    delete_conditions = {
        n: f"run <= {n} AND event_start_time < {utc.timestamp_literal_sql(cutoff)}"
        for n, cutoff in cutoffs.items()
    }
    past_conditions = {
        n: f"event_start_time <= {utc.timestamp_literal_sql(run.received_at)}"
        for n, run in enumerate(runs)
    }
    deleted_in = _first_run_where(delete_conditions, never=len(runs))
    future_until = greatest(
        _first_run_where(past_conditions, never=len(runs)), "run"
    ).alias("future_until")

    existing = (
        facts.read().withColumn("run", lit(-1)).withColumn("deleted_in", deleted_in)
    )
    run_lookup = LookupTable.counted(schedule.select("file_id", "run"), len(runs))
    incoming = run_lookup.join(rows, ["file_id"]).withColumn("deleted_in", deleted_in)
    new_events = dedup.deduplicate_events(
        incoming, order=["run", "line_no"], within=["deleted_in"]
    )
    if facts.partitions():
        new_events = new_events.join(
            dedup.find_candidate_matches(existing, incoming),
            [*EVENT_KEY_TIME_FIRST, "deleted_in"],
            "left_anti",
        )
    new_events = scratch.materialize(new_events)

    lifetimes = reduce(
        DataFrame.unionByName,
        (df.select("run", "deleted_in", future_until) for df in (existing, new_events)),
    )
    run_metrics = scratch.materialize(_count_by_run(lifetimes, schedule, len(runs)))
    if cutoffs:
        retention.delete_before(facts, max(cutoffs.values()))
    facts.insert(
        new_events.filter(col("deleted_in") == len(runs)), source_column="file_id"
    )
    return run_metrics


def _first_run_where(conditions: dict[int, str], never: int) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {run}" for run, condition in conditions.items()
    )
    return expr(f"CASE {branches} ELSE {never} END") if conditions else lit(never)


def _count_by_run(
    lifetimes: DataFrame, schedule: DataFrame, run_count: int
) -> DataFrame:
    counts = (
        lifetimes.groupBy(col("run").alias("inserted_in"), "deleted_in", "future_until")
        .agg(count("*").alias("stays"))
        .withColumn(
            "run",
            expr(
                f"explode(sequence(greatest(inserted_in, 0), least(deleted_in, {run_count - 1})))"
            ),
        )
        .groupBy("run")
        .agg(
            expr("sum(stays) FILTER (WHERE run = inserted_in) AS rows_inserted"),
            expr("sum(stays) FILTER (WHERE run < future_until) AS future_date_count"),
            expr("sum(stays) FILTER (WHERE run = deleted_in) AS rows_deleted"),
            expr("sum(stays) FILTER (WHERE run < deleted_in) AS table_rows"),
        )
    )
    success_only_cols = (
        "rows_staged",
        "rows_inserted",
        "future_date_count",
        "rows_deleted",
    )
    run_metrics = schedule.join(counts, "run", "left").selectExpr(
        "file_id",
        "file_name",
        "received_at",
        "succeeded",
        *(
            f"if(succeeded, coalesce({name}, 0), NULL) AS {name}"
            for name in success_only_cols
        ),
        "coalesce(table_rows, 0) AS table_rows",
    )
    return run_metrics.hint("rebalance")
