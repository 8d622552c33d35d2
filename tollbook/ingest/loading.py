"""Load delivered files and staged batches into the fact table.

Every load validates its input and then performs a single append of the events not already in the table. Existing
rows are never updated. Quarantined lines and alerts are keyed by source, and a file or batch is logged last and
skipped on later runs. Loads are therefore idempotent: rerunning after a crash or redelivery creates no duplicates.
Events covered by a customer's erasure request are never reinserted.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, expr, lit
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.functions.keys import has_complete_key
from tollbook.ingest import parsing, registry, validation
from tollbook.lifecycle import clustering, privacy
from tollbook.operators import dedup
from tollbook.operators.skew import LookupTable
from tollbook.quality import alerts
from tollbook.schema import BATCH_ORDER, FILE_ORDER, USAGE_COLUMNS
from tollbook.sources.database import EventDatabase
from tollbook.sources.deliveries import Delivery, build_manifest, read_lines
from tollbook.sources.local import create_local_df
from tollbook.sources.replay import split_into_waves
from tollbook.storage import scratch
from tollbook.storage.facts import FactTable, InsertResult
from tollbook.storage.table import Table
from tollbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LINE_QUARANTINE = "quarantined_lines"
ROW_QUARANTINE = "quarantined_rows"
FILE_LOG = "file_loads"
BATCH_LOG = "batch_loads"

_QUARANTINE_SCHEMA = """
    file_id bigint, line_no bigint, raw_line string, reason string, column_name string, file_name string,
    quarantined_at timestamp"""
_LOAD_SCHEMA = """
    rows_staged bigint, rows_suppressed bigint, rows_inserted bigint, inserted_charge decimal(28,8),
    duplicates bigint, loaded_at timestamp"""
_SOURCE_SCHEMAS = {
    FILE_LOG: """
        file_id bigint, file_name string, received_at timestamp, loaded boolean, lines_read bigint,
        lines_quarantined bigint""",
    BATCH_LOG: "batch_id bigint, loaded boolean, rows_incomplete bigint",
}


class OnError(StrEnum):
    """How a load handles a file or batch that fails validation."""

    FAIL = "fail"  # Raise an error and load nothing
    REJECT = "reject"  # Skip the entire file or batch and load the others
    QUARANTINE = "quarantine"  # Skip only the invalid rows


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one delivery. ``subject`` is ``None`` if validation passed."""

    file_id: int
    file_name: str
    received_at: datetime | None
    lines_read: int
    lines_quarantined: int
    subject: str | None
    bad_row: int | None
    body: str | None

    @property
    def passed(self) -> bool:
        return self.subject is None

    @property
    def rows_staged(self) -> int:
        return self.lines_read - self.lines_quarantined if self.passed else 0


def insert_new_events(
    facts: FactTable, rows: DataFrame, order_by: Sequence[str]
) -> InsertResult:
    """Append new events that have a complete key, deduplicated to the first row by ``order_by``."""
    events = dedup.deduplicate_events(rows.select(*order_by, *USAGE_COLUMNS), order_by)
    if facts.partitions():
        events = dedup.find_new_events(
            events, dedup.find_candidate_matches(facts.read(), rows)
        )
    insert_result = facts.insert(events, source_column=order_by[0])
    log.info("Inserted %d new events into %s.", insert_result.rows, facts.name)
    return insert_result


def stage_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    on_error: OnError = OnError.REJECT,
    line_ending: str | None = None,
) -> tuple[list[ValidationResult], DataFrame]:
    """Parse and validate deliveries, returning a validation result for each and the loadable rows.

    A file whose first lines are malformed is rejected without reading the rest. Invalid lines in the other files
    are quarantined. Each failed file raises a critical alert.
    """
    spark = warehouse.spark
    manifest = build_manifest(spark, deliveries)
    strict = OnError(on_error) != OnError.QUARANTINE
    head_errors = (
        validation.malformed_heads(spark, deliveries, line_ending) if strict else {}
    )
    readable = [
        delivery for delivery in deliveries if delivery.file_id not in head_errors
    ]
    parsed = read_lines(spark, readable, line_ending, convert=parsing.parse_lines)
    head_errors_df = create_local_df(
        spark,
        [(file_id, *error) for file_id, error in head_errors.items()],
        "file_id bigint, first_malformed bigint, field_count int",
    )
    file_stats = validation.tally_files(parsed).unionByName(
        head_errors_df, allowMissingColumns=True
    )
    results_df = validation.judge_files(manifest, file_stats, strict)
    results = [
        ValidationResult(**row)
        for row in results_df.toArrow().sort_by("file_id").to_pylist()
    ]

    if quarantine_ids := [
        result.file_id for result in results if result.lines_quarantined
    ]:
        file_names = LookupTable.counted(manifest.drop("received_at"), len(deliveries))
        rejected = file_names.join(parsing.select_rejected_lines(parsed), ["file_id"])
        quarantine_lines(
            warehouse,
            rejected,
            among=f"file_id BETWEEN {min(quarantine_ids)} AND {max(quarantine_ids)}",
        )
    failed = [result for result in results if not result.passed]
    if not failed:
        return results, parsing.select_valid_rows(parsed)

    failures = LookupTable.local(
        spark,
        [
            (result.file_id, result.file_name, result.subject, result.body)
            for result in failed
        ],
        "file_id bigint, source string, subject string, body string",
    )
    alerts.record_alerts(
        warehouse,
        alerts.CRITICAL,
        failures.rows.withColumnRenamed("file_id", "source_id"),
    )
    if on_error == OnError.FAIL and failed[0].received_at:
        raise validation.InvalidInput(failed[0].body, failed[0].subject)
    if on_error == OnError.FAIL:
        raise validation.MissingInput(failed[0].body)
    return results, failures.join(
        parsing.select_valid_rows(parsed), ["file_id"], "anti"
    )


def get_line_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table(LINE_QUARANTINE, StructType.fromDDL(_QUARANTINE_SCHEMA))


def quarantine_lines(
    warehouse: Warehouse, rejected: DataFrame, among: str = "true"
) -> None:
    """Quarantine each rejected line once, with its ``file_name`` if known, so it can be returned to the provider."""
    file_name = (
        col("file_name")
        if "file_name" in rejected.columns
        else lit(None).cast("string")
    )
    quarantined = rejected.withColumns(
        {"file_name": file_name, "quarantined_at": current_timestamp()}
    )
    warehouse.append_missing(
        LINE_QUARANTINE,
        quarantined.select(get_line_quarantine_table(warehouse).columns),
        FILE_ORDER,
        among,
    )


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    on_error: OnError = OnError.REJECT,
    line_ending: str | None = None,
    reload: bool = False,
) -> DataFrame:
    """Load CSV deliveries, skipping those already loaded unless ``reload`` is set. Return the new file log entries."""
    deliveries = registry.assign_file_ids(warehouse, deliveries)
    if not reload and warehouse.has(FILE_LOG):
        manifest = build_manifest(warehouse.spark, deliveries)
        loaded = manifest.join(
            _log(warehouse, FILE_LOG).read().filter("loaded"), manifest.columns, "semi"
        ).collect()
        loaded_ids = {row.file_id for row in loaded}
        deliveries = [
            delivery for delivery in deliveries if delivery.file_id not in loaded_ids
        ]
    with scratch.scope(warehouse.spark):
        results, rows = stage_deliveries(warehouse, deliveries, on_error, line_ending)
        source_stats = create_local_df(
            warehouse.spark,
            [
                (
                    r.file_id,
                    r.file_name,
                    r.received_at,
                    r.passed,
                    r.lines_read,
                    r.lines_quarantined,
                    r.rows_staged,
                )
                for r in results
            ],
            f"{_SOURCE_SCHEMAS[FILE_LOG]}, rows_staged bigint",
        )
        return _insert_and_log(warehouse, rows, FILE_ORDER, FILE_LOG, source_stats)


def load_lines(warehouse: Warehouse, lines: DataFrame) -> InsertResult:
    """Load archived lines (file_id, line_no, raw_line) with their original IDs, quarantining invalid lines."""
    with scratch.scope(warehouse.spark):
        parsed = scratch.materialize(parsing.parse_lines(lines))
        quarantine_lines(warehouse, parsing.select_rejected_lines(parsed))
        allowed, _ = privacy.split_erased_rows(
            warehouse, parsing.select_valid_rows(parsed)
        )
        return insert_new_events(warehouse.facts, allowed, FILE_ORDER)


def load_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    on_error: OnError = OnError.QUARANTINE,
    reload: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """Load typed rows with a batch_id and row_id. Return the new batch log entries, one per batch.

    A batch already loaded with the same row count is skipped unless ``reload`` is set. With ``cluster``,
    the load finishes by clustering the months that received events in this load or an interrupted one.
    """
    with scratch.scope(warehouse.spark):
        entries = _load_pending_batches(
            warehouse,
            staged,
            OnError(on_error),
            not reload and warehouse.has(BATCH_LOG),
        )
    if cluster:
        clustering.cluster_pending_months(warehouse)
    return entries


def load_in_steps(
    warehouse: Warehouse,
    staged: DataFrame,
    max_steps: int,
    on_error: OnError = OnError.QUARANTINE,
) -> Iterator[DataFrame]:
    """Load batches in order, in at most ``max_steps`` groups, committing each group and yielding its log entries.

    Rerunning on the same input skips completed batches.
    """
    for batches in split_into_waves(staged, "batch_id", max_steps):
        yield load_batches(warehouse, batches, on_error)


def load_database(database: EventDatabase, staged: DataFrame) -> int:
    """Load staged rows into a relational table, skipping those over its text limits. Return the number inserted."""
    database.create_table()
    valid_rows = staged.filter(validation.fits_text_limits()).select(
        *BATCH_ORDER, *USAGE_COLUMNS
    )
    with scratch.scope(database.spark):
        inserted_count = database.insert_missing(
            dedup.deduplicate_events(valid_rows, BATCH_ORDER)
        )
    log.info(
        "Inserted %d new events into the database table %s.",
        inserted_count,
        database.table,
    )
    return inserted_count


def _load_pending_batches(
    warehouse: Warehouse, staged: DataFrame, on_error: OnError, resume: bool
) -> DataFrame:
    batch_log = _log(warehouse, BATCH_LOG).read()
    counts = validation.check_required_fields(staged).select(
        "batch_id", "row_count", "rows_incomplete", "loadable"
    )
    if resume:
        loaded = batch_log.filter("loaded").selectExpr(
            "batch_id", "rows_staged + rows_incomplete AS row_count"
        )
        counts = counts.join(loaded, loaded.columns, "anti")
    batches, (pending_count, invalid_count, min_batch_id, max_batch_id) = (
        scratch.materialize_with_metric(
            counts.withColumn(
                "loaded", col("loadable") | lit(on_error == OnError.QUARANTINE)
            ),
            expr(
                "array(count(*), count_if(NOT loadable), min(batch_id), max(batch_id))"
            ),
        )
    )
    if not pending_count:
        return batch_log.filter("false")
    batch_filter = (
        "true"
        if min_batch_id is None
        else f"batch_id BETWEEN {min_batch_id} AND {max_batch_id}"
    )
    if resume:
        staged = LookupTable.counted(batches, pending_count).join(
            staged.filter(batch_filter), ["batch_id"], "semi"
        )
    if invalid_count:
        incomplete = staged.filter(~has_complete_key()).select(
            *BATCH_ORDER, *USAGE_COLUMNS
        )
        quarantined = incomplete.withColumn("quarantined_at", current_timestamp())
        warehouse.append_missing(
            ROW_QUARANTINE, quarantined, BATCH_ORDER, among=batch_filter
        )
    if invalid_count and on_error != OnError.QUARANTINE:
        failed = batches.filter("NOT loaded")
        alerts.record_alerts(warehouse, alerts.CRITICAL, _format_batch_failures(failed))
        if on_error == OnError.FAIL:
            message = f"Staged rows lack identifying values; see {warehouse.sql_name(ROW_QUARANTINE)}."
            raise validation.InvalidInput(message, validation.UNSTORABLE_ROW)
        staged = LookupTable.counted(failed, invalid_count).join(
            staged, ["batch_id"], "anti"
        )
    source_stats = batches.withColumn(
        "rows_staged", expr("if(loaded, row_count - rows_incomplete, 0)")
    )
    return _insert_and_log(warehouse, staged, BATCH_ORDER, BATCH_LOG, source_stats)


def _format_batch_failures(failed: DataFrame) -> DataFrame:
    return failed.selectExpr(
        "batch_id AS source_id",
        "'batch ' || batch_id AS source",
        f"'{validation.UNSTORABLE_ROW}' AS subject",
        "format_string('Batch %d: %d rows lack an identifying value.', batch_id, rows_incomplete) AS body",
    )


def _log(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(
        name, StructType.fromDDL(f"{_SOURCE_SCHEMAS[name]}, {_LOAD_SCHEMA}")
    )


def _insert_and_log(
    warehouse: Warehouse,
    rows: DataFrame,
    order_by: Sequence[str],
    log_name: str,
    source_stats: DataFrame,
) -> DataFrame:
    source_column = order_by[0]
    allowed, erased = privacy.split_erased_rows(warehouse, rows)
    insert_result = insert_new_events(warehouse.facts, allowed, order_by)
    insert_stats = (
        warehouse.facts.inserted_by(insert_result)
        .groupBy(col("source_id").alias(source_column))
        .agg(
            count("*").alias("rows_inserted"),
            measures.money_sum("charge").alias("inserted_charge"),
        )
    )
    loaded_at = utc.instant(insert_result.loaded_at)
    entries = (
        source_stats.join(insert_stats, source_column, "left")
        .join(
            erased.groupBy(source_column).agg(count("*").alias("rows_suppressed")),
            source_column,
            "left",
        )
        .fillna(0, ["rows_suppressed", "rows_inserted", "inserted_charge"])
        .withColumns(
            {
                "duplicates": expr("rows_staged - rows_suppressed - rows_inserted"),
                "loaded_at": loaded_at,
            }
        )
    )
    log_table = _log(warehouse, log_name)
    log_table.append(log_table.balanced(entries))
    return log_table.read().filter(col("loaded_at") == loaded_at)
