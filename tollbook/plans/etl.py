"""One run of the warehouse: validate, load, check, alert, publish, and apply retention last."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tollbook.functions import measures, utc
from tollbook.ingest import validation
from tollbook.ingest.loading import OnError, load_deliveries
from tollbook.lifecycle import clustering, retention
from tollbook.quality import alerts, checks
from tollbook.reporting import views
from tollbook.sources.deliveries import list_deliveries
from tollbook.sources.local import create_local_df
from tollbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

NO_ROWS_SUBJECT = "No Rows Processed"
UNEXPECTED_SUBJECT = "Unexpected System Error"

RUN_LOG_TABLE = "etl_runs"
_RUN_LOG_SCHEMA = """
    as_of timestamp, files_loaded bigint, files_failed bigint, lines_skipped bigint, rows_staged bigint,
    rows_inserted bigint, duplicates bigint, future_date_count bigint, rows_deleted bigint, issues array<string>,
    ended_at timestamp, exit_status int, subject string, table_rows bigint, total_charge decimal(28,8)"""


@dataclass(frozen=True)
class RunReport:
    """What a run did, as far as it came. Lines and rows are counted over the files that were loaded."""

    as_of: datetime
    files_loaded: int = 0
    files_failed: int = 0
    lines_skipped: int = 0
    rows_staged: int = 0
    rows_inserted: int = 0
    duplicates: int = 0
    future_date_count: int = 0
    rows_deleted: int = 0
    issues: list[str] = field(default_factory=list)


def run_etl(
    warehouse: Warehouse,
    input_path: str,
    as_of: datetime | None = None,
    retention_enabled: bool = False,
    retention_months: int = retention.DEFAULT_RETENTION_MONTHS,
    *,
    on_error: OnError = OnError.REJECT,
    manifest: DataFrame | None = None,
    line_ending: str | None = None,
    require_input: bool = True,
    reload: bool = False,
    cluster: bool = False,
    control_totals: bool = False,
    after_load: Callable[[RunReport], None] | None = None,
) -> RunReport:
    """Run every step once over the CSV deliveries at ``input_path``, and add the report to the run log.

    ``as_of``, by default now, is the clock of both the checks and retention. Quality issues raise an
    alert and never stop the run. A missing or invalid file does the same, unless ``on_error`` says
    otherwise. Retention comes last, so the checks still see what is about to expire.

    A run aborts if it meets an error or, under ``require_input``, finds no delivery at all. It then records a
    critical alert and a row with exit status 1, and raises. What it loaded stays, and the next run does the rest.

    ``reload`` also reads the files that earlier runs loaded. ``cluster`` reorganises the months that gained
    events. ``control_totals`` logs the table's rows and charges, at the cost of a scan. ``after_load`` is
    called once the events are stored, for instance to refresh tables that depend on them.
    """
    report = RunReport(utc.as_utc(as_of or datetime.now(UTC)))
    try:
        cutoff = retention.cutoff(report.as_of, retention_months)
        deliveries = list_deliveries(warehouse.spark, input_path, manifest)
        if require_input:
            validation.require_any(deliveries, input_path)
        report = replace(
            report,
            **_get_load_totals(
                load_deliveries(warehouse, deliveries, on_error, line_ending, reload)
            ),
        )
        if after_load:
            after_load(report)
        if cluster:
            clustering.cluster_pending_months(warehouse)
        if not report.rows_staged and (report.files_loaded or not report.files_failed):
            alerts.record_one(
                warehouse,
                alerts.WARNING,
                input_path,
                NO_ROWS_SUBJECT,
                "No new rows were delivered.",
            )

        future_date_count, issues = check_fact_table(warehouse, report.as_of)
        report = replace(report, future_date_count=future_date_count, issues=issues)
        views.publish(warehouse)
        if retention_enabled:
            report = replace(
                report, rows_deleted=retention.delete_before(warehouse.facts, cutoff)
            )
        _log_run(
            warehouse,
            report,
            None,
            _table_totals(warehouse) if control_totals else None,
        )
    except Exception as error:
        _record_abort(warehouse, input_path, report, error, control_totals)
        raise
    log.info("Run finished: %s", report)
    return report


def check_fact_table(warehouse: Warehouse, as_of: datetime) -> tuple[int, list[str]]:
    """Run the quality checks on the newest months and alert; return the future events and the issues."""
    facts = warehouse.facts
    findings = checks.check_events(facts.between(start=as_of - checks.LOOKBACK), as_of)
    future_events, issues, body = findings.select(
        "future_date_count", "issues.message", alerts.issue_lines()
    ).first()
    if issues:
        alerts.record_one(
            warehouse, alerts.WARNING, facts.name, alerts.QUALITY_SUBJECT, body
        )
    return future_events, issues


def _record_abort(
    warehouse: Warehouse,
    source: str,
    report: RunReport,
    error: Exception,
    control_totals: bool,
) -> None:
    """Whatever broke the run may break these steps too. Each is tried, and none hides the first error."""

    def attempt(step: Callable, *arguments) -> object:
        try:
            return step(warehouse, *arguments)
        except Exception as further:
            error.add_note(
                f"Recording the abort failed in {step.__name__}: {further!r}"
            )
            return None

    is_expected = isinstance(error, validation.MissingInput | validation.InvalidInput)
    subject = error.subject if is_expected else UNEXPECTED_SUBJECT
    cause = str(error) if is_expected else f"{type(error).__name__}: {error}"
    attempt(
        alerts.record_one,
        alerts.CRITICAL,
        source,
        subject,
        f"The run was aborted. {cause}",
    )
    attempt(
        _log_run, report, subject, attempt(_table_totals) if control_totals else None
    )


def _table_totals(warehouse: Warehouse) -> tuple:
    return (
        warehouse.facts.read()
        .agg(measures.event_count(), measures.total_charge())
        .first()
    )


def _log_run(
    warehouse: Warehouse,
    report: RunReport,
    abort_subject: str | None,
    totals: tuple | None,
) -> None:
    row = (
        *astuple(report),
        datetime.now(UTC),
        int(bool(abort_subject)),
        abort_subject,
        *(totals or (None, None)),
    )
    warehouse.append(
        RUN_LOG_TABLE, create_local_df(warehouse.spark, [row], _RUN_LOG_SCHEMA)
    )


def _get_load_totals(file_log: DataFrame) -> dict[str, int]:
    totals = file_log.selectExpr(
        "count_if(loaded) AS files_loaded",
        "count_if(NOT loaded) AS files_failed",
        "sum(if(loaded, lines_quarantined, 0)) AS lines_skipped",
        "sum(rows_staged) AS rows_staged",
        "sum(rows_inserted) AS rows_inserted",
        "sum(duplicates) AS duplicates",
    )
    return totals.fillna(0).first().asDict()
