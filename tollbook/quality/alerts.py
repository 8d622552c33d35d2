"""The alert table. Jobs only record alerts; email and paging are left to downstream consumers of the table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, current_timestamp, expr, lit

from tollbook.sources.local import create_local_df
from tollbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ALERT_TABLE = "alerts"

CRITICAL = "critical"
WARNING = "warning"

QUALITY_SUBJECT = "Data Quality Issues Found"


def record_alerts(warehouse: Warehouse, severity: str, alerts: DataFrame) -> None:
    """Append alerts with ``source``, ``subject`` and ``body`` columns to the alert table.

    If a ``source_id`` column identifies the file or batch, the write is idempotent: retries add no duplicates.
    """
    has_source_id = "source_id" in alerts.columns
    alert_records = alerts.select(
        current_timestamp().alias("raised_at"),
        lit(severity).alias("severity"),
        "source",
        "subject",
        "body",
        (col("source_id") if has_source_id else lit(None))
        .cast("bigint")
        .alias("source_id"),
    )
    if has_source_id:
        warehouse.append_missing(
            ALERT_TABLE, alert_records, ["source_id", "source", "subject", "body"]
        )
    else:
        warehouse.append(ALERT_TABLE, alert_records.hint("rebalance"))


def record_one(
    warehouse: Warehouse, severity: str, source: str, subject: str, body: str
) -> None:
    log.warning("%s (%s):\n%s", subject, source, body)
    alert = create_local_df(
        warehouse.spark,
        [(source, subject, body)],
        "source string, subject string, body string",
    )
    record_alerts(warehouse, severity, alert)


def issue_lines() -> Column:
    """Format the messages in the ``issues`` column as a bulleted list."""
    return array_join(expr("transform(issues, issue -> '- ' || issue.message)"), "\n")


def build_issue_alerts(check_results: DataFrame) -> DataFrame:
    """Filter to check results with ``issues``, and add a ``subject`` and a ``body`` that lists the issues."""
    return check_results.filter("size(issues) > 0").withColumns(
        {"subject": lit(QUALITY_SUBJECT), "body": issue_lines()}
    )
