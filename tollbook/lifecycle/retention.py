"""Delete events older than the retention period.

Age is based on event time, never on the provider's month label. An event exactly at the cutoff is retained.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tollbook.functions import measures, utc
from tollbook.storage.facts import FactTable

log = logging.getLogger(__name__)

DEFAULT_RETENTION_MONTHS = 6


def cutoff(as_of: datetime, months: int = DEFAULT_RETENTION_MONTHS) -> datetime:
    """Return the retention cutoff. Events before this timestamp have expired."""
    if months < 0:
        raise ValueError(
            f"The retention period can't be negative, but is {months} months."
        )
    return utc.months_before(as_of, months)


def apply_retention(
    facts: FactTable,
    as_of: datetime,
    enabled: bool = False,
    months: int = DEFAULT_RETENTION_MONTHS,
) -> int:
    """Delete expired events if retention is enabled, and return the number deleted."""
    return delete_before(facts, cutoff(as_of, months)) if enabled else 0


def delete_before(facts: FactTable, cutoff_time: datetime) -> int:
    """Delete events before ``cutoff_time`` from storage and return the number deleted.

    Fully expired month partitions are dropped. Only the partition containing the cutoff is ever rewritten.
    """
    is_expired = col("event_start_time") < utc.instant(cutoff_time)
    month_counts = (
        facts.in_months(facts.months_until(cutoff_time))
        .groupBy("event_month")
        .agg(count_if(is_expired).alias("expired"), count_if(~is_expired).alias("kept"))
        .collect()
    )
    if boundary_months := [
        row.event_month for row in month_counts if row.expired and row.kept
    ]:
        facts.replace_partitions(
            boundary_months, facts.in_months(boundary_months).filter(~is_expired)
        )
    facts.drop_partitions([row.event_month for row in month_counts if not row.kept])
    deleted_count = sum(row.expired for row in month_counts)
    log.info(
        "Deleted %d events before %s from %s.",
        deleted_count,
        cutoff_time.isoformat(),
        facts.name,
    )
    return deleted_count


def preview(
    events: DataFrame, as_of: datetime, periods: Sequence[int] = (0, 1, 3, 6, 12)
) -> DataFrame:
    """Report the rows, revenue and customers that each candidate retention period (in months) would delete.

    All periods are computed in a single scan by pre-aggregating to one row per customer.
    """
    customer_aggs = [count("*").alias("events")]
    period_aggs = []
    for months in periods:
        cutoff_time = utc.instant(cutoff(as_of, months))
        is_expired = col("event_start_time") < cutoff_time
        count_col = f"expired_{months}"
        charge_col = f"charge_{months}"
        customer_aggs += [
            count_if(is_expired).alias(count_col),
            F.sum(when(is_expired, col("charge"))).alias(charge_col),
        ]
        period_aggs.append(
            struct(
                lit(months).alias("retention_months"),
                cutoff_time.alias("cutoff"),
                expr(f"coalesce(sum({count_col}), 0) AS rows_expired"),
                expr(f"coalesce(sum(events - {count_col}), 0) AS rows_kept"),
                measures.coalesce_zero(measures.money_sum(charge_col)).alias(
                    "expired_charge"
                ),
                expr(f"count_if({count_col} = events) AS customers_gone"),
            )
        )
    totals = (
        events.groupBy("customer_id")
        .agg(*customer_aggs)
        .agg(array(*period_aggs).alias("outcomes"))
    )
    return totals.select(inline("outcomes"))
