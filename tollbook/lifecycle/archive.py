"""Archive daily aggregates without customer IDs to support long-term reporting after events are deleted.

Archiving and deleting are separate writes, and a run can fail between or during them. Each archive row
therefore records its coverage: events for its day, service and plan that occurred before ``covers_before`` and were
loaded at or before ``covers_loaded``. A rerun skips exactly those events and still archives late-arriving data.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.lifecycle import retention
from tollbook.operators.skew import LookupTable
from tollbook.storage.table import Table
from tollbook.storage.warehouse import Warehouse

ARCHIVE_TABLE = "daily_usage_archive"

_GRAIN = ["event_date", "event_type", "rate_plan_id"]
_ARCHIVE_SCHEMA = """
    event_date date, event_type string, rate_plan_id bigint, event_count bigint, total_duration double,
    total_charge decimal(28,8), covers_before timestamp, covers_loaded timestamp, event_month string"""


def archive_and_delete(warehouse: Warehouse, cutoff_time: datetime) -> int:
    """Aggregate events before ``cutoff_time`` into the archive, then delete them. Return the number deleted."""
    facts = warehouse.facts
    archive = _get_archive_table(warehouse)
    daily_totals = (
        _filter_unarchived(facts.between(end=cutoff_time), warehouse)
        .groupBy("event_month", *_GRAIN)
        .agg(
            measures.event_count(),
            measures.total_duration(),
            measures.total_charge(),
            utc.instant(cutoff_time).alias("covers_before"),
            F.max("loaded_at").alias("covers_loaded"),
        )
    )
    archive.append(archive.balanced(daily_totals))
    return retention.delete_before(facts, cutoff_time)


def long_term_usage(warehouse: Warehouse) -> DataFrame:
    """Return monthly usage by service and plan across archived and live events."""
    keys = ["event_month", "event_type AS service_type", "rate_plan_id"]
    archived = (
        _get_archive_table(warehouse)
        .read()
        .selectExpr(
            *keys,
            "event_count AS archived",
            "0L AS live",
            "total_duration AS duration",
            "total_charge AS charge",
        )
    )
    live = _filter_unarchived(warehouse.facts.read(), warehouse).selectExpr(
        *keys, "0L AS archived", "1L AS live", "duration", "charge"
    )
    return (
        archived.unionByName(live)
        .groupBy("event_month", "service_type", "rate_plan_id")
        .agg(
            F.sum("archived").alias("archived_events"),
            F.sum("live").alias("live_events"),
            measures.total_duration(),
            measures.total_charge(),
        )
    )


def _get_archive_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        ARCHIVE_TABLE, StructType.fromDDL(_ARCHIVE_SCHEMA), ["event_month"]
    )


def _filter_unarchived(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    archive = _get_archive_table(warehouse)
    with_date = events.withColumn("event_date", utc.date_of())
    if not (
        overlapping_months := set(archive.partitions())
        & set(warehouse.facts.partitions())
    ):
        return with_date
    coverage = archive.read().filter(col("event_month").isin(overlapping_months))
    lookup = LookupTable.of(coverage.select(*_GRAIN, "covers_before", "covers_loaded"))
    return lookup.join(
        with_date,
        _GRAIN,
        "anti",
        "event_start_time < covers_before AND loaded_at <= covers_loaded",
    )
