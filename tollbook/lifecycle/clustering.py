"""Compact and cluster the fact table for lookups, as a substitute for secondary indexes."""

import math
from collections.abc import Collection

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.sources.local import create_local_df
from tollbook.storage.facts import FactTable
from tollbook.storage.table import ROWS_PER_FILE
from tollbook.storage.warehouse import Warehouse

CLUSTERING_LOG = "clustered_months"

_LOG_SCHEMA = "event_month string, loaded_through timestamp"


def cluster(facts: FactTable, months: Collection[str] | None = None) -> None:
    """Compact the given month partitions (all by default) into well-sized, sorted files for data skipping.

    A load sorts only within each file; this sorts the entire month. Range boundaries are derived from the data,
    so even a single very large customer is split across ranges.
    """
    months = facts.partitions() if months is None else months
    df = facts.lean(facts.in_months(months))
    sort_keys = facts.layout()
    # Spark coalesces small range partitions only if no count is given, and never splits those too large to sort.
    num_partitions = math.ceil(df.count() / ROWS_PER_FILE)
    use_default = num_partitions <= int(
        facts.spark.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        df.repartitionByRange(*sort_keys)
        if use_default
        else df.repartitionByRange(num_partitions, *sort_keys)
    )
    facts.replace_partitions(months, facts.ordered(partitioned))


def cluster_pending_months(warehouse: Warehouse) -> list[str]:
    """Cluster and return the months that received events since the last completed run.

    Months are selected by ``loaded_at``, so older files can be skipped using their statistics.
    """
    log_table = warehouse.table(CLUSTERING_LOG, StructType.fromDDL(_LOG_SCHEMA))
    (watermark,) = (
        log_table.read().selectExpr("unix_micros(max(loaded_through))").first()
    )
    new_events = warehouse.facts.read().filter(
        f"loaded_at > timestamp_micros({watermark or 0})"
    )
    latest_loads = new_events.groupBy("event_month").agg(F.max("loaded_at"))
    pending_months = dict(row.values() for row in latest_loads.toArrow().to_pylist())
    if pending_months:
        cluster(warehouse.facts, list(pending_months))
        log_table.append(
            create_local_df(
                warehouse.spark, pending_months.items(), _LOG_SCHEMA
            ).coalesce(1)
        )
    return sorted(pending_months)
