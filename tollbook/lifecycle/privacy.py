"""Handle customer data access and erasure requests."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.operators.running import with_running_aggregates
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch
from tollbook.storage.table import Table
from tollbook.storage.warehouse import Warehouse

# An erasure order is persisted before anything is deleted, and logged once the deletion has been verified.
ERASURE_ORDERS_TABLE = "erasure_orders"
ERASURE_LOG = "erasure_log"

_IS_ERASED = "coalesce(event_start_time <= erased_until, false)"
_LOG_SCHEMA = """
    customer_id bigint, erased_until timestamp, request_count bigint, rows_erased bigint, rows_left bigint,
    erased_at timestamp"""
_ITEM_COLUMNS = (
    "customer_id",
    "event_start_time",
    "event_type",
    "rate_plan_id",
    "duration",
    "charge",
)
_ITEM_ORDER = ("event_start_time", "event_type", "rate_plan_id", "charge")


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the events of customers with an ERASE request, up to and including the time of their latest request.

    Only affected month partitions are rewritten. Returns the new erasure log entries. Any interrupted
    erasure is completed and logged first, using its previously persisted counts.
    """
    _apply_pending_erasures(warehouse)
    erased_at = utc.instant(datetime.now(UTC))
    with scratch.scope(warehouse.spark):
        erasure_requests = LookupTable.computed(
            requests.filter("request_kind = 'ERASE' AND customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(
                F.max("requested_at").alias("erased_until"),
                count("*").alias("request_count"),
            )
        )
        erasure_stats = (
            erasure_requests.join(
                warehouse.facts.read(), ["customer_id"], "semi", _IS_ERASED
            )
            .groupBy("customer_id")
            .agg(
                count("*").alias("rows_erased"),
                collect_set("event_month").alias("months"),
            )
        )
        orders = erasure_requests.rows.join(
            erasure_stats, "customer_id", "left"
        ).fillna(0, ["rows_erased"])
        warehouse.append(
            ERASURE_ORDERS_TABLE, orders.withColumn("erased_at", erased_at)
        )
    _apply_pending_erasures(warehouse)
    return (
        _log(warehouse).read().filter(col("erased_at") == erased_at).drop("erased_at")
    )


def split_erased_rows(
    warehouse: Warehouse, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split incoming rows into those that may be stored and those covered by an erasure request."""
    erasure_dfs = [
        warehouse.read(name)
        for name in (ERASURE_LOG, ERASURE_ORDERS_TABLE)
        if warehouse.has(name)
    ]
    if not erasure_dfs:
        return rows, rows.filter("false")
    cutoffs = reduce(
        DataFrame.unionByName,
        (df.select("customer_id", "erased_until") for df in erasure_dfs),
    )
    max_cutoffs = LookupTable.computed(
        cutoffs.groupBy("customer_id").agg(F.max("erased_until").alias("erased_until"))
    )
    return tuple(
        max_cutoffs.join(rows, ["customer_id"], how, _IS_ERASED)
        for how in ("anti", "semi")
    )


def _log(warehouse: Warehouse) -> Table:
    return warehouse.table(ERASURE_LOG, StructType.fromDDL(_LOG_SCHEMA))


def _apply_pending_erasures(warehouse: Warehouse) -> None:
    """Apply unlogged erasure orders, verify the deletion, and log them with each customer's remaining row count."""
    if not warehouse.has(ERASURE_ORDERS_TABLE):
        return
    facts = warehouse.facts
    log_table = _log(warehouse)
    with scratch.scope(warehouse.spark):
        pending = LookupTable.computed(
            warehouse.read(ERASURE_ORDERS_TABLE).join(
                log_table.read(), ["customer_id", "erased_at"], "anti"
            )
        )
        if not pending.size:
            return
        orders = LookupTable(
            pending.rows.select("customer_id", "erased_until"), pending.size
        )
        if months := [
            month
            for (month,) in pending.rows.select(explode("months")).distinct().collect()
        ]:
            facts.replace_partitions(
                months,
                orders.join(
                    facts.in_months(months), ["customer_id"], "anti", _IS_ERASED
                ),
            )
        remaining_counts, unerased_count = scratch.materialize_with_metric(
            orders.join(facts.read(), ["customer_id"])
            .groupBy("customer_id")
            .agg(
                count("*").alias("rows_left"),
                expr(f"count_if({_IS_ERASED}) AS survivors"),
            ),
            F.sum("survivors"),
        )
        if unerased_count:
            raise RuntimeError(
                f"{unerased_count} events that were to be erased are still in {facts.name}."
            )
        log_table.append(
            pending.rows.join(remaining_counts, "customer_id", "left").fillna(
                0, ["rows_left"]
            )
        )


def itemise(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the events for each ITEMISE request, with an item number and a running charge.

    A period includes its start and excludes its end; a null bound means unbounded. Requests are joined
    to their customer's active days first and then to events. This reduces skew by spreading a high-volume
    customer over many join keys, and avoids comparing events with requests for other days.
    """
    periods = requests.filter("request_kind = 'ITEMISE'").select(
        "request_id", "customer_id", "period_from", "period_to"
    )
    events_with_day = events.select(
        *_ITEM_COLUMNS, utc.bucket_start(utc.DAY).alias("day")
    )
    period_lookup = LookupTable.of(periods)
    active_days = scratch.materialize(
        period_lookup.join(events_with_day, ["customer_id"], "semi")
        .groupBy("customer_id", "day")
        .agg(
            F.min("event_start_time").alias("earliest"),
            F.max("event_start_time").alias("latest"),
        )
    )
    in_period = (
        "coalesce(latest >= period_from, true) AND coalesce(earliest < period_to, true)"
    )
    requested_days = period_lookup.join(
        active_days, ["customer_id"], condition=in_period
    ).drop("earliest", "latest")
    items = (
        LookupTable.computed(requested_days)
        .join(events_with_day, ["customer_id", "day"])
        .filter(
            "coalesce(event_start_time >= period_from, true) AND coalesce(event_start_time < period_to, true)"
        )
        .select("request_id", *_ITEM_COLUMNS)
    )
    aggregates = {"item_no": (F.sum, lit(1)), "running_charge": (F.sum, col("charge"))}
    numbered = with_running_aggregates(items, ["request_id"], _ITEM_ORDER, aggregates)
    running_charge = measures.cast_money(col("running_charge")).alias("running_charge")
    return numbered.select("request_id", "item_no", *_ITEM_COLUMNS, running_charge)
