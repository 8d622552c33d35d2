"""Per-customer sessionization and spend limit alerts over a stream of staged rows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.ingest.ledger import ProcessedEventStore
from tollbook.operators.running import with_running_aggregates
from tollbook.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    session_totals,
    with_session_start,
)
from tollbook.operators.skew import LookupTable
from tollbook.schema import BATCH_ORDER
from tollbook.storage.increments import IncrementLog, UpsertTable, prune_partitions
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming import runner

SESSION_TABLE = "live_sessions"
SPEND_ALERT_TABLE = "spend_alerts"

# Sessions are partitioned by month. The few that cross a month boundary share a partition that is always read.
_MULTI_MONTH_PARTITION = "several"
_SESSION_KEY = ["customer_id", "session_start"]
_CUSTOMER_MONTH_KEY = ["customer_id", "event_month"]
_SESSION_SCHEMA = """
    customer_id bigint, session_start timestamp, last_event_time timestamp,
    event_count bigint, total_charge decimal(28,8)"""
_SPEND_SCHEMA = """
    customer_id bigint, event_month string, total_charge decimal(28,8),
    opening_charge decimal(28,8), ceiling_charge decimal(28,8)"""
_ALERT_SCHEMA = """
    customer_id bigint, event_month string, row_id bigint, running_charge decimal(28,8), spend_limit decimal(18,8)"""


def maintain_sessions(
    warehouse: Warehouse,
    staged: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's sessions. A late event may extend a session or merge several into one."""
    processed_events = ProcessedEventStore(warehouse, SESSION_TABLE)
    start_month = utc.month_of("session_start")
    period = when(
        start_month == utc.month_of("last_event_time"), start_month
    ).otherwise(_MULTI_MONTH_PARTITION)
    session_table = UpsertTable(
        warehouse,
        SESSION_TABLE,
        StructType.fromDDL(_SESSION_SCHEMA),
        _SESSION_KEY,
        period,
    )

    def process_batch(increment: int, batch_df: DataFrame) -> None:
        events = processed_events.admit(increment, batch_df)
        existing = session_table.before(
            increment, lambda df: _filter_sessions_within_gap(df, events, gap)
        )
        session_table.upsert(
            increment,
            _compute_session_changes(existing, build_activity_spans(events, gap), gap),
        )

    return runner.start(staged, warehouse, SESSION_TABLE, process_batch, every)


def _filter_sessions_within_gap(
    sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within ``gap`` of the time range covered by their customer's new events."""
    customer_ranges = events.groupBy(col("customer_id").alias("active_id")).agg(
        F.min(utc.shift_timestamp("event_start_time", -gap)).alias("earliest"),
        F.max(utc.shift_timestamp("event_start_time", gap)).alias("latest"),
    )
    overlaps_range = expr(
        "customer_id = active_id AND last_event_time >= earliest AND session_start <= latest"
    )
    bounds = events.select(
        *(utc.shift_timestamp(utc.EVENT_TIME, delta) for delta in (-gap, gap))
    ).toDF("first", "last")
    month_ranges = bounds.select(
        *(utc.month_start(name).alias(name) for name in bounds.columns)
    ).distinct()
    months = transform(expr("sequence(first, last, INTERVAL 1 MONTH)"), utc.month_text)
    periods = month_ranges.select(
        explode(array_append(months, _MULTI_MONTH_PARTITION)).alias("period")
    )
    return prune_partitions(sessions, periods, "period").join(
        customer_ranges, overlaps_range, "left_semi"
    )


def _compute_session_changes(
    existing: DataFrame, new_spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for existing sessions that were merged into them."""
    old_spans = existing.withColumnRenamed(
        "session_start", "first_event_time"
    ).withColumn("is_new", lit(False))
    spans = with_session_start(
        new_spans.withColumn("is_new", lit(True)).unionByName(old_spans), gap
    )
    # A session whose start changes counts towards the merged session and emits a tombstone for its old key.
    upsert_expr = "struct(session_start AS start, false AS is_deleted)"
    delete_expr = "struct(first_event_time AS start, true AS is_deleted)"
    changes_expr = f"inline(if(is_new OR first_event_time = session_start, array({upsert_expr}), array({upsert_expr}, {delete_expr})))"
    return (
        spans.selectExpr("*", changes_expr)
        .groupBy("customer_id", col("start").alias("session_start"), "is_deleted")
        .agg(*session_totals(), expr("any(is_new) AS is_changed"))
        .filter("is_changed OR is_deleted")
    )


def raise_spend_alerts(
    warehouse: Warehouse,
    staged: DataFrame,
    subscribers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Alert once per customer and event month, on the first row in arrival order that takes spend over the limit.

    A refund lowers the running total but never retracts an alert or allows a second one.
    """
    processed_events = ProcessedEventStore(
        warehouse, SPEND_ALERT_TABLE, details=BATCH_ORDER
    )
    month = col("event_month")
    spend_table = UpsertTable(
        warehouse,
        "monthly_spend",
        StructType.fromDDL(_SPEND_SCHEMA),
        _CUSTOMER_MONTH_KEY,
        month,
    )
    alert_log = IncrementLog(
        warehouse, SPEND_ALERT_TABLE, StructType.fromDDL(_ALERT_SCHEMA)
    )

    def process_batch(increment: int, batch_df: DataFrame) -> None:
        events = processed_events.admit(increment, batch_df)
        batch_keys = events.select(
            *_CUSTOMER_MONTH_KEY, month.alias("period")
        ).distinct()
        existing_spend = spend_table.before(
            increment,
            lambda df: prune_partitions(df, batch_keys, "period").join(
                batch_keys, _CUSTOMER_MONTH_KEY, "semi"
            ),
        )
        alert_candidates = (
            spend_table.upsert(
                increment, _compute_spend_changes(existing_spend, events)
            )
            .join(subscribers.select("customer_id", "spend_limit"), "customer_id")
            .filter("ceiling_charge > spend_limit")
            .join(alert_log.before(increment), _CUSTOMER_MONTH_KEY, "left_anti")
        )
        alert_log.write(
            increment, _find_first_rows_over_limit(events, alert_candidates)
        )

    return runner.start(staged, warehouse, SPEND_ALERT_TABLE, process_batch, every)


def _compute_spend_changes(existing_spend: DataFrame, events: DataFrame) -> DataFrame:
    """Compute spend before and after the new events, and an upper bound on the running total in between."""
    return (
        events.groupBy(*_CUSTOMER_MONTH_KEY)
        .agg(expr("sum(charge) AS net"), expr("sum(greatest(charge, 0)) AS gross"))
        .join(existing_spend, _CUSTOMER_MONTH_KEY, "left")
        .withColumn("opening_charge", measures.coalesce_zero("total_charge"))
        .withColumns(
            {
                "total_charge": measures.cast_money(expr("opening_charge + net")),
                "ceiling_charge": measures.cast_money(expr("opening_charge + gross")),
            }
        )
    )


def _find_first_rows_over_limit(
    events: DataFrame, alert_candidates: DataFrame
) -> DataFrame:
    spend_lookup = LookupTable.computed(
        alert_candidates.select(*_CUSTOMER_MONTH_KEY, "opening_charge", "spend_limit")
    )
    charges = spend_lookup.join(
        events.select(*_CUSTOMER_MONTH_KEY, *BATCH_ORDER, "charge"), _CUSTOMER_MONTH_KEY
    )
    return (
        with_running_aggregates(
            charges, _CUSTOMER_MONTH_KEY, BATCH_ORDER, {"added": (F.sum, col("charge"))}
        )
        .withColumn(
            "running_charge",
            measures.cast_money(
                col("opening_charge") + measures.cast_money(col("added"))
            ),
        )
        .filter("running_charge > spend_limit")
        .groupBy(*_CUSTOMER_MONTH_KEY)
        .agg(
            F.min(struct(*BATCH_ORDER, "running_charge", "spend_limit")).alias("first")
        )
        .select(*_CUSTOMER_MONTH_KEY, "first.*")
    )
