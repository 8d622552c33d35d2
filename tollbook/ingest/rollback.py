"""Roll back faulty batches from the fact table.

The withdrawn batches and the events they inserted are persisted before the table is modified, and the log is
written last, from the table's contents. An interrupted rollback is therefore safe to rerun.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from tollbook.functions import utc
from tollbook.operators import dedup
from tollbook.operators.skew import LookupTable
from tollbook.schema import (
    BATCH_ORDER,
    EVENT_DETAIL_COLUMNS,
    EVENT_KEY_TIME_FIRST,
    USAGE_COLUMNS,
)
from tollbook.storage import scratch
from tollbook.storage.facts import with_lineage
from tollbook.storage.warehouse import Warehouse

WITHDRAWN_BATCHES_TABLE = "withdrawn_batches"
WITHDRAWN_EVENTS_TABLE = "withdrawn_events"
ROLLBACK_LOG = "rollback_log"

_LOG_KEY = ["event_uuid", "withdrawn_batch_id"]


def find_future_dated_batches(staged: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of batches with an event after their latest arrival time, a sign of clock skew."""
    is_future_dated = expr("max(event_start_time) > max(received_at) AS is_ahead")
    return (
        staged.groupBy("batch_id")
        .agg(is_future_dated)
        .filter("is_ahead")
        .select("batch_id")
    )


def roll_back_batches(
    warehouse: Warehouse, batches: DataFrame, loaded_rows: DataFrame
) -> DataFrame:
    """Delete the events inserted by the given batches and return the rollback log.

    ``loaded_rows`` holds the staged rows of the loaded batches. An event also delivered by a batch that has not been
    withdrawn is restored from the first such row. Only month partitions with deleted rows are rewritten.
    """
    facts = warehouse.facts
    warehouse.append_missing(
        WITHDRAWN_BATCHES_TABLE, batches.select("batch_id").distinct(), ["batch_id"]
    )
    withdrawn = LookupTable.of(warehouse.read(WITHDRAWN_BATCHES_TABLE))
    batch_id = expr("if(source_kind = 'batch', source_id, NULL)")
    is_resumed = (
        warehouse.has(WITHDRAWN_EVENTS_TABLE)
        and not _get_unlogged_rollbacks(warehouse).isEmpty()
    )
    with scratch.scope(warehouse.spark):
        removed, (months, min_loaded_micros) = scratch.materialize_with_metric(
            withdrawn.join(
                facts.read().withColumn("batch_id", batch_id), ["batch_id"], "semi"
            ).selectExpr(
                "event_uuid",
                "batch_id AS withdrawn_batch_id",
                "event_month",
                "loaded_at",
                *EVENT_KEY_TIME_FIRST,
            ),
            expr("struct(collect_set(event_month), unix_micros(min(loaded_at)))"),
        )
        warehouse.append_missing(
            WITHDRAWN_EVENTS_TABLE, removed.select(*_LOG_KEY, "event_month"), _LOG_KEY
        )
        if months:
            valid_rows = withdrawn.join(
                loaded_rows.select(*BATCH_ORDER, *USAGE_COLUMNS), ["batch_id"], "anti"
            )
            deduped = dedup.deduplicate_events(
                dedup.find_candidate_matches(valid_rows, removed), BATCH_ORDER
            )
            restored = with_lineage(
                deduped.join(removed, EVENT_KEY_TIME_FIRST, "semi"),
                "batch_id",
                datetime.now(UTC),
            )
            retained = withdrawn.join(
                facts.in_months(months).withColumn("batch_id", batch_id),
                ["batch_id"],
                "anti",
            )
            restored_facts = restored.withColumn("event_month", utc.month_of()).select(
                facts.columns
            )
            facts.replace_partitions(
                months,
                retained.select(facts.columns).unionByName(
                    facts.balanced(restored_facts)
                ),
            )
        _log_outcomes(warehouse, None if is_resumed else min_loaded_micros)
    return warehouse.read(ROLLBACK_LOG)


def _get_unlogged_rollbacks(warehouse: Warehouse) -> DataFrame:
    withdrawn = warehouse.read(WITHDRAWN_EVENTS_TABLE)
    return (
        withdrawn.join(warehouse.read(ROLLBACK_LOG), _LOG_KEY, "anti")
        if warehouse.has(ROLLBACK_LOG)
        else withdrawn
    )


def _log_outcomes(warehouse: Warehouse, min_loaded_micros: int | None) -> None:
    """Log the current fact table state of each withdrawn event not yet in the rollback log.

    ``min_loaded_micros`` is their earliest load time in epoch microseconds, if known. Loads insert only
    new events, so rows loaded earlier cannot match and are filtered out before the join.
    """
    pending, months = scratch.materialize_with_metric(
        _get_unlogged_rollbacks(warehouse), collect_set("event_month")
    )
    stored = warehouse.facts.in_months(months)
    if min_loaded_micros is not None:
        stored = stored.filter(f"loaded_at >= timestamp_micros({min_loaded_micros})")
    outcomes = pending.select(_LOG_KEY).join(stored, "event_uuid", "left")
    warehouse.append(
        ROLLBACK_LOG,
        outcomes.selectExpr(
            *_LOG_KEY, "source_id AS restored_batch_id", *EVENT_DETAIL_COLUMNS
        ),
    )
