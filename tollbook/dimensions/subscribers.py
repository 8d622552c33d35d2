"""The customer dimension, built from a CDC feed: current state, SCD Type 2 history and point-in-time joins.

Changes are ordered by effective time and then by change_id. They may be duplicated, backdated or
out of order. Changes with a null changed_at can't be ordered and are not applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from tollbook.functions import measures, utc
from tollbook.operators.running import BlockSpec, as_of, with_running_aggregates
from tollbook.storage import scratch
from tollbook.storage.warehouse import Warehouse

HISTORY_TABLE = "dim_subscriber_history"
UNDATED_CHANGES_TABLE = "undated_subscriber_changes"

_RECORD_SCHEMA = """
    customer_id bigint, segment string, area string, activated_on date,
    changed_at timestamp, change_id bigint, is_deleted boolean"""


class SubscriberDimension:
    """The current state of each customer, published as the view ``dim_subscriber``.

    Deleted customers move to a tombstone partition with segment and area set to null. Tombstones prevent
    older, late-arriving changes from undoing a delete, and preserve the activation date for a later reinsert.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._records = warehouse.table(
            "subscriber_records", StructType.fromDDL(_RECORD_SCHEMA), ["is_deleted"]
        )
        warehouse.publish_view(
            "dim_subscriber",
            "SELECT customer_id, segment, area, activated_on, change_id AS last_change_id "
            f"FROM {self._records.name} WHERE NOT is_deleted",
        )

    def read(self) -> DataFrame:
        return self._warehouse.read("dim_subscriber")

    def reset(self, subscribers: DataFrame) -> None:
        """Overwrite the dimension with the initial customer registrations."""
        self._store(_registrations_to_changes(subscribers))

    def apply(self, changes: DataFrame) -> None:
        """Merge a CDC feed of inserts, updates and deletes. Idempotent and independent of feed order.

        The merge is a single aggregation over the union of records and changes, so each task emits
        one row per customer regardless of how many changes that customer has.
        """
        self._warehouse.append_missing(
            UNDATED_CHANGES_TABLE,
            changes.filter("changed_at IS NULL").distinct(),
            ["change_id"],
        )
        self._store(
            self._records.read()
            .unionByName(
                changes.filter("changed_at IS NOT NULL"), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(
                F.max(_version_struct()).alias("newest"),
                F.max("activated_on").alias("activated_on"),
            )
            .select(
                "customer_id",
                "activated_on",
                "newest.changed_at",
                "newest.change_id",
                "newest.state.*",
            )
        )

    def _store(self, records: DataFrame) -> None:
        self._records.replace_partitions(self._records.partitions(), records)


def build_scd2_history(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per customer and contiguous period with the same segment and area.

    ``valid_from`` is inclusive and null for the initial registration; ``valid_to`` is exclusive and null
    for the current period. A delete closes a period, while a no-op change does not.
    """
    versions = _versions(subscribers, changes)
    blocks = BlockSpec.of_busy_keys(versions, "customer_id", "instant")
    previous_version_agg = {"previous": (F.max, col("version"))}
    state_changes = (
        with_running_aggregates(
            versions,
            ["customer_id"],
            ["instant"],
            previous_version_agg,
            blocks,
            include_current=False,
        )
        .filter("previous.state IS DISTINCT FROM version.state")
        .select("customer_id", "instant", "version.state.*")
    )
    valid_to_agg = {"valid_to": (F.min, col("instant"))}
    desc_blocks = blocks and blocks.reversed()
    return (
        with_running_aggregates(
            state_changes,
            ["customer_id"],
            [desc("instant")],
            valid_to_agg,
            desc_blocks,
            include_current=False,
        )
        .filter("NOT is_deleted")
        .selectExpr(
            "customer_id", "instant AS valid_from", "valid_to", "segment", "area"
        )
    )


def usage_by_segment(
    events: DataFrame, subscribers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly usage by the customer's segment and area as of the event time.

    Both are null if the customer was deleted or unknown at that time.
    """
    return (
        _join_version_as_of(events, subscribers, changes)
        .select(
            utc.month_start("instant").alias("event_month"),
            "version.state.*",
            "customer_id",
            "charge",
        )
        .groupBy("event_month", "segment", "area")
        .agg(measures.event_count(), measures.customer_count(), measures.total_charge())
        .withColumn("event_month", utc.month_text(col("event_month")))
    )


def find_usage_without_subscription(
    events: DataFrame, subscribers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate unbillable usage by customer and ``reason``.

    The reason is the customer's status as of the event time: ``unknown``, ``deleted`` or ``not_activated``.
    """
    reason_sql = """CASE
        WHEN is_deleted IS NULL THEN 'unknown'
        WHEN is_deleted THEN 'deleted'
        WHEN event_date < activated_on THEN 'not_activated'
    END"""
    return (
        _join_version_as_of(events, subscribers, changes)
        .groupBy(
            "customer_id",
            utc.date_of("instant").alias("event_date"),
            "version.state.is_deleted",
        )
        .agg(measures.event_count(), F.sum("charge").alias("charge"))
        .join(subscribers, "customer_id", "left")
        .withColumn("reason", expr(reason_sql))
        .filter("reason IS NOT NULL")
        .groupBy("customer_id", "reason")
        .agg(
            F.sum("event_count").alias("event_count"),
            measures.total_charge(),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def _join_version_as_of(
    events: DataFrame, subscribers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Each event's customer_id, instant and charge, with the ``version`` of the customer then, if any."""
    usage = events.selectExpr("customer_id", "event_start_time AS instant", "charge")
    return as_of(
        usage,
        _versions(subscribers, changes),
        ["customer_id"],
        {"version": (F.max, col("version"))},
    )


def _versions(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the effective ``version`` per customer and ``instant``. Registrations have a null ``instant``."""
    dated_changes = changes.filter("changed_at IS NOT NULL")
    return scratch.materialize(
        _registrations_to_changes(subscribers)
        .unionByName(dated_changes, allowMissingColumns=True)
        .groupBy("customer_id", col("changed_at").alias("instant"))
        .agg(F.max(_version_struct()).alias("version"))
    )


def _registrations_to_changes(subscribers: DataFrame) -> DataFrame:
    """Convert registrations to change records with a null ``changed_at``, so they sort before all CDC changes."""
    return subscribers.selectExpr(
        "customer_id",
        "segment",
        "area",
        "activated_on",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )


def _version_struct() -> Column:
    """Return a struct that sorts by ``changed_at``, then ``change_id``, and holds the resulting ``state``."""
    return expr(
        """struct(changed_at, change_id, struct(
        is_deleted, if(is_deleted, NULL, segment) AS segment, if(is_deleted, NULL, area) AS area) AS state)"""
    )
