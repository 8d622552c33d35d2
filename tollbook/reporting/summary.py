"""A materialized usage summary that is refreshed incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tollbook.functions import measures
from tollbook.ingest.ledger import ProcessedEventStore
from tollbook.storage.increments import IncrementLog, UpsertTable, prune_partitions
from tollbook.storage.warehouse import Warehouse

_BASE_INCREMENT = -1
_MEMBER_BUCKETS = 16
_DIMENSION_TYPES = {
    "month": "string",
    "service_type": "string",
    "rate_plan_id": "bigint",
}
_MEASURE_SCHEMA = "event_count bigint, customer_count bigint, total_duration double, total_charge decimal(28,8), events_added bigint"


class UsageSummary:
    """The four standard measures grouped by any of month, service_type and rate_plan_id, stored in table ``name``.

    Sums are additive, but distinct customer counts are not. A second table therefore tracks the
    customers in each group, and only customers new to a group increase its count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        dimensions: Sequence[str],
        base: DataFrame | None = None,
    ) -> None:
        """``base`` holds the deduplicated initial events, and must be the same each time the summary is opened."""
        self._dimensions = list(dimensions)
        self._base = base
        key_ddl = ", ".join(
            f"{dimension} {_DIMENSION_TYPES[dimension]}" for dimension in dimensions
        )
        self._totals = UpsertTable(
            warehouse,
            name,
            StructType.fromDDL(f"{key_ddl}, {_MEASURE_SCHEMA}"),
            dimensions,
        )
        member_schema = StructType.fromDDL(
            f"{key_ddl}, customer_id bigint, bucket bigint"
        )
        self._members = IncrementLog(
            warehouse, f"{name}_customers", member_schema, ["bucket"]
        )
        self._ledger = ProcessedEventStore(
            warehouse, name, details=["duration", "month"]
        )

        written_increments = set(map(int, self._totals.versions.table.partitions()))
        if base is None and _BASE_INCREMENT in written_increments:
            raise ValueError(
                f"The summary '{name}' was started from a table, which it needs to tell new events."
            )
        if base is not None and not written_increments:
            self._add(_BASE_INCREMENT, base)

    def read(self) -> DataFrame:
        """Return each group's totals, the ``increment`` that last updated it and that update's ``events_added``."""
        return self._totals.read()

    def refresh(self, increment: int, staged: DataFrame) -> None:
        """Add the staged events that are not already in the base or an earlier increment.

        Only groups with new events are upserted. Increments are numbered from 0; the latest one can be rerun.
        """
        self._add(increment, self._ledger.admit(increment, staged, self._base))

    def _add(self, increment: int, new_events: DataFrame) -> None:
        dimensions = self._dimensions
        bucket = pmod(xxhash64(dimensions[0]), lit(_MEMBER_BUCKETS))
        events = new_events.withColumnRenamed("event_type", "service_type").withColumn(
            "bucket", bucket
        )

        # Wrap the join key in a struct so that the join is null-safe for null labels.
        member_key = struct(*dimensions, "customer_id", "bucket").alias("member")
        unseen_members = (
            events.select(*dimensions, "customer_id", "bucket")
            .distinct()
            .select(member_key)
        )
        if self._members.has_rows_before(increment):
            existing_members = prune_partitions(
                self._members.before(increment), events, "bucket"
            )
            unseen_members = unseen_members.join(
                existing_members.select(member_key), "member", "left_anti"
            )
        new_members = self._members.write(
            increment, unseen_members.select("member.*").hint("rebalance", "bucket")
        )

        deltas = events.selectExpr(
            *dimensions,
            "1L AS event_count",
            "1L AS events_added",
            "duration AS total_duration",
            "charge",
        )
        prior_totals = (
            self._totals.before(increment)
            .drop("events_added")
            .withColumnRenamed("total_charge", "charge")
        )
        additive_columns = (
            "event_count",
            "customer_count",
            "total_duration",
            "events_added",
        )
        updated_totals = (
            deltas.unionByName(
                new_members.selectExpr(*dimensions, "1L AS customer_count"),
                allowMissingColumns=True,
            )
            .unionByName(prior_totals, allowMissingColumns=True)
            .groupBy(*dimensions)
            .agg(
                *(F.sum(name).alias(name) for name in additive_columns),
                measures.total_charge(),
            )
            .filter("events_added > 0")
        )
        self._totals.upsert(increment, updated_totals)
