"""Deduplicate events across increments so that each is processed exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tollbook.functions import utc
from tollbook.operators import dedup
from tollbook.schema import BATCH_ORDER, EVENT_KEY_COLUMNS, STAGED_SCHEMA
from tollbook.storage.increments import IncrementLog
from tollbook.storage.warehouse import Warehouse


class ProcessedEventStore:
    """Deduplication state that tracks the events a consumer has already processed.

    Duplicates can arrive months late, so no watermark could safely evict this state. Storing it in a table
    partitioned by event month uses no executor memory and limits reads to partitions with incoming events.
    """

    def __init__(
        self, warehouse: Warehouse, consumer: str, details: Sequence[str] = ()
    ) -> None:
        """``details`` lists the non-key staged columns that the consumer needs."""
        self._details = list(details)
        schema = StructType(
            [STAGED_SCHEMA[name] for name in (*EVENT_KEY_COLUMNS, *details)]
        ).add("event_month", "string")
        self._log = IncrementLog(
            warehouse, f"{consumer}_events", schema, ["event_month"]
        )

    def admit(
        self,
        increment: int,
        staged: DataFrame,
        already_processed: DataFrame | None = None,
    ) -> DataFrame:
        """Record and return events with a complete key not seen in earlier increments, with their first row's details."""
        if self._details:
            required_columns = dict.fromkeys(
                [*EVENT_KEY_COLUMNS, *BATCH_ORDER, *self._details]
            )
            events = dedup.deduplicate_events(
                staged.select(*required_columns), BATCH_ORDER
            )
        else:
            events = dedup.distinct_events(staged)
        if already_processed is not None:
            events = dedup.find_new_events(
                events, dedup.find_candidate_matches(already_processed, staged)
            )
        if self._log.has_rows_before(increment):
            events = dedup.find_new_events(
                events,
                dedup.find_candidate_matches(self._log.before(increment), staged),
            )
        rebalanced = events.withColumn("event_month", utc.month_of()).hint(
            "rebalance", "event_month"
        )
        return self._log.write(
            increment, rebalanced.sortWithinPartitions(utc.EVENT_TIME)
        )
