"""A Bloom filter of stored events that lets a load identify most new events without a fact table lookup.

The filter is a table rather than a single object, so it has no size limit and is never collected to one machine.
It is a split-block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters",
2007): an event hashes to one row and sets one bit in each of that row's eight words. At 32 events
per row it uses two bytes per event, with a false positive rate of about 0.1% and no false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tollbook.functions import utc
from tollbook.functions.keys import event_hash, has_complete_key
from tollbook.operators.skew import LookupTable
from tollbook.storage.warehouse import Warehouse

BLOOM_FILTER_TABLE = "event_screen"

_EVENTS_PER_BLOCK = 32
_BLOCK_INDEX_SQL = "pmod(hash, block_count)"
# The bit an event sets in each word. Six bits of a second hash select one of the 64 positions.
_BIT_MASKS = {
    f"word_{i}": f"shiftleft(1L, int(shiftright(xxhash64(hash), {6 * i}) & 63))"
    for i in range(8)
}


class EventBloomFilter:
    """One Bloom filter per event month, each sized and rebuilt independently."""

    def __init__(self, warehouse: Warehouse) -> None:
        words_ddl = ", ".join(f"{word} bigint" for word in _BIT_MASKS)
        schema = StructType.fromDDL(
            f"block_count bigint, block bigint, {words_ddl}, event_month string"
        )
        self._table = warehouse.table(BLOOM_FILTER_TABLE, schema, ["event_month"])

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the filters for the months in ``events``, which must contain all events for those months."""
        hashed = _with_month_and_hash(events)
        block_counts = hashed.groupBy("event_month").agg(
            expr(f"ceil(count(*) / {_EVENTS_PER_BLOCK}) AS block_count")
        )
        blocks = (
            LookupTable.computed(block_counts)
            .join(hashed, ["event_month"])
            .groupBy("event_month", "block_count", expr(f"{_BLOCK_INDEX_SQL} AS block"))
            .agg(
                *(
                    expr(f"bit_or({mask}) AS {word}")
                    for word, mask in _BIT_MASKS.items()
                )
            )
        )
        self._table.overwrite(self._table.balanced(blocks))

    def screen(self, df: DataFrame) -> DataFrame:
        """Return rows with a complete event key, adding ``maybe_stored``. False means the event is definitely new."""
        blocks = self._table.read()
        block_counts = LookupTable.computed(
            blocks.select("event_month", "block_count").distinct()
        )
        probe_df = block_counts.join(
            _with_month_and_hash(df.filter(has_complete_key())), ["event_month"], "left"
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in _BIT_MASKS.items()
        )
        return (
            LookupTable.of(blocks.drop("block_count"))
            .join(
                probe_df.withColumn("block", expr(_BLOCK_INDEX_SQL)),
                ["event_month", "block"],
                "left",
            )
            .selectExpr(*df.columns, f"coalesce({all_bits_set}, false) AS maybe_stored")
        )


def _with_month_and_hash(events: DataFrame) -> DataFrame:
    return events.withColumns({"event_month": utc.month_of(), "hash": event_hash()})
