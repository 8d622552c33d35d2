"""Skew-tolerant running aggregates and as-of lookups.

A window function processes a whole group in one task. To avoid that, each group is split into consecutive
*blocks*. Prefix totals are computed over the blocks first, which is cheap, and each block is then seeded with
the total of the preceding blocks. The result matches a plain window, but no window partition exceeds one block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tollbook.functions import utc
from tollbook.operators.skew import find_hot_keys, is_in
from tollbook.session import HOT_KEY_ROWS
from tollbook.storage import scratch

# Output column -> (aggregate function, input). The function must be able to merge its partial results: sum, min or max.
Aggregates = Mapping[str, tuple[Callable[[str], Column], Column]]

_BEFORE_ALL_BLOCKS = -(2**62)
# A block is a burst if it exceeds both this multiple of the hot key threshold and this fraction of the hottest key's rows.
_BURST_FACTOR = 50
_BURST_SHARE = 0.02


@dataclass(frozen=True)
class BlockSpec:
    """Defines how groups are split into blocks. The block ``number`` must be non-decreasing in the sort order.

    If ``only`` is given, only groups matching that predicate are split; the rest are processed whole.
    """

    number: Column
    only: Column | None = None

    @classmethod
    def of_time(cls, time_col: str, width: timedelta) -> Self:
        """Create fixed-width time blocks. Null timestamps sort first, so they get a block before all others."""
        return cls(coalesce(utc.bucket_index(width, time_col), lit(_BEFORE_ALL_BLOCKS)))

    @classmethod
    def of_busy_keys(cls, df: DataFrame, key: str, time_col: str) -> Self | None:
        """Create time blocks for only the hot values of an integer ``key``, saving two shuffles for the other keys.

        The block width shrinks as the hottest key grows, to balance block size against block count. Returns
        ``None`` if a burst is too concentrated to split by time, which selects range partitioning instead.
        """
        hot_keys = find_hot_keys(df, key)
        max_key_rows = max(hot_keys.values(), default=1)
        width = min(utc.DAY, timedelta(days=90) / math.sqrt(max_key_rows))
        blocks = cls(cls.of_time(time_col, width).number, only=is_in(key, hot_keys))
        burst_threshold = max(
            _BURST_FACTOR * HOT_KEY_ROWS.value(df.sparkSession),
            _BURST_SHARE * max_key_rows,
        )
        if max_key_rows <= burst_threshold:
            return blocks
        block_sizes = df.filter(blocks.only).groupBy(key, blocks.number).count()
        return (
            blocks
            if block_sizes.filter(col("count") > burst_threshold).isEmpty()
            else None
        )

    def reversed(self) -> Self:
        """Return the same blocks, numbered for the reverse sort order."""
        return type(self)(-self.number, self.only)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    aggregates: Aggregates,
    blocks: BlockSpec | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates within each group, optionally excluding the current row.

    Without ``blocks``, rows are range-partitioned by keys and order. This is balanced for any data distribution,
    but must be materialized because Spark would pick different range boundaries on each evaluation.
    """
    max_partition_id = None
    if blocks is None:
        tie_breaker = xxhash64(*df.columns)
        partitioned = df.repartitionByRange(*keys, *order, tie_breaker).withColumn(
            "_block", spark_partition_id()
        )
        df, max_partition_id = scratch.materialize_with_metric(
            partitioned, F.max("_block")
        )
        blocks = BlockSpec(col("_block"), only=lit(bool(max_partition_id)))

    is_split = lit(True) if blocks.only is None else blocks.only
    input_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    inputs = df.withColumns(
        {**input_exprs, "_block": when(is_split, blocks.number), "_is_input": lit(True)}
    )
    seeded = inputs.unionByName(
        _compute_block_prefix_totals(inputs.filter(is_split), keys, agg_exprs),
        allowMissingColumns=True,
    )
    if max_partition_id:
        seeded = seeded.repartitionById(max_partition_id + 1, "_block")

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_input", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    aggregated = seeded.withColumns(
        {name: agg_expr.over(running_window) for name, agg_expr in agg_exprs.items()}
    )
    return aggregated.filter("_is_input").drop("_is_input", "_block")


def _compute_block_prefix_totals(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per block with the totals of all preceding blocks, omitting each group's first block."""
    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.groupBy(*keys, "_block")
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .withColumns(
            {
                name: agg_expr.over(preceding_window)
                for name, agg_expr in agg_exprs.items()
            }
        )
        .withColumns(
            {"_place": row_number().over(block_window), "_is_input": lit(False)}
        )
        .filter("_place > 1")
        .drop("_place")
    )


def as_of(
    probes: DataFrame, history: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Add to each probe row the aggregates of its key's history up to and including the probe's ``instant``.

    Both inputs need an ``instant`` timestamp and the ``keys``, the first of which must be an integer. They are
    unioned into one timeline rather than joined, so the cost scales with the sum of their sizes, not the product,
    however many rows share a key. For an as-of join, take the max of a struct whose first field is the instant.
    """
    history_values = history.select(
        *keys,
        "instant",
        *(value.alias(name) for name, (_, value) in aggregates.items())
    )
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        history_values.withColumn("_is_probe", lit(False)), allowMissingColumns=True
    )
    timeline_aggs = {
        name: (agg_func, col(name)) for name, (agg_func, _) in aggregates.items()
    }
    blocks = BlockSpec.of_busy_keys(timeline, keys[0], "instant")
    return (
        with_running_aggregates(
            timeline, keys, ["instant", "_is_probe"], timeline_aggs, blocks
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )
