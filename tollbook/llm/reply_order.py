"""Depth-first traversal of reply trees of any size, without loading a whole tree into one task.

An Euler tour enters message n at step 2n and exits it at step 2n + 1. Each step points to its predecessor,
``before``, and pointer jumping computes prefix sums of entries and exits (Tarjan and Vishkin, 1985). This runs
locally within blocks of consecutive messages, which resolves all but the longest threads. In those, the blocks
split the tour into segments, and only the last step of each segment takes part in pointer jumping across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from tollbook.llm.arrays import align_batches_to_groups
from tollbook.operators.running import BlockSpec, with_running_aggregates
from tollbook.storage import scratch

_COUNTED_SCHEMA = "thread string, step bigint, before bigint, entries bigint, exits bigint, ends_stretch boolean"


def compute_depth_first_order(replies_df: DataFrame, block_messages: int) -> DataFrame:
    """Return the preorder ``position`` and ``depth`` of each message, visiting siblings in ``number`` order.

    Within each ``thread``, ``number`` must be consecutive from 0, and all but 0 must ``reply_to`` a smaller one.
    """
    count_fn = partial(_count_within_blocks, block_steps=2 * block_messages)
    steps_df, num_unresolved = scratch.materialize_with_metric(
        _build_traversal_steps(replies_df, block_messages).mapInArrow(
            count_fn, _COUNTED_SCHEMA
        ),
        count("before"),
    )
    resolved_df = steps_df.filter("before IS NULL")
    if num_unresolved:
        segment_ends_df = _count_across_blocks(steps_df.filter("ends_stretch"))
        resolved_df = resolved_df.unionByName(
            _jump_pointers(steps_df.filter("before IS NOT NULL"), segment_ends_df)
        )
    return resolved_df.filter("step % 2 = 0").selectExpr(
        "thread",
        "step DIV 2 AS number",
        "entries - 1 AS position",
        "entries - exits - 1 AS depth",
    )


def _build_traversal_steps(replies_df: DataFrame, block_messages: int) -> DataFrame:
    """Return every ``step`` and its predecessor, ``before``, partitioned by ``block`` and sorted within it."""
    sibling_keys = ["thread", "reply_to"]
    block = expr(f"number DIV {block_messages}")
    with_prev_sibling_df = with_running_aggregates(
        replies_df,
        sibling_keys,
        ["number"],
        {"elder": (F.max, col("number"))},
        BlockSpec(block),
        False,
    )
    last_child_df = (
        replies_df.groupBy(sibling_keys)
        .agg(F.max("number"))
        .toDF("thread", "number", "youngest")
    )
    entry_expr = "2 * number, coalesce(2 * elder + 1, 2 * reply_to)"
    exit_expr = "2 * number + 1, coalesce(2 * youngest + 1, 2 * number)"
    return (
        with_prev_sibling_df.join(last_child_df, ["thread", "number"], "left")
        .withColumn("block", xxhash64("thread", block))
        .repartition("block")
        .sortWithinPartitions("block", "thread", "number")
        .selectExpr(
            "block", "thread", f"stack(2, {entry_expr}, {exit_expr}) AS (step, before)"
        )
    )


def _count_within_blocks(
    batches: Iterable[pa.RecordBatch], block_steps: int
) -> Iterator[pa.RecordBatch]:
    """Follow each ``before`` pointer until it leaves the block, accumulating entry and exit counts."""
    for batch in align_batches_to_groups(batches, "block"):
        step = batch["step"].to_numpy()
        prev_step = batch["before"].fill_null(-1).to_numpy().copy()
        counts = np.stack([1 - step % 2, step % 2])
        is_segment_end = np.ones(len(step), bool)
        active = np.arange(len(step))
        while len(
            active := active[
                prev_step[active] // block_steps == step[active] // block_steps
            ]
        ):
            prev_indices = active + prev_step[active] - step[active]
            is_segment_end[prev_indices] = False
            counts[:, active] += counts[:, prev_indices]
            prev_step[active] = prev_step[prev_indices]
        columns = {
            "before": pa.array(prev_step, mask=prev_step < 0),
            "entries": counts[0],
            "exits": counts[1],
        }
        yield pa.record_batch(
            {
                "thread": batch["thread"],
                "step": step,
                **columns,
                "ends_stretch": is_segment_end,
            }
        )


def _count_across_blocks(segment_ends_df: DataFrame) -> DataFrame:
    """Resolve the last step of every segment in O(log n) passes, where n is the most segments in any thread."""
    resolved_df = segment_ends_df.filter("before IS NULL")
    while True:
        pending_df = segment_ends_df.filter("before IS NOT NULL")
        jumped_df = _jump_pointers(pending_df, pending_df.unionByName(resolved_df))
        segment_ends_df, num_unresolved = scratch.materialize_with_metric(
            jumped_df, count("before")
        )
        resolved_df = resolved_df.unionByName(segment_ends_df.filter("before IS NULL"))
        if not num_unresolved:
            return resolved_df


def _jump_pointers(steps_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join each step to its predecessor in ``lookup_df``, adding that step's counts and taking its pointer."""
    predecessors_df = lookup_df.selectExpr(
        "thread", "step AS before", "struct(before, entries, exits) AS earlier"
    )
    sum_exprs = (f"{name} + earlier.{name} AS {name}" for name in ("entries", "exits"))
    joined_df = steps_df.join(predecessors_df, ["thread", "before"])
    return joined_df.selectExpr(
        "thread", "step", "earlier.before", *sum_exprs, "ends_stretch"
    )
