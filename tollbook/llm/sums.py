"""Sum arrays of a fixed, bounded shape across all partitions."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_SCHEMA = "start bigint, sums array<double>"
_CHUNK_LENGTH = 256


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch of ``df`` and return the element-wise sum.

    Each task computes a partial sum and splits it into chunks. The chunks are shuffled and reduced by offset,
    so the driver collects only one array regardless of the number of partitions.
    """
    size = math.prod(shape)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield from _emit_chunks(
            {
                start: partial_sum[start : start + _CHUNK_LENGTH]
                for start in range(0, size, _CHUNK_LENGTH)
            }
        )

    total = np.zeros(size)
    chunks = (
        df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .repartition("start")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    for start, sums in chunks.collect():
        total[start : start + len(sums)] = sums
    return total.reshape(shape)


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for batch in batches:
        for start, sums in zip(
            batch["start"].to_pylist(),
            batch["sums"].to_numpy(zero_copy_only=False),
            strict=True,
        ):
            totals[start] = totals[start] + sums
    yield from _emit_chunks(totals)


def _emit_chunks(chunks_by_start: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_chunks := {
        start: sums for start, sums in chunks_by_start.items() if sums.any()
    }:
        yield pa.record_batch(
            {"start": list(nonzero_chunks), "sums": list(nonzero_chunks.values())}
        )
