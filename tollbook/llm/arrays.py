"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# ``pack`` uses at most two bytes for each value in the range [0, NARROW).
NARROW = 2**16 - 1


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def split(
    labels: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each label with its rows from ``columns``, copied lazily. Labels must be small non-negative integers."""
    sort_indices = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, end in iter_runs(labels[sort_indices]):
        row_indices = sort_indices[start:end]
        yield labels[row_indices[0]], np.array(
            [column.take(row_indices) for column in columns]
        )


def coalesce_tables(
    tables: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive tables with the same columns into chunks of at least ``min_rows``, plus any remainder."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        if (row_count := row_count + table.shape[1]) >= min_rows:
            yield np.hstack(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield np.hstack(buffer)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text``. A single longer text is kept intact."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in iter_runs(offsets // target_bytes):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batches sorted by an integer ``key`` so no group spans two batches. Group sizes must be bounded."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_group_start = find_run_starts(combined[key].to_numpy())[-1]
        buffer = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from buffer


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as plain tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def narrow_to_16bit(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Downcast int64 values to uint16. Values that don't fit are marked with ``NARROW`` and returned separately."""
    table = np.ascontiguousarray(table, "<i8")
    narrow = np.minimum(table.view("<u8"), NARROW).astype("<u2")
    return narrow, table.take(np.flatnonzero(narrow == NARROW))


def widened(narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
    table = narrow.astype(np.int64)
    table.put(np.flatnonzero(narrow == NARROW), wide)
    return table


def pack(table: np.ndarray) -> bytes:
    """Compress a few equal-length int64 columns. Bytes are grouped by significance to improve compression."""
    narrow, wide = narrow_to_16bit(table)
    planes = [
        plane.astype(np.uint8) for column in narrow for plane in (column, column >> 8)
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = [np.array(narrow.shape, "<u4").tobytes()]
    for values in (*planes, wide):
        chunks += compressor.compress(values.tobytes()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> np.ndarray:
    num_columns, num_rows = np.frombuffer(payload, "<u4", 2).tolist()
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload[8:])
    planes = np.frombuffer(data, np.uint8, 2 * num_columns * num_rows).reshape(
        num_columns, 2, num_rows
    )
    return widened(
        planes[:, 1].astype(np.uint16) << 8 | planes[:, 0],
        np.frombuffer(data[planes.size :], "<i8"),
    )
