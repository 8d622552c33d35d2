"""Split texts into fragments so that identical windows always fall in fragments with the same anchor.

A *window* is a fixed number of consecutive tokens. Its *anchor* is the minimum hash of its shorter n-grams
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so it depends only on the window's content. Adjacent
windows usually share an anchor; the text covered by such a run of windows is a *fragment*. Every window belongs
to exactly one fragment, and a window whose anchor occurs once in the corpus can't be a duplicate.

Input rows are *chunks*: a document key, a slice of its ``text`` as bytes, and the token offset ``start`` at
which that slice begins. Fragments are valid chunks too, so they can be split again with longer anchors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from tollbook.llm.arrays import split_batches_by_size, concat_ranges
from tollbook.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from tollbook.llm.tokens import Bytes, WordTokens

_CHUNK_KEY = (*KEY_COLUMNS, "start")
_SUB_BATCH_BYTES = 2**17
_MAX_WINDOWS = 512
_POSITION_MASK = np.uint64(2**32 - 1)


class _FragmentRuns(NamedTuple):
    """Per-fragment arrays: the chunk's row index, the first token's batch and chunk offsets, and fragment metadata."""

    row: np.ndarray
    token: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray
    is_periodic: np.ndarray


@dataclass(frozen=True)
class Winnower:
    """Fingerprint windows of ``window`` tokens using n-grams of ``gram`` tokens, hashed with ``seed``.

    In periodic text such as "ababab..." the same anchor recurs every period. ``join_periods`` emits one
    fragment instead of one per period; the trade-off is that ``anchor_at`` is only valid for its first window.
    """

    COLUMNS: ClassVar = {
        "start": "bigint",
        "windows": "int",
        "anchor": "bigint",
        "anchor_at": "int",
        "text": "binary",
    }

    unit: type[Bytes] | type[WordTokens]
    window: int
    gram: int
    seed: int = 0
    join_periods: bool = False

    def fragments(self, chunks: DataFrame) -> DataFrame:
        """Split chunks into fragments, passing through any extra columns.

        Each fragment has a ``windows`` count, an ``anchor``, and the anchor's token offset in ``anchor_at``.
        """
        passthrough = {
            name: dtype
            for name, dtype in chunks.dtypes
            if name not in (*self.COLUMNS, "lone")
        }
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in (passthrough | self.COLUMNS).items()
        )
        return chunks.mapInArrow(
            lambda batches: self.cut_batches(batches, list(passthrough)), schema
        )

    def shared_fragments(self, chunks: DataFrame) -> DataFrame:
        """Return the fragments whose anchor occurs more than once, without copying the text of the others.

        The unique anchors are joined back to their chunks for exclusion. Each belongs to a single chunk, so
        partial aggregation does all the work, however skewed the other anchors are.
        """
        anchors = chunks.mapInArrow(
            self._anchors,
            f"{KEY_SCHEMA}, start bigint, offset int, anchor bigint, seen int",
        )
        chunk_key = struct(*_CHUNK_KEY).alias("piece")
        unique_offsets = (
            anchors.groupBy("anchor")
            .agg(
                F.sum("seen").alias("seen"),
                *(F.min(name).alias(name) for name in (*_CHUNK_KEY, "offset")),
            )
            .filter("seen = 1")
            .groupBy(*_CHUNK_KEY)
            .agg(collect_list("offset").alias("lone"))
            .select(chunk_key, "lone")
        )
        return self.fragments(
            chunks.select("*", chunk_key)
            .join(unique_offsets, "piece", "left")
            .drop("piece")
        )

    def _anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SUB_BATCH_BYTES):
            runs = self._runs(self.unit(batch["text"].to_pylist()))
            anchor_columns = {
                "offset": runs.offset.astype(np.int32),
                "anchor": runs.anchor,
                "seen": runs.is_periodic.astype(np.int32) + 1,
            }
            yield pa.record_batch(
                {name: batch[name].take(runs.row) for name in _CHUNK_KEY}
                | anchor_columns
            )

    def cut_batches(
        self, batches: Iterable[pa.RecordBatch], passthrough: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``passthrough`` columns and ``COLUMNS`` of a partition's fragments, except those in ``lone``."""
        for batch in split_batches_by_size(batches, _SUB_BATCH_BYTES):
            tokens = self.unit(batch["text"].to_pylist())
            runs = self._runs(tokens)
            if "lone" in batch.column_names:
                parent_rows = pc.list_parent_indices(batch["lone"]).to_numpy()
                is_shared = ~np.isin(
                    runs.token,
                    tokens.first[parent_rows] + batch["lone"].flatten().to_numpy(),
                )
                runs = _FragmentRuns(*(column[is_shared] for column in runs))
            fragment_columns = {
                "start": batch["start"].to_numpy()[runs.row] + runs.offset,
                "windows": runs.windows.astype(np.int32),
                "anchor": runs.anchor,
                "anchor_at": runs.anchor_at.astype(np.int32),
                "text": pa.array(
                    tokens.spell(
                        runs.token, runs.token + runs.windows + self.window - 1
                    ),
                    pa.binary(),
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(runs.row) for name in passthrough}
                | fragment_columns
            )

    def _runs(self, tokens: Bytes | WordTokens) -> _FragmentRuns:
        hashes = _gram_hashes(tokens.codes(), self.gram, self.seed)
        window_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(self.window - self.gram + 1):
            window_min = np.minimum(window_min[:-step], window_min[step:])
        min_pos = (window_min & _POSITION_MASK).view(np.int64)
        run_keys = hashes[min_pos] if self.join_periods else min_pos

        # Windows that cross into the next text are split into separate runs, which are then dropped.
        stops = np.maximum(tokens.first[1:] - self.window + 1, tokens.first[:-1])
        bounds = np.sort(
            np.concatenate(
                [
                    np.flatnonzero(run_keys[1:] != run_keys[:-1]) + 1,
                    tokens.first[:-1],
                    stops,
                ]
            )
        )
        rows = np.searchsorted(tokens.first[:-1], bounds[:-1], "right") - 1
        fragment_counts = np.where(
            bounds[:-1] < stops[rows], -(-np.diff(bounds) // _MAX_WINDOWS), 0
        )

        row = np.repeat(rows, fragment_counts)
        start = np.repeat(bounds[:-1], fragment_counts) + _MAX_WINDOWS * concat_ranges(
            0, fragment_counts
        )
        end = np.minimum(start + _MAX_WINDOWS, np.repeat(bounds[1:], fragment_counts))
        position = min_pos[start]
        offset = start - tokens.first[row]
        anchor = hashes[position].view(np.int64)
        return _FragmentRuns(
            row,
            start,
            offset,
            end - start,
            anchor,
            position - start,
            position != min_pos[end - 1],
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield shifts that grow a sliding window from 1 to ``width`` items by combining shifted and unshifted arrays."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _gram_hashes(codes: np.ndarray, gram: int, seed: int) -> np.ndarray:
    multipliers = iter(
        np.random.default_rng(seed).integers(2**64, size=64, dtype=np.uint64)
        | np.uint64(1)
    )
    hashes = codes.astype(np.uint64)
    for step in _doubling_steps(gram):
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= next(multipliers)
    return hashes
