"""Remove all repeated byte substrings of a given length using a sharded suffix array.

Only suffixes with the same first ``length`` bytes need to be co-located, and these share a winnowed anchor.
Spark therefore partitions suffixes by anchor, shuffling only the text needed to compare them:

1. Drop suffixes whose anchor occurs once, since they cannot match. Deduplicate fragments, keeping a count.
2. Split skewed anchors using longer anchors, up to the full substring length, to bound the shard size.
3. Sort each shard with the difference-cover algorithm and compare the prefixes of adjacent suffixes.

Hashes are used only for partitioning. Duplicates are detected by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lead, lit, size, udf, when

from tollbook.llm import spans
from tollbook.llm.arrays import concat_ranges, find_run_starts, align_batches_to_groups
from tollbook.llm.difference_cover import build_suffix_array
from tollbook.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_bytes_with_key,
    select_struct_with_key,
)
from tollbook.llm.steps import stored
from tollbook.llm.tokens import Bytes
from tollbook.llm.winnowing import Winnower
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

# Anchor lengths as fractions of the repeat length: the initial one, then those used to split skewed anchors.
_ANCHOR_SHARES = (0.32, 0.8, 0.96, 1)
_CHUNK_BYTES = 2**18
_SHARD_BYTES = 2**15


@stored
def repeated_spans(
    docs: DataFrame, length: int = 200, crowded_bytes: int = 2**17
) -> DataFrame:
    """Return the byte ``spans`` covered by repeated substrings of ``length`` bytes, for each document that has any.

    Anchors with more than ``crowded_bytes`` of text are split. This threshold does not affect the result.
    """
    if length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    anchor_lengths = sorted(
        {max(1, round(fraction * length)) for fraction in _ANCHOR_SHARES}
    )
    base_winnower, *skew_winnowers = (
        Winnower(Bytes, length, k, join_periods=True) for k in anchor_lengths
    )
    candidates = scratch.materialize(
        base_winnower.shared_fragments(_split_into_chunks(docs, length)).drop(
            "anchor_at"
        )
    )

    bounded_dfs = []
    fragments = _deduplicate_fragments(candidates.withColumn("copies", lit(1)))
    for winnower in skew_winnowers:
        anchor_sizes = fragments.groupBy("anchor").agg(
            F.sum(col("windows") + length - 1).alias("bytes")
        )
        skewed_anchors = LookupTable.computed(
            anchor_sizes.filter(col("bytes") > crowded_bytes).select("anchor")
        )
        if not skewed_anchors.size:
            break
        bounded_dfs.append(skewed_anchors.join(fragments, ["anchor"], "anti"))
        fragments = _deduplicate_fragments(
            winnower.fragments(skewed_anchors.join(fragments, ["anchor"], "semi"))
        )

    unique_suffixes = (
        reduce(DataFrame.unionByName, bounded_dfs, fragments)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_unique_suffixes, length=length),
            f"{KEY_SCHEMA}, start bigint, windows bigint",
        )
    )
    return spans.collect_spans(
        _find_repeated_spans(candidates, unique_suffixes, length)
    )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every occurrence of a repeated substring, including the first and any that overlap.

    Returns doc_id, n_bytes, n_removed, the removed ``spans`` and the ``kept`` UTF-8 bytes for each row.

    Matches never cross document boundaries. Null text is treated as empty, and long text is never truncated.
    Each row counts as a separate occurrence, so duplicate rows lose their text like any other repeat,
    regardless of their ids. Other columns are ignored, and empty input produces an empty result.
    """
    kept_parts = spans.between("string(substring(text, {}))", "length(text)")
    return spans.attach_spans(
        select_bytes_with_key(docs), repeated_spans(docs, length)
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        spans.total_length().alias("n_removed"),
        "spans",
        array_join(kept_parts, "").cast("binary").alias("kept"),
    )


def strip_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated substrings from ``text`` and drop rows whose entire text is repeated.

    A multi-byte character split by a span boundary is removed completely. Rows without repeats, including
    those with null or empty text, are unchanged, as are all other columns.
    """
    decode_and_join = udf(
        lambda parts: parts and "".join(part.decode(errors="ignore") for part in parts),
        useArrow=True,
    )
    has_repeats = size("spans") > 0
    docs_with_spans = spans.attach_spans(
        select_struct_with_key(docs), repeated_spans(docs, length)
    )
    kept_parts = when(has_repeats, spans.between("substring(text, {})", "length(text)"))
    return (
        docs_with_spans.withColumn("text", col("row.text").cast("binary"))
        .filter(~has_repeats | (spans.total_length() < F.length("text")))
        .select(
            col("row")
            .withField("text", coalesce(decode_and_join(kept_parts), "row.text"))
            .alias("row")
        )
        .select("row.*")
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window of ``length`` bytes lies in exactly one."""
    starts_sql = f"sequence(0L, length(text) - {length}, {_CHUNK_BYTES})"
    chunk_sql = f"struct(start, substring(text, int(start) + 1, {_CHUNK_BYTES + length - 1}) AS text)"
    eligible_docs = select_bytes_with_key(docs).filter(F.length("text") >= length)
    return eligible_docs.selectExpr(
        *KEY_COLUMNS, f"inline(transform({starts_sql}, start -> {chunk_sql}))"
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate by anchor and text. The location columns are valid, and needed, only when ``copies`` is 1."""
    location_aggs = (
        F.min(name).alias(name) for name in (*KEY_COLUMNS, "start", "windows")
    )
    return scratch.materialize(
        fragments.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _find_unique_suffixes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find the runs of suffixes whose first ``length`` bytes occur nowhere else.

    Emitting unique suffixes instead of repeated ones avoids fanning results out to every copy of a fragment.
    """
    for batch in align_batches_to_groups(batches, "anchor"):
        fragments = Bytes(batch["text"].to_pylist())
        data, offsets = fragments.codes(), fragments.first
        prefixes = sliding_window_view(data, length)
        is_unique = np.zeros(len(data), bool)
        is_unique[concat_ranges(offsets[:-1], batch["windows"].to_numpy())] = True

        anchor_starts = offsets[find_run_starts(batch["anchor"].to_numpy())]
        for start, end in pairwise(
            [*anchor_starts[find_run_starts(anchor_starts // _SHARD_BYTES)], len(data)]
        ):
            suffixes = start + build_suffix_array(data[start:end])
            suffixes = suffixes[is_unique[suffixes]]
            sorted_prefixes = prefixes[suffixes]
            is_duplicate = (sorted_prefixes[1:] == sorted_prefixes[:-1]).all(axis=1)
            is_unique[suffixes[1:][is_duplicate]] = is_unique[
                suffixes[:-1][is_duplicate]
            ] = False

        is_unique &= np.repeat(batch["copies"].to_numpy() == 1, np.diff(offsets))
        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        run_columns = {
            "start": batch["start"].to_numpy()[rows] + starts - offsets[rows],
            "windows": ends - starts,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in KEY_COLUMNS} | run_columns
        )


def _find_repeated_spans(
    candidates: DataFrame, unique_suffixes: DataFrame, length: int
) -> DataFrame:
    """Subtract the unique suffixes from the candidates and return the byte spans covered by the remaining windows."""

    def to_sweep_events(suffixes: DataFrame, sign: int) -> DataFrame:
        return suffixes.selectExpr(
            *KEY_COLUMNS,
            f"stack(2, start, {sign}, start + windows, {-sign}) AS (start, change)",
        )

    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    return (
        to_sweep_events(candidates, 1)
        .unionByName(to_sweep_events(unique_suffixes, -1))
        .groupBy(*KEY_COLUMNS, "start")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
        .withColumns(
            {"open": F.sum("change").over(window), "next": lead("start").over(window)}
        )
        .filter("open > 0")
        .select(*KEY_COLUMNS, "start", (col("next") + length - 1).alias("end"))
    )
