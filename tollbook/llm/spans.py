"""Utilities for document spans, represented as zero-based, half-open intervals ``[start, end)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
    struct,
)

from tollbook.llm.documents import KEY_COLUMNS, join_results

_EMPTY_SPANS = "cast(array() AS array<struct<start: bigint, end: bigint>>)"


def merged(spans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent spans, grouped by document and the ``within`` columns."""
    window = Window.partitionBy(*KEY_COLUMNS, *within).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_detached", col("start") > previous_max_end)
        .withColumn("island", count_if("is_detached").over(window))
        .groupBy(*KEY_COLUMNS, *within, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Merge spans and collect them into a sorted ``spans`` array, with one row per document that has any."""
    span = struct(
        col("start").cast("bigint").alias("start"),
        col("end").cast("bigint").alias("end"),
    )
    return (
        merged(spans)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def attach_spans(df: DataFrame, span_lists: DataFrame) -> DataFrame:
    """Join the output of ``collect_spans`` to ``df`` on the document key, defaulting to an empty array."""
    return join_results(df, span_lists).withColumn(
        "spans", coalesce("spans", expr(_EMPTY_SPANS))
    )


def total_length() -> Column:
    return expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")


def between(slice_template: str, length: str) -> Column:
    """Return the parts of a text of ``length`` tokens not covered by ``spans``, with one array element per gap.

    ``slice_template`` is a SQL expression that slices the text, with ``{}`` for the 1-based position and length.
    """
    start = "coalesce(get(spans, gap - 1).end, 0)"
    gap_sql = slice_template.format(
        f"int({start} + 1), int(coalesce(get(spans, gap).start, {length}) - {start})"
    )
    return expr(f"transform(sequence(0, size(spans)), gap -> {gap_sql})")
