"""Helpers for keying documents and joining operator results back to them.

A documents table has ``doc_id`` and ``text`` columns. Both are nullable and ids may be duplicated, so results
use a composite key of the id and a hash of the text. Null text is treated as empty. Other columns are never
exposed to operators, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, xxhash64

KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id bigint, text_hash bigint"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key followed by ``columns``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, xxhash64(text_or_empty()).alias("text_hash"), *columns)


def select_bytes_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text`` as UTF-8 bytes."""
    return select_with_key(docs, text_or_empty().cast("binary").alias("text"))


def select_struct_with_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key, the original ``row`` as a struct to avoid column name collisions, and ``columns``."""
    return select_with_key(docs, struct("*").alias("row"), *columns)


def join_results(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Null-safe join ``df`` to ``results`` on the document key. ``results`` must have at most one row per key.

    Results grow with the corpus and their compressed size is an unreliable estimate, so they are never broadcast.
    """
    join_key = struct(*KEY_COLUMNS)
    keyed_results = results.withColumn("key", join_key).drop(*KEY_COLUMNS).hint("merge")
    return df.withColumn("key", join_key).join(keyed_results, "key", how).drop("key")


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled doc_id, with ``is_good`` true if any label has quality 1. Nulls are ignored."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("is_good")
    )
