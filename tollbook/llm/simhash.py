"""Grouping near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct
from xxhash import xxh64_intdigest

from tollbook.llm import vantage_trees
from tollbook.llm.arrays import lengths_to_offsets, split_batches_by_size, concat_ranges
from tollbook.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_bytes_with_key,
    select_struct_with_key,
)
from tollbook.llm.steps import stored
from tollbook.llm.tokens import WordTokens
from tollbook.operators.graphs import connected_components
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

_HASH_SEED = 42
_CHUNK_BYTES = 2**18


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the key and 64-bit ``fingerprint`` of each row.

    A bit is set if it is set in the XXH64 of over half the shingles, so a tie gives 0. ASCII is lower-cased.
    A text with fewer words than a shingle is one shingle, and a text without words has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_bytes_with_key(docs).mapInArrow(
        fingerprint_fn, f"{KEY_SCHEMA}, fingerprint bigint"
    )


@stored
def groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id``, and whether it ``is_first`` in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``,
    and is identified by its smallest doc_id. Null, empty and blank texts share a fingerprint and thus a group.
    Long texts are not truncated. Null ids sort last and identify a group only if it has no other id; ties on id
    are broken by text hash, and duplicate rows get the same result. Other columns are ignored; empty input gives
    an empty result.
    """
    fingerprints_df = scratch.materialize(compute_fingerprints(docs, shingle_words))
    components_df = connected_components(
        vantage_trees.links(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Deduplicate to one row per fingerprint until the final join.
    first_key = F.min(struct(isnull("doc_id").alias("lacks_id"), *KEY_COLUMNS)).alias(
        "first"
    )
    distinct_df = scratch.materialize(
        fingerprints_df.groupBy("fingerprint")
        .agg(first_key)
        .join(components_df, "fingerprint", "left")
    )
    singletons_df = distinct_df.filter("component IS NULL")
    clustered_df = distinct_df.filter("component IS NOT NULL")
    representative_lookup = LookupTable.computed(
        clustered_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    assignments_df = singletons_df.unionByName(
        representative_lookup.join(clustered_df.drop("first"), ["component"])
    ).drop("component")
    return (
        LookupTable.computed(assignments_df)
        .join(fingerprints_df, ["fingerprint"])
        .selectExpr(
            *KEY_COLUMNS,
            "fingerprint",
            "first.doc_id AS component_id",
            "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
        )
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the first row of each of the ``groups``, unchanged. Ties on both id and text are broken arbitrarily."""
    join_key = struct(*KEY_COLUMNS).alias("key")
    representatives_df = (
        groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(join_key)
        .distinct()
    )
    return (
        select_struct_with_key(docs)
        .select(join_key, "row")
        .dropDuplicates(["key"])
        .join(representatives_df, "key", "semi")
        .select("row.*")
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _CHUNK_BYTES):
        words = WordTokens([text.lower() for text in batch["text"].to_pylist()])
        word_counts = np.diff(words.first)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = concat_ranges(words.first[:-1], shingle_counts)
        shingles = words.spell(
            starts,
            starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = np.array(
            [
                doc_bits.sum(axis=0, dtype=np.uint32)
                for doc_bits in np.split(bits, lengths_to_offsets(shingle_counts)[1:-1])
            ]
        )
        fingerprints = np.packbits(bit_counts > shingle_counts[:, None] // 2).view(
            np.int64
        )
        yield batch.select(KEY_COLUMNS).append_column(
            "fingerprint", pa.array(fingerprints)
        )
