"""Deduplicate passages using seed-and-extend matching on winnowed anchors.

Each occurrence of a seed is joined only to the earliest one, avoiding an all-pairs join, and the match is
extended word by word in both directions. Unmatched text may still duplicate another occurrence, so it is
reseeded with full windows. This resolves everything except hash collisions, which need another pass.
Contiguous matches are then merged into maximal repeats. Matching compares the words, not their hashes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from tollbook.llm import spans
from tollbook.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    select_with_key,
    select_bytes_with_key,
    text_or_empty,
)
from tollbook.llm.steps import stored
from tollbook.llm.tokens import WordTokens
from tollbook.llm.winnowing import Winnower
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


class _SeedGenerator(Winnower):
    """Winnower that locally matches seeds seen ``echo`` words earlier in the same document and context.

    These seeds skip the join, and each run collapses into one row. Periodic text would otherwise emit a row per word.
    """

    COLUMNS = Winnower.COLUMNS | {"echo": "bigint"}

    def cut_batches(
        self, batches: Iterable[pa.RecordBatch], passthrough_columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        for seeds in filter(len, super().cut_batches(batches, passthrough_columns)):
            starts = seeds["start"].to_numpy()
            windows = seeds["windows"].to_numpy()
            id_codes, hash_codes, text_codes = (
                seeds[name]
                .dictionary_encode("encode")
                .indices.to_numpy()
                .astype(np.int64)
                for name in (*KEY_COLUMNS, "text")
            )
            doc_codes = id_codes * len(seeds) + hash_codes
            order = np.lexsort([starts, text_codes, doc_codes])
            is_repeat = (np.diff(doc_codes[order]) == 0) & (
                np.diff(text_codes[order]) == 0
            )
            lags = np.zeros(len(seeds), np.int64)
            lags[order[1:]] = np.diff(starts[order]) * is_repeat

            is_adjacent = (np.diff(doc_codes) == 0) & (np.diff(starts) == windows[:-1])
            run_starts = np.flatnonzero(
                np.append(True, ~is_adjacent | (lags[1:] == 0) | (np.diff(lags) != 0))
            )
            run_columns = {
                "windows": np.add.reduceat(windows, run_starts, dtype=np.int32),
                "echo": lags[run_starts],
            }
            yield pa.record_batch(
                {name: seeds[name].take(run_starts) for name in seeds.column_names}
                | run_columns
            )


@stored
def maximal_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Return the document key, start, end, source_id and source_start of each repeat of at least ``min_words``.

    Positions are word offsets. Together, the repeats cover every window of ``min_words`` that also starts
    earlier. Each repeat extends as long as its windows match consecutive positions in the source.
    A smaller ``seed_words`` gives fewer seeds but more false-positive candidates; it does not affect the result.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("Repeats and seeds must be at least one word long.")
    segments = select_bytes_with_key(docs).withColumn("start", lit(0).cast("bigint"))
    matches = []
    for attempt in count():
        seeder = _SeedGenerator(
            WordTokens,
            min_words,
            min_words if attempt else min(seed_words, min_words),
            seed=attempt,
        )
        seeds = scratch.materialize(seeder.shared_fragments(segments))
        self_match_exprs = (
            "doc_id AS source_id",
            "text_hash AS source_hash",
            "-echo AS shift",
        )
        end_expr = f"start + windows + {min_words - 1} AS end"
        matches.append(
            seeds.filter("echo > 0").selectExpr(
                *KEY_COLUMNS, "start", end_expr, *self_match_exprs
            )
        )

        extensions = _extend_seeds(seeds.filter("echo = 0"), min_words)
        extended, unresolved_count = scratch.materialize_with_metric(
            extensions, F.sum(size("rest"))
        )
        matches.append(
            extended.filter(col("end") - col("start") >= min_words).drop("rest")
        )
        if not unresolved_count:
            break
        segments = extended.select(*KEY_COLUMNS, inline("rest"))
    distinct_matches = reduce(DataFrame.unionByName, matches).distinct()
    merged_matches = spans.merged(
        distinct_matches, within=["source_id", "source_hash", "shift"]
    )
    return merged_matches.selectExpr(
        *KEY_COLUMNS, "start", "end", "source_id", "start + shift AS source_start"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 20, seed_words: int = 8
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence.

    Returns doc_id, n_words, n_removed, the removed ``spans`` and the space-joined ``kept`` words for each row.

    Occurrences are ordered by doc_id (nulls first), then text hash, then position. Rows with the same id and
    text count as one document and get the same result. Null text has no words, and long text is never
    truncated. Other columns are ignored, and empty input produces an empty result.
    """
    removed_spans = spans.collect_spans(maximal_repeats(docs, min_words, seed_words))
    kept_words = flatten(spans.between("slice(words, {})", "size(words)"))
    return (
        spans.attach_spans(
            select_with_key(docs, text_or_empty().alias("text")), removed_spans
        )
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            spans.total_length().alias("n_removed"),
            "spans",
            array_join(kept_words, " ").alias("kept"),
        )
    )


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """Join each repeated seed to its first occurrence and extend the match. ``rest`` holds the unresolved segments."""
    earliest = F.min(
        struct(struct(*KEY_COLUMNS, "start").alias("place"), "anchor_at", "text")
    )
    sources = LookupTable.computed(
        seeds.groupBy("anchor").agg(earliest.alias("source"))
    )
    pairs = sources.join(seeds, ["anchor"]).filter(
        struct(*KEY_COLUMNS, "start") != col("source.place")
    )

    is_exact_match = expr("text = source.text AND anchor_at = source.anchor_at")
    left_length = _common_prefix_length(
        "reverse(slice(words, 1, anchor_at))",
        "reverse(slice(others, 1, source.anchor_at))",
    )
    right_length = _common_prefix_length(
        "slice(words, anchor_at + 1, length)",
        "slice(others, source.anchor_at + 1, length)",
    )
    matched = pairs.withColumns(
        {
            "length": col("windows") + min_words - 1,
            "words": when(~is_exact_match, split(col("text").cast("string"), " ")),
            "others": when(
                ~is_exact_match, split(col("source.text").cast("string"), " ")
            ),
        }
    ).withColumns(
        {
            "low": when(is_exact_match, 0).otherwise(col("anchor_at") - left_length),
            "high": when(is_exact_match, col("length")).otherwise(
                col("anchor_at") + right_length
            ),
        }
    )

    def build_segment_sql(condition: str, start: str, end: str) -> str:
        text = f"binary(array_join(slice(words, {start} + 1, {end} - ({start})), ' '))"
        return (
            f"if({condition}, struct(start + {start} AS start, {text} AS text), NULL)"
        )

    meets_min_length = f"high - low >= {min_words}"
    unresolved_segments = (
        build_segment_sql(f"NOT {meets_min_length}", "0", "length"),
        build_segment_sql(
            f"{meets_min_length} AND low > 0", "0", f"low + {min_words - 1}"
        ),
        build_segment_sql(
            f"{meets_min_length} AND high < length", f"high - {min_words - 1}", "length"
        ),
    )
    return matched.selectExpr(
        *KEY_COLUMNS,
        "start + low AS start",
        "start + high AS end",
        "source.place.doc_id AS source_id",
        "source.place.text_hash AS source_hash",
        "source.place.start + source.anchor_at - start - anchor_at AS shift",
        f"array_compact(array({', '.join(unresolved_segments)})) AS rest",
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the longest common prefix of two word arrays, given as SQL expressions."""
    return expr(
        f"int(array_position(zip_with({left}, {right}, (a, b) -> a <=> b) || array(false), false)) - 1"
    )
