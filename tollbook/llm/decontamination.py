"""Detect benchmark passages in training documents using spaced seeds, tolerating word substitutions.

An overlap is a window of benchmark words that appears in a document in the same order, apart from a few
substitutions. A *seed* is the hash of the words at a mask's 1 positions; words at its 0 positions are ignored
(Ma, Tromp and Li, "PatternHunter", 2002). The masks are chosen so that at least one avoids the substitutions
wherever they occur, so joining on seeds has no false negatives. Each hit is then verified word by word. Words
are lowercased runs of letters and digits. Only built-in Spark functions are used.
"""

from dataclasses import dataclass, replace
from itertools import combinations
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tollbook.llm import spans
from tollbook.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    select_struct_with_key,
    text_or_empty,
    join_results,
)
from tollbook.llm.steps import stored
from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration whose ``masks`` find every overlap of ``window`` words with up to ``substitutions``.

    An item shorter than the window must match in full, with up to ``short_substitutions``. It allows fewer mask
    placements, so it is also seeded with ``short_masks``. Items shorter than ``min_words`` are ignored, because
    such phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_words: int = 8
    short_substitutions: int = 1
    short_masks: tuple[str, ...] = ("1010111",)

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words must lie between the length of the shortest mask and the window."
            )
        for length in range(self.min_words, self.window + 1):
            masks = self.masks if length == self.window else self.all_masks
            placements = [
                {shift + pos for pos in _mask_positions(mask)}
                for mask in masks
                for shift in range(length - len(mask) + 1)
            ]
            for substituted in combinations(range(length), self.tolerance(length)):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    raise ValueError(
                        f"These masks would miss {length} words with substitutions at {substituted}."
                    )

    @property
    def all_masks(self) -> tuple[str, ...]:
        return (*self.masks, *self.short_masks)

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, capped at the full-window limit."""
        return (
            self.substitutions
            if length == self.window
            else min(self.substitutions, self.short_substitutions)
        )

    def for_full_windows(self) -> Self:
        """Return a copy without the masks that only short items need."""
        return replace(self, min_words=self.window, short_masks=())

    def along(self, words: Column, mask: str) -> Column:
        """Compute the seed for ``mask`` at each position in ``words`` where the mask fits."""
        window_ends = F.slice(words, len(mask), size(words))
        return transform(
            window_ends,
            lambda _, start: xxhash64(
                lit(mask), *(words[start + pos] for pos in _mask_positions(mask))
            ),
        )


@stored
def overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each overlap's document key, ``start`` and ``end`` word offsets, ``item_id`` and ``substitutions``.

    ``benchmark`` has item_id and text columns. A window shared by several items produces one row per item.
    """
    members = _build_benchmark_windows(benchmark, seeds)
    matches = _find_matches(docs, members, seeds).join(members, "words")
    return matches.select(
        *KEY_COLUMNS, "start", "end", "item_id", "substitutions"
    ).distinct()


@stored
def _find_matches(docs: DataFrame, members: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Find overlaps keyed by the window's ``words``, so text shared by many items is searched for only once."""
    is_short = size("words") < seeds.window
    windows, has_short = scratch.materialize_with_metric(
        members.select("words").distinct(), bool_or(is_short)
    )
    full_window_seeds = _explode_seeds(
        windows.filter(~is_short), seeds.for_full_windows(), *windows.columns
    )
    seed_index = LookupTable.computed(
        full_window_seeds.unionByName(
            _explode_seeds(windows.filter(is_short), seeds, *windows.columns)
        )
    )
    benchmark_seeds = LookupTable.computed(seed_index.rows.select("seed").distinct())
    contexts = scratch.materialize(
        _extract_hit_contexts(
            docs, benchmark_seeds, seeds if has_short else seeds.for_full_windows()
        )
    )
    max_substitutions = when(is_short, seeds.tolerance(seeds.window - 1)).otherwise(
        seeds.substitutions
    )
    in_bounds = "hit_at >= at AND hit_at - at - first + size(words) <= size(around)"
    mismatch_count = expr(
        "size(filter(words, (word, i) -> word <> get(around, hit_at - at - first + i)))"
    )
    return (
        seed_index.join(contexts, ["seed"], condition=in_bounds)
        .withColumn("substitutions", mismatch_count)
        .filter(col("substitutions") <= max_substitutions)
        .selectExpr(
            *KEY_COLUMNS,
            "hit_at - at AS start",
            "hit_at - at + size(words) AS end",
            "words",
            "substitutions",
        )
        .distinct()
    )


def build_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids``, ``n_overlap_words`` and overlap ``spans`` for each row.

    Null and empty texts are uncontaminated, as are all rows if the benchmark is empty. Long texts are never
    truncated. Duplicate rows and rows with a null id are checked like any other. A benchmark item with a null id
    counts as contamination but is not listed. Other columns are ignored; empty input produces an empty result.
    """
    members = _build_benchmark_windows(benchmark, seeds)
    matches = _find_matches(docs, members, seeds)
    matched_items = (
        matches.select(*KEY_COLUMNS, "words").distinct().join(members, "words")
    )
    items_by_doc = matched_items.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return spans.attach_spans(
        select_with_key(docs), join_results(spans.collect_spans(matches), items_by_doc)
    ).select(
        "doc_id",
        (size("spans") > 0).alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.total_length().alias("n_overlap_words"),
        "spans",
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` that ``build_report`` considers uncontaminated, unchanged."""
    contaminated = (
        _find_matches(docs, _build_benchmark_windows(benchmark, seeds), seeds)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return join_results(select_struct_with_key(docs), contaminated, "anti").select(
        "row.*"
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Split benchmark items into sliding windows and return the distinct (``item_id``, ``words``) pairs."""
    starts = f"sequence(1, greatest(1, size(words) - {seeds.window - 1}))"
    return (
        benchmark.select("item_id", _extract_words(text_or_empty()))
        .filter(size("words") >= seeds.min_words)
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, at -> slice(words, at, {seeds.window}))) AS words",
        )
        .distinct()
    )


def _extract_hit_contexts(
    docs: DataFrame, benchmark_seeds: LookupTable, seeds: SpacedSeeds
) -> DataFrame:
    """Return each hit's document key, ``seed``, ``hit_at``, context words (``around``) and their offset (``first``)."""
    context_start = f"greatest(0, hit.at - {seeds.window})"
    context_words = f"slice(words, {context_start} + 1, {2 * seeds.window})"
    context_exprs = [
        "hit.seed AS seed",
        "hit.at AS hit_at",
        f"{context_start} AS first",
        f"{context_words} AS around",
    ]
    tokenized = select_with_key(docs, _extract_words(text_or_empty()))
    hit = struct("at", "seed")
    if benchmark_seeds.is_small:
        # Seeds are probed in a single codegen loop that only references the words, so no text is copied or shuffled.
        hits = benchmark_seeds.join(
            _explode_seeds(tokenized, seeds, *KEY_COLUMNS, "words"), ["seed"], "semi"
        )
        return hits.withColumn("hit", hit).selectExpr(*KEY_COLUMNS, *context_exprs)

    # Shuffle the seeds without their words, then re-tokenize only the documents with hits.
    hits = benchmark_seeds.join(
        _explode_seeds(tokenized, seeds, *KEY_COLUMNS), ["seed"], "semi"
    )
    hits_by_doc = scratch.materialize(
        hits.groupBy(*KEY_COLUMNS).agg(collect_set(hit).alias("hits"))
    )
    return (
        join_results(
            select_with_key(docs, text_or_empty().alias("text")), hits_by_doc, "inner"
        )
        .select(
            *KEY_COLUMNS,
            "hits",
            explode_outer(array(_extract_words(col("text")))).alias("words"),
        )
        .selectExpr(
            *KEY_COLUMNS,
            f"inline(transform(hits, hit -> struct({', '.join(context_exprs)})))",
        )
    )


def _explode_seeds(df: DataFrame, seeds: SpacedSeeds, *columns: str) -> DataFrame:
    """Explode ``words`` into one row per ``seed``, with the mask's start position in ``at``."""
    seeds_by_mask = array(
        *(seeds.along(col("words"), mask) for mask in seeds.all_masks)
    )
    return df.select(*columns, explode(seeds_by_mask).alias("seeds")).select(
        *columns, posexplode("seeds").alias("at", "seed")
    )
