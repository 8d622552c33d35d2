"""Text scoring with a probabilistic suffix tree (Ron, Singer and Tishby, "The power of amnesia", 1996).

Each context has a next-token distribution, interpolated with that of its parent, the context one word shorter:
P(w | s) = weight * count(s, w) / count(s) + (1 - weight) * P(w | parent). The root is the add-one smoothed
unigram distribution, with one extra symbol for out-of-vocabulary tokens. A context is retained if its
distribution diverges enough from its parent's. The Kullback-Leibler divergence uses a leave-one-out estimate,
since otherwise any rare context would pass; the same estimate selects the weight.

Contexts and counts grow with the corpus, so they are never collected to the driver. They are sharded by the
context's last word, which co-locates each context with its suffixes. Scoring shuffles the tokens to the shards,
which return partial sums per document. Counts and tokens are shuffled as packed arrays, since one row for each
would take several times the size of the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, xxhash64

from tollbook.llm.arrays import (
    NARROW,
    coalesce_tables,
    narrow_to_16bit,
    pack,
    concat_ranges,
    records,
    find_run_starts,
    split,
    unpack,
    widened,
)
from tollbook.llm.context_tree import (
    EMPTY_HASH,
    ShardLayout,
    iter_token_blocks,
    extend_context_hashes,
    tally,
)
from tollbook.llm.documents import KEY_COLUMNS, select_bytes_with_key
from tollbook.llm.steps import steps, stored
from tollbook.storage import scratch

_WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98)
# Sub-partitions used to count a block or train a shard, to keep working arrays small. Must be a power of two.
_PARTS = 32
_NGRAMS_PER_CHUNK = 2**16
_BATCHES_PER_CHUNK = 16
# Texts are scored in sequential passes, so that only one pass's tokens are on disk at a time.
_SCORING_PASSES = 2
# Log probabilities are summed in fixed point, so that sums do not depend on the order of their terms.
_FIXED_POINT_UNIT = 2.0**-32

# Message kinds in sort order: a shard receives counts before tokens, and a block its document list before sums.
_WORDS, _CONTEXTS, _FOLLOWERS, _ROSTER, _TOKENS = range(5)
_MESSAGE_SCHEMA = "shard bigint, kind bigint, block bigint, payload binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Predictor:
    """The bounded-size part of a model: shard layout, context depth and vocabulary size."""

    layout: ShardLayout
    depth: int
    vocabulary: int

    def at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the smoothed unigram probability of words that occur ``counts`` times."""
        return (counts - left_out + 1) / (
            self.layout.tokens - left_out + self.vocabulary + 1
        )


@dataclass(frozen=True)
class Model:
    """A trained model. ``tree`` packs each shard's word counts, context weights and retained next-token counts."""

    predictor: Predictor
    tree: DataFrame

    @property
    def train_tokens(self) -> int:
        return self.predictor.layout.tokens

    def contexts(self) -> DataFrame:
        """Return the hash of every tested ``context`` and its ``weight``, which is 0 if it was pruned."""
        packed_df = self.tree.where(col("kind") == _CONTEXTS)
        return packed_df.mapInArrow(
            _unpack_contexts, "context bigint, weight double"
        ).distinct()


def train(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    shard_tokens: int = 4_000_000,
) -> Model:
    """Train a model on every token of ``docs``, including those of duplicate rows.

    Every context of up to ``max_depth`` tokens is tested if it occurs at least ``max(2, min_count)`` times.
    A context is retained if its divergence times its count exceeds the log of the corpus's token count.
    ``shard_tokens`` bounds the average size of a shard and has no effect on the result.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be positive.")
    spark = docs.sparkSession
    texts_df = select_bytes_with_key(docs).drop("text_hash")
    with steps(spark) as output_scope:
        word_counts_df = (
            texts_df.mapInArrow(_count_words, "word bigint, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("total"))
        )
        totals = expr("array(coalesce(sum(total), 0), count(*))")
        word_counts_df, (num_tokens, vocab_size) = scratch.materialize_with_metric(
            word_counts_df, totals
        )
        shards = max(
            math.ceil(num_tokens / shard_tokens),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        top_words = np.array(
            word_counts_df.orderBy(desc("total"), "word").take(NARROW - 1), np.int64
        ).reshape(-1, 2)
        predictor = Predictor(
            ShardLayout(*top_words.T.copy(), num_tokens, shards), max_depth, vocab_size
        )

        # Materialize to free this shuffle before the much larger n-gram shuffle.
        cross_shard_df = scratch.materialize(
            texts_df.mapInArrow(
                partial(_count_cross_shard_stats, layout=predictor.layout),
                "word bigint, place bigint, n bigint",
            )
            .repartition("word")
            .groupBy("word", "place")
            .agg(F.sum("n").alias("n"))
            .join(word_counts_df.hint("merge"), "word", "left")
            .selectExpr("word", "place", "n", "coalesce(total, 0) AS total")
            .mapInArrow(
                partial(_emit_cross_shard_stats, layout=predictor.layout),
                _MESSAGE_SCHEMA,
            )
        )
        ngrams_df = texts_df.mapInArrow(
            partial(_count_ngrams, predictor=predictor), _MESSAGE_SCHEMA
        )
        train_fn = partial(
            _train_shards, predictor=predictor, min_count=max(2, min_count)
        )
        tree_df = scratch.materialize(
            _repartition_by_shard(
                ngrams_df.unionByName(cross_shard_df), shards
            ).mapInArrow(train_fn, _MESSAGE_SCHEMA),
            output_scope,
        )
    return Model(predictor, tree_df)


@stored
def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, n_tokens, n_known and ``score``, the text's log10 probability, for each row.

    ``base_score`` is the log10 probability under the unigram model. A null or empty text consists of its end
    token only, and long texts are not truncated. Identical texts get identical scores, and duplicate rows and
    rows with a null id are scored normally. A model trained on an empty corpus gives 0. Other columns are
    ignored; empty input gives an empty result.
    """
    texts_df = select_bytes_with_key(docs)
    pass_id = pmod(xxhash64(*KEY_COLUMNS), _SCORING_PASSES)
    pass_dfs = (texts_df.where(pass_id == i) for i in range(_SCORING_PASSES))
    return reduce(
        DataFrame.unionByName,
        (scratch.materialize(_compute_scores(pass_df, model)) for pass_df in pass_dfs),
    )


def _compute_scores(texts_df: DataFrame, model: Model) -> DataFrame:
    predictor = model.predictor
    # Sort so that a retried task produces the same blocks.
    tokens_df = texts_df.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        partial(_emit_tokens, predictor=predictor), _MESSAGE_SCHEMA
    )
    return (
        _repartition_by_shard(
            tokens_df.unionByName(model.tree), predictor.layout.shards
        )
        .mapInArrow(partial(_score_tokens, predictor=predictor), _MESSAGE_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block", "kind")
        .mapInArrow(_aggregate_block_scores, _SCORE_SCHEMA)
    )


class _LookupTable:
    """A lookup built from int64 key and value columns, with values viewed as ``dtype``. Missing keys map to 0."""

    def __init__(self, parts: Iterable[np.ndarray], dtype: type = np.int64) -> None:
        keys, values = _stack_arrays(parts, 2)
        is_first = ~pd.Series(keys, copy=False).duplicated().to_numpy()
        self._keys = pd.Index(keys[is_first])
        self._values = np.append(values[is_first], 0).view(dtype)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _stack_arrays(parts: Iterable[np.ndarray], num_columns: int) -> np.ndarray:
    return np.hstack([np.zeros((num_columns, 0), np.int64), *parts])


def _repartition_by_shard(messages_df: DataFrame, shards: int) -> DataFrame:
    num_partitions = min(
        shards, int(messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return messages_df.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("shard", "kind")


def _build_message_batch(
    messages: Iterable[tuple[int, int, int, bytes]],
) -> pa.RecordBatch:
    fields = [
        ("shard", pa.int64()),
        ("kind", pa.int64()),
        ("block", pa.int64()),
        ("payload", pa.binary()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(list(messages), pa.struct(fields)))


def _split_by_shard(
    kind: int, block_id: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Split the columns into one message per shard, preserving order."""
    return _build_message_batch(
        (shard, kind, block_id, pack(table)) for shard, table in split(shards, columns)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_token_blocks(batches):
        yield pa.record_batch(tally(block.words), ["word", "n"])


def _count_cross_shard_stats(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Count rare words and the followers of hot words, which a shard cannot derive from its local n-grams.

    Hot words are spread over several shards. ``place`` is the negated hot word, or else the shard in which the
    rare word occurs.
    """
    for block in iter_token_blocks(batches):
        words, prev_words = layout.grams(block.words, 1)
        is_hot = layout.spread(prev_words) > 1
        indices = np.flatnonzero(is_hot | (layout.count(words) == 0))
        destinations = np.where(
            is_hot[indices],
            -prev_words[indices],
            layout.first_shard(prev_words[indices]),
        )
        for _, pairs in split(
            words[indices] & _PARTS - 1, [words[indices], destinations]
        ):
            yield pa.record_batch(tally(*pairs), ["word", "place", "n"])


def _emit_cross_shard_stats(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Send each shard its rare words' totals, and replicate each hot word's follower counts to all its shards."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        rows = np.array(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        fanout = layout.spread(-rows[1])
        words, destinations, counts, totals = np.repeat(rows, fanout, axis=1)
        shards = (
            concat_ranges(
                np.where(rows[1] < 0, layout.first_shard(-rows[1]), rows[1]), fanout
            )
            % layout.shards
        )
        is_rare, is_hot = totals > 0, destinations < 0
        yield _split_by_shard(
            _WORDS, 0, shards[is_rare], words[is_rare], totals[is_rare]
        )
        yield _split_by_shard(
            _FOLLOWERS,
            0,
            shards[is_hot],
            words[is_hot],
            -destinations[is_hot],
            counts[is_hot],
        )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], predictor: Predictor
) -> Iterator[pa.RecordBatch]:
    for block in iter_token_blocks(batches):
        yield from _emit_ngram_counts(
            predictor.layout.grams(block.words, predictor.depth), predictor.layout
        )


def _emit_ngram_counts(
    ngrams: list[np.ndarray], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield one message per shard with its distinct n-grams and their counts, aggregating a few shards at a time."""
    shards = layout.shard(ngrams)
    for _, columns in split(shards & _PARTS - 1, [shards, *ngrams]):
        yield _split_by_shard(_TOKENS, 0, *tally(*columns))


def _train_shards(
    batches: Iterable[pa.RecordBatch], predictor: Predictor, min_count: int
) -> Iterator[pa.RecordBatch]:
    for shard, messages in groupby(records(batches), itemgetter(0)):
        rare_word_counts = _LookupTable([])
        followers = _stack_arrays([], 3)
        parts = {}
        for kind, kind_messages in groupby(messages, itemgetter(1)):
            arrays = (unpack(payload) for *_, payload in kind_messages)
            if kind == _WORDS:
                rare_word_counts = _LookupTable(arrays)
            elif kind == _FOLLOWERS:
                followers = _stack_arrays(arrays, 3)
            else:
                parts = _partition_ngrams(arrays)
        # Sort so that all shards of a hot word sum its gains in the same order and select the same weight.
        followers = followers[:, np.argsort(followers[0])]
        # Scoring may look up a hot word in any of its shards, even one that received none of its n-grams.
        for part in sorted({*parts, *pd.unique(followers[1] & _PARTS - 1)}):
            part_followers = followers.compress(
                followers[1] & _PARTS - 1 == part, axis=1
            )
            ngrams = starmap(widened, parts.pop(part, []))
            tables = _fit_contexts(
                _stack_arrays(ngrams, predictor.depth + 2),
                part_followers,
                rare_word_counts,
                predictor,
                min_count,
            )
            yield _build_message_batch(
                (shard, kind, 0, pack(np.array(columns))) for kind, *columns in tables
            )


def _partition_ngrams(ngram_tables: Iterable[np.ndarray]) -> dict[int, list[tuple]]:
    """Partition a shard's n-grams by their context's last word, applying ``narrow_to_16bit`` to save memory."""
    parts = defaultdict(list)
    for ngrams in coalesce_tables(ngram_tables, _NGRAMS_PER_CHUNK):
        for part, part_ngrams in split(ngrams[1] & _PARTS - 1, ngrams):
            parts[part].append(narrow_to_16bit(part_ngrams))
    return parts


def _fit_contexts(
    ngrams: np.ndarray,
    followers: np.ndarray,
    rare_word_counts: _LookupTable,
    predictor: Predictor,
    min_count: int,
) -> Iterator[tuple]:
    """Fit the contexts of one sub-partition, shortest first. Yield the kind and columns of each model table."""
    # At depth 1, use a hot word's global follower counts instead of this shard's partial counts.
    counts = np.append(
        followers[-1], ngrams[-1] * (predictor.layout.spread(ngrams[1]) == 1)
    )
    ngrams = np.hstack(
        [np.insert(followers, [2] * (predictor.depth - 1), EMPTY_HASH, axis=0), ngrams]
    )
    rare_totals = rare_word_counts[ngrams[0]]
    parent_probs = predictor.at_root(
        predictor.layout.count(ngrams[0]) + rare_totals, left_out=1
    )
    active = np.arange(len(counts))
    contexts = np.zeros_like(counts)
    for depth in range(1, predictor.depth + 1):
        active = active[ngrams[depth, active] != EMPTY_HASH]
        contexts[active] = extend_context_hashes(
            contexts[active], ngrams[depth, active]
        )
        context_ids, keys, totals = _sum_by_key(contexts[active], counts[active])
        if depth == 1:
            yield _WORDS, keys, totals
        active = active[totals[context_ids] >= min_count]

        pair_ids, _, pair_counts = _sum_by_key(
            extend_context_hashes(contexts[active], ngrams[0, active]), counts[active]
        )
        pair_rows = np.empty_like(pair_counts)
        pair_rows[pair_ids] = active
        context_ids, keys, totals = _sum_by_key(contexts[pair_rows], pair_counts)
        leave_one_out_probs = (pair_counts - 1) / (totals[context_ids] - 1)
        weights = _best_weights(
            context_ids,
            pair_counts,
            leave_one_out_probs / parent_probs[pair_rows],
            predictor.layout.tokens,
        )
        yield _CONTEXTS, keys, weights.view(np.int64)

        # Sort followers by context and delta-encode the context hashes, so that each hash is stored once.
        pair_weights = weights[context_ids]
        retained = np.flatnonzero(pair_weights)
        retained = retained[np.argsort(context_ids[retained])]
        rows = pair_rows[retained]
        yield _FOLLOWERS, np.diff(contexts[rows], prepend=0), ngrams[
            0, rows
        ], pair_counts[retained], rare_totals[rows]

        parent_probs[active] = (
            pair_weights * leave_one_out_probs
            + (1 - pair_weights) * parent_probs[pair_rows]
        )[pair_ids]
        counts = ngrams[-1]


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's index into the distinct keys, the distinct keys, and their summed counts."""
    codes, distinct_keys = pd.factorize(keys)
    return codes, distinct_keys, np.bincount(codes, counts).astype(np.int64)


def _best_weights(
    context_ids: np.ndarray, counts: np.ndarray, ratios: np.ndarray, num_tokens: int
) -> np.ndarray:
    """Return the weight maximizing count * divergence for each context, or 0 if none exceeds the threshold."""
    gains = np.array(
        [
            np.bincount(context_ids, counts * np.log(weight * ratios + 1 - weight))
            for weight in _WEIGHTS
        ]
    )
    return np.take(_WEIGHTS, gains.argmax(axis=0)) * (
        gains.max(axis=0) > math.log(num_tokens)
    )


def _unpack_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for *_, payload in records(batches):
        contexts, weights = unpack(payload)
        yield pa.record_batch(
            [contexts, weights.view(np.float64)], ["context", "weight"]
        )


def _emit_tokens(
    batches: Iterable[pa.RecordBatch], predictor: Predictor
) -> Iterator[pa.RecordBatch]:
    layout = predictor.layout
    for block_id, (doc_ids, lengths, words) in enumerate(
        iter_token_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        doc_metadata = np.array(
            [doc_ids.fill_null(0), doc_ids.is_null(), lengths], np.int64
        )
        yield _build_message_batch(
            [
                (
                    np.random.default_rng(block_id).integers(layout.shards),
                    _ROSTER,
                    block_id,
                    pack(doc_metadata),
                )
            ]
        )
        ngrams = layout.grams(words, predictor.depth)
        yield _split_by_shard(
            _TOKENS,
            block_id,
            layout.shard(ngrams),
            *ngrams,
            np.repeat(np.arange(len(lengths)), lengths),
        )


def _score_tokens(
    batches: Iterable[pa.RecordBatch], predictor: Predictor
) -> Iterator[pa.RecordBatch]:
    """Map each token message to per-document counts of in-vocabulary tokens and sums of log probabilities."""
    for _, messages in groupby(records(batches), itemgetter(0)):
        tables = dict.fromkeys((_WORDS, _CONTEXTS, _FOLLOWERS), _LookupTable([]))
        for kind, kind_messages in groupby(messages, itemgetter(1)):
            if kind in tables:
                parts = (unpack(payload) for *_, payload in kind_messages)
                if kind == _FOLLOWERS:
                    parts = map(partial(_compute_lifts, predictor=predictor), parts)
                tables[kind] = _LookupTable(
                    parts, np.int64 if kind == _WORDS else np.float64
                )
                continue
            for shard, _, block_id, payload in kind_messages:
                yield _build_message_batch(
                    [
                        (
                            shard,
                            kind,
                            block_id,
                            (
                                payload
                                if kind == _ROSTER
                                else _sum_log_probs(tables, predictor, payload)
                            ),
                        )
                    ]
                )


def _compute_lifts(followers: np.ndarray, predictor: Predictor) -> np.ndarray:
    """Return each (context, follower) hash and its lift: count(s, w) / count(s) over the unigram probability of w."""
    context_deltas, words, counts, rare_totals = followers
    contexts = np.cumsum(context_deltas)
    context_ids, _, totals = _sum_by_key(contexts, counts)
    lifts = (
        counts
        / totals[context_ids]
        / predictor.at_root(predictor.layout.count(words) + rare_totals)
    )
    return np.array([extend_context_hashes(contexts, words), lifts.view(np.int64)])


def _sum_log_probs(
    tables: dict[int, _LookupTable], predictor: Predictor, payload: bytes
) -> bytes:
    """Sum token log probabilities per document. Each probability is the unigram one times a context ``ratio``."""
    words, *context_words, doc_indices = unpack(payload)
    contexts = np.zeros_like(words)
    ratio = np.ones(len(words))
    # Each token of a text is also the last word of exactly one context in it, so the unigram terms can be summed
    # over those last words, whose counts are local to this shard.
    counts = tables[_WORDS][extend_context_hashes(contexts, context_words[0])]
    unigram_log_probs = np.log10(predictor.at_root(counts))
    for prev_words in context_words:
        contexts = extend_context_hashes(contexts, prev_words)
        weights = tables[_CONTEXTS][contexts]
        active = np.flatnonzero(weights)
        ratio[active] += weights[active] * (
            tables[_FOLLOWERS][extend_context_hashes(contexts[active], words[active])]
            - ratio[active]
        )
    terms = np.rint(
        [
            counts > 0,
            -unigram_log_probs / _FIXED_POINT_UNIT,
            -(unigram_log_probs + np.log10(ratio)) / _FIXED_POINT_UNIT,
        ]
    ).astype(np.int64)
    starts = find_run_starts(doc_indices)
    return pack(
        np.vstack([doc_indices[starts], np.add.reduceat(terms, starts, axis=1)])
    )


def _aggregate_block_scores(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, messages in groupby(records(batches), itemgetter(2)):
        doc_ids, is_null_id, lengths = unpack(next(messages)[-1])
        totals = np.zeros((3, len(lengths)), np.int64)
        for *_, payload in messages:
            partial_sums = unpack(payload)
            totals[:, partial_sums[0]] += partial_sums[1:]
        columns = [
            pa.array(doc_ids, mask=is_null_id > 0),
            lengths,
            totals[0],
            *(-totals[1:] * _FIXED_POINT_UNIT),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        )
