"""Context hashing and sharding for a probabilistic suffix tree.

A text is tokenized into words, with ASCII letters lowercased, plus an end token that also serves as the context
of its first word. Tokens and contexts are identified by 64-bit hashes. A *gram* is a token followed by its
context in reverse order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tollbook.llm.arrays import split_batches_by_size
from tollbook.llm.tokens import WordTokens

END = -1
# Padding for a gram whose context would extend past the start of its text.
EMPTY_HASH = 0

_BLOCK_TOKENS = 2**20
_SLICE_BYTES = 2**18


class TokenBlock(NamedTuple):
    """A block of complete documents: their ids, token counts and concatenated tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray


def iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Tokenize (doc_id, binary text) batches into blocks large enough to benefit from local pre-aggregation."""
    doc_ids, lengths, words, n_tokens = [], [], [], 0
    for batch in split_batches_by_size(batches, _SLICE_BYTES):
        tokens = WordTokens([text.lower() for text in batch["text"].to_pylist()])
        doc_ids += batch["doc_id"].to_pylist()
        lengths += (np.diff(tokens.first) + 1).tolist()
        words.append(np.insert(tokens.codes().view(np.int64), tokens.first[1:], END))
        if (n_tokens := n_tokens + len(words[-1])) >= _BLOCK_TOKENS:
            yield TokenBlock(
                pa.array(doc_ids, pa.int64()), np.array(lengths), np.concatenate(words)
            )
            doc_ids, lengths, words, n_tokens = [], [], [], 0
    if n_tokens:
        yield TokenBlock(
            pa.array(doc_ids, pa.int64()), np.array(lengths), np.concatenate(words)
        )


def tally(*columns: np.ndarray) -> list[np.ndarray]:
    """Group by all ``columns`` and return the distinct rows with their counts."""
    names = [str(i) for i in range(len(columns))]
    counts = (
        pa.table(list(columns), names)
        .group_by(names, use_threads=False)
        .aggregate([([], "count_all")])
    )
    return [counts[name].to_numpy() for name in (*names, "count_all")]


def extend_context_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each context extended by one word. The empty context has hash 0."""
    return _hash_values(_hash_values(~contexts) + words)


def _hash_values(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values).view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Shard assignment for contexts and word encoding for the shuffle. Neither affects scores.

    Contexts that end in the same word form a branch of the tree, which is assigned to one shard. The branch of a
    *hot* word is salted across several shards by the preceding word. The ``common`` words, with frequencies
    ``counts``, are encoded as their one-based rank; all other words keep their hash.
    """

    common: np.ndarray
    counts: np.ndarray
    tokens: int
    shards: int

    def grams(self, words: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return the encoded tokens of complete texts, followed by one array per lag from 1 to ``depth``."""
        words = np.append(words, END)
        ranks = pd.Index(self.common).get_indexer(words) + 1
        encoded = np.where(ranks > 0, ranks, words)
        words, end_token = encoded[:-1], encoded[-1]
        grams = [words]
        in_bounds = np.ones(len(words), bool)
        for lag in range(1, depth + 1):
            grams.append(np.where(in_bounds, np.roll(words, lag), EMPTY_HASH))
            in_bounds &= grams[-1] != end_token
        return grams

    def count(self, words: np.ndarray) -> np.ndarray:
        """Return each word's frequency, or 0 if it is not a common word."""
        return np.pad(self.counts, 1).take(words, mode="clip")

    def spread(self, words: np.ndarray) -> np.ndarray:
        """Return how many consecutive shards each word's branch spans, to avoid skew from frequent words."""
        shard_counts = np.minimum(
            -(-4 * self.shards * self.counts // self.tokens), self.shards
        )
        return np.pad(shard_counts, 1, constant_values=1).take(words, mode="clip")

    def first_shard(self, words: np.ndarray) -> np.ndarray:
        return _hash_values(words) % self.shards

    def shard(self, grams: list[np.ndarray]) -> np.ndarray:
        """Return the shard that holds all contexts of each gram."""
        shard_ids = self.first_shard(grams[1])
        shard_counts = self.spread(grams[1])
        hot_rows = np.flatnonzero(shard_counts > 1)
        salt = grams[2 if len(grams) > 2 else 0]
        shard_ids[hot_rows] = (
            shard_ids[hot_rows] + _hash_values(salt[hot_rows]) % shard_counts[hot_rows]
        ) % self.shards
        return shard_ids
