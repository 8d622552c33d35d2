"""Byte-level BPE encoding and decoding, with merges vectorized across many texts.

The texts in a partition are split into words, and each distinct word is stored once as a linked list of
bytes. An inverted index maps each mergeable pair of adjacent tokens to its positions. Merges are applied in
rank order, each at all of its positions in one step, and only the pairs adjacent to a merge are reindexed.
The token ids match tiktoken's.

A word's token ids depend only on the word itself, so each block is encoded within its partition, without
a shuffle.
"""

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tollbook.llm.arrays import (
    lengths_to_offsets,
    split_batches_by_size,
    concat_ranges,
    find_run_starts,
    iter_runs,
)

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex package recognizes them; tiktoken treats them as symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
_NEWER_RANGES = [
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in _NEWER_CODE_POINTS
]
_NEWER = re.compile(f"[{''.join(_NEWER_RANGES)}]")
_MAYBE_NEWER = re.compile("[\u0558-\U0003fc3f]")

_NONE = -1


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank (their token id), and the unique merge pair that forms each."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every byte, but {len(missing)} are missing."
            )
        self.pattern = pattern
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        parts = {
            rank: _find_merge_pair(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self.pairs = {rank: pair for rank, pair in parts.items() if len(pair) == 2}
        self.out_of_order = {
            part for rank, pair in self.pairs.items() for part in pair if part > rank
        }
        # A token that is unreachable by merging is still used when it matches a whole word.
        self.whole_words = {
            tokens_by_rank[rank]: rank for rank in parts.keys() - self.pairs.keys()
        }
        pair_entries = sorted(
            (left << 32 | right, rank) for rank, (left, right) in self.pairs.items()
        )
        self._pair_keys, self._pair_ranks = np.array(
            [*pair_entries, (2**63 - 1, _NONE)]
        ).T.copy()

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a tiktoken rank file (one base64 token and its rank per line). Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``_NONE`` if the pair does not merge."""
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NONE
        )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return arrow_udf(decode_batch, "binary")(token_ids)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 2**22
) -> DataFrame:
    """Add each text's ``token_ids`` (without special tokens) and token count ``n_tokens`` to ``docs``.

    Null and empty texts produce no ids, and long texts and words are never truncated. When two merges of equal
    rank overlap, the leftmost is applied. All rows are preserved, including duplicates. Existing ``token_ids`` and
    ``n_tokens`` columns are replaced and all others are preserved. Empty input produces an empty result.

    ``block_bytes`` sets how much text is encoded at once. Larger blocks are faster and use more memory, but
    produce the same ids.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_size(batches, block_bytes):
            texts = [
                (text or b"").decode(errors="replace")
                for text in block["text"].cast(pa.binary()).to_pylist()
            ]
            yield block.append_column("token_ids", encode_block(texts, vocabulary))

    input_df = docs.drop("token_ids").withColumn("text", col("text").cast("string"))
    schema = StructType(
        [*input_df.schema, StructField("token_ids", ArrayType(IntegerType()))]
    )
    return input_df.mapInArrow(encode_batches, schema).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


def encode_block(texts: Sequence[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each distinct word in ``texts`` once, then concatenate the words' token ids for each text."""
    word_to_id = defaultdict(count().__next__)
    word_ids_by_text = [
        np.fromiter(map(word_to_id.__getitem__, words), np.int32)
        for words in _pretokenize(texts, vocabulary.pattern)
    ]
    token_ids, word_offsets = _MergeState(
        [word.encode() for word in word_to_id], vocabulary
    ).run()

    word_ids = np.concatenate(word_ids_by_text)
    lengths = np.diff(word_offsets)[word_ids]
    offsets = lengths_to_offsets(lengths)[
        lengths_to_offsets([len(ids) for ids in word_ids_by_text])
    ]
    return pa.ListArray.from_arrays(
        offsets,
        token_ids.astype(np.int32)[concat_ranges(word_offsets[word_ids], lengths)],
    )


def _pretokenize(texts: Sequence[str], pattern: str) -> Iterator[list[str]]:
    word_re = regex.compile(pattern)
    for text in texts:
        if _MAYBE_NEWER.search(text) and _NEWER.search(text):
            yield [
                text[slice(*match.span())]
                for match in word_re.finditer(
                    _NEWER.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            ]
        else:
            yield word_re.findall(text)


class _MergeState:
    """Words as linked lists of tokens. Each token is stored at its first byte's position; the last slot is a sentinel."""

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._first = lengths_to_offsets([len(word) for word in words])
        self._ids = np.append(
            vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], _NONE
        )
        self._next, self._previous = (
            np.arange(len(self._ids)) + 1,
            np.arange(len(self._ids)) - 1,
        )
        self._next[self._first - 1] = self._previous[self._first] = _NONE
        for word_id in [
            word_id
            for word_id, word in enumerate(words)
            if word in vocabulary.whole_words
        ]:
            self._ids[self._first[word_id] : self._first[word_id + 1]] = _NONE
            self._ids[self._first[word_id]] = vocabulary.whole_words[words[word_id]]
        # Inverted index from a pair's merge rank to its positions. Stale entries are skipped on lookup.
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks_to_do: list[int] = []

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and each word's offset into them."""
        self._index(np.flatnonzero(self._ids != _NONE))
        while self._ranks_to_do:
            rank = heapq.heappop(self._ranks_to_do)
            positions = self._mergeable(rank)
            if len(positions):
                right_positions = self._next[positions]
                self._ids[positions], self._ids[right_positions] = rank, _NONE
                self._next[positions] = self._next[right_positions]
                self._previous[self._next[positions]] = positions
                self._index(np.concatenate([self._previous[positions], positions]))
        is_token = self._ids != _NONE
        return self._ids[is_token], lengths_to_offsets(is_token)[self._first]

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._ids[positions], self._ids[self._next[positions]]
        )
        positions = positions[ranks != _NONE]
        ranks = ranks[ranks != _NONE]
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        for start, end in iter_runs(ranks):
            if (rank := int(ranks[start])) not in self._positions:
                heapq.heappush(self._ranks_to_do, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _mergeable(self, rank: int) -> np.ndarray:
        left, right = self._vocabulary.pairs[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(
            positions[
                (self._ids[positions] == left)
                & (self._ids[self._next[positions]] == right)
            ]
        )
        positions = positions[find_run_starts(positions)]
        if rank in self._vocabulary.out_of_order:
            # The new token may enable a lower-rank merge, which must precede the word's next merge at this rank.
            first_per_word = find_run_starts(
                np.searchsorted(self._first, positions, "right")
            )
            self._index(np.delete(positions, first_per_word))
            return positions[first_per_word]
        if left == right and len(positions):
            # Pairs overlap in a run such as "aaaaa", so merge every other one.
            chain_starts = np.flatnonzero(
                np.append(True, self._next[positions[:-1]] != positions[1:])
            )
            return positions[
                concat_ranges(0, np.diff(chain_starts, append=len(positions))) % 2 == 0
            ]
        return positions


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Merge a token's bytes until two parts remain or no merge applies, and return the parts' ids.

    No merge crosses the boundaries of a token that is about to form, so it forms the same way in every word.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [parts[i] + parts[i + 1] for i in range(len(parts) - 1)]
        if not (
            candidates := [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
        ):
            break
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]
    return tuple(ranks[part] for part in parts)
