"""Tokenize a batch of texts into a flat sequence of bytes or words."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tollbook.llm.arrays import lengths_to_offsets

# Words up to this length use vectorized hashing, eight bytes at a time. The few longer ones are hashed individually.
_SHORT_WORD_BYTES = 32


class Bytes:
    """Byte tokens for a batch of texts. Text ``i`` covers the token range ``[first[i], first[i + 1])``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.first = lengths_to_offsets([len(text) for text in texts])
        self._joined = b"".join(texts)

    def codes(self) -> np.ndarray:
        return np.frombuffer(self._joined, np.uint8)

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each token range."""
        return _slice_bytes(self._joined, starts, ends)


class WordTokens:
    """Like ``Bytes``, but tokens are words split on ASCII whitespace. ``spell`` joins them with single spaces."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._joined = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(self._joined, np.uint8)
        self._in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        self._starts, self._ends = (
            (np.flatnonzero(np.diff(self._in_word)) + 1).reshape(-1, 2).T.copy()
        )
        self.first = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self._joined) - 7, "<u8", self._joined, strides=1)
        lengths = self._ends - self._starts

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bits = 8 * np.maximum(offset + 8 - lengths[word_indices], 0).view(
                np.uint64
            )
            return uint64_view[self._starts[word_indices] + offset] << excess_bits

        hashes = _mix64(_mix64(lengths.view(np.uint64)) ^ read_chunk(slice(None), 0))
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            active_indices = np.flatnonzero(lengths > offset)
            hashes[active_indices] = _mix64(
                hashes[active_indices] ^ read_chunk(active_indices, offset)
            )
        long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        long_words = _slice_bytes(
            self._joined, self._starts[long_indices], self._ends[long_indices]
        )
        hashes[long_indices] = np.fromiter(
            map(xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = np.frombuffer(self._joined, np.uint8).copy()
        keep_mask = self._in_word.copy()
        data[self._ends], keep_mask[self._ends] = ord(" "), True
        offsets = lengths_to_offsets(self._ends - self._starts + 1)
        return _slice_bytes(
            data[keep_mask].tobytes(), offsets[starts], offsets[ends] - 1
        )


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
