"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

import numpy as np

# Three lexicographic ranks must fit into one 64-bit sort key.
MAX_LENGTH = 2**21 - 2


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte string's suffixes in lexicographic order."""
    if len(data) > MAX_LENGTH:
        raise ValueError(
            f"A shard of {len(data)} bytes is too long to be sorted in one piece."
        )
    return _sort_suffixes(data.astype(np.int64) + 1)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, [0, 0, 0]])
    base = int(text.max()) + 1

    # Sort the sample suffixes by leading triple. An empty suffix is included if needed to terminate the mod-1 half.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    pairs = text[:-1] * base + text[1:]
    order, triples = _sort_with_indices(pairs[sample] * base + text[sample + 2])
    triple_ranks = np.ones(len(sample), np.int64)
    triple_ranks[order[1:]] = np.cumsum(triples[1:] != triples[:-1]) + 1
    if triple_ranks[order[-1]] < len(sample):
        order = _sort_suffixes(triple_ranks)
    sample = sample[order]
    is_mod1 = order < (length + 2) // 3
    if length % 3 == 1:
        sample, is_mod1 = sample[1:], is_mod1[1:]
    rank = np.zeros(length + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Skipping one or two symbols reduces a non-sample vs. sample comparison to comparing two sample suffixes.
    mod1_keys = text[:length] * length + rank[1:-2]
    mod2_keys = pairs[:length] * length + rank[2:-1]
    non_sample = 3 * _sort_with_indices(mod1_keys[::3])[0]
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(mod1_keys[sample[is_mod1]], mod1_keys[non_sample])
        + np.searchsorted(mod2_keys[sample[~is_mod1]], mod2_keys[non_sample])
    )
    merged = np.full(length, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing indices into the keys' spare bits is faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits
