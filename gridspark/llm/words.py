"""Word splitting and 64-bit hashing of words and shingles for batches of texts.

A word is a maximal sequence of characters other than the space and the control characters U+0009 to
U+000D, matching the behaviour of `bytes.split()`.
"""

import numpy as np
import pyarrow as pa

from gridspark.llm.arrays import (
    binary_array,
    list_array,
    unaligned_view,
    offsets_and_bytes,
    lengths_to_offsets,
    splitmix64,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) byte offsets of each word."""
    is_word_byte = word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words, as bytes."""
    offsets, data = offsets_and_bytes(texts)
    starts, stops = word_bounds(offsets, data)
    words = binary_array(lengths_to_offsets(stops - starts), data[word_byte_mask(data)])
    return list_array(np.searchsorted(starts, offsets), words)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, and return the row offsets and the flat array of hashes."""
    offsets, data = offsets_and_bytes(texts)
    starts, stops = word_bounds(offsets, data)
    return np.searchsorted(starts, offsets), hash_spans(data, starts, stops)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges must be non-empty."""
    # Read each range in eight-byte blocks, salting each block with its distance from the end.
    block_counts = (stops - starts + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    positions = 8 * np.arange(block_offsets[-1]) + np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    )
    remaining = np.repeat(stops, block_counts) - positions
    blocks = (
        unaligned_view(data, "<u8")[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        splitmix64(blocks + remaining.view(np.uint64) * _HASH_MULTIPLIER),
        block_offsets[:-1],
    )


def hash_shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash per full shingle of `length` consecutive words."""
    return rolling_reduce(
        hashes, length, lambda left, right: splitmix64(left * _HASH_MULTIPLIER + right)
    )


def rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The two halves of a step may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a word."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
