"""Hashed character n-grams for a batch of texts, in compressed sparse row (CSR) format."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.arrays import offsets_and_bytes, lengths_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def code_points(texts: pa.Array, boundary: str) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `boundary` on both sides and return the row offsets and code points."""
    marker = pa.scalar(boundary, texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(marker, texts, marker, empty)
    utf32_bytes = str(offsets_and_bytes(padded)[1], "utf-8").encode("utf-32-le")
    return lengths_to_offsets(pc.utf8_length(padded).to_numpy()), np.frombuffer(
        utf32_bytes, "<u4"
    )


def hashed_ngrams(
    offsets: np.ndarray, characters: np.ndarray, ngram_sizes: Collection[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the row offsets and each n-gram's hash bucket in [0, 2**bits)."""
    text_lengths = np.diff(offsets)
    state = np.ones(len(characters), np.uint32)
    for n in range(1, max(ngram_sizes) + 1):
        next_chars = characters[n - 1 :]
        state[: len(next_chars)] += next_chars
        state *= _HASH_MULTIPLIER
        state ^= state >> 15
        if n in ngram_sizes:
            counts = np.maximum(text_lengths - n + 1, 0)
            hashes = np.delete(
                state, concat_ranges(offsets[:-1] + counts, text_lengths - counts)
            )
            yield lengths_to_offsets(counts), (
                (hashes * _HASH_MULTIPLIER) >> (32 - bits)
            ).astype(np.intp)
