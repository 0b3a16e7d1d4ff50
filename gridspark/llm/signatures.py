"""b-bit MinHash signatures of word shingles (Li and König, 2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from hashlib import blake2b
from operator import add, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.llm.arrays import list_array, lengths_to_offsets, splitmix64
from gridspark.llm.words import hash_shingles, hash_words

SIGNATURE_COLUMNS = (
    "n_shingles long, digest binary, signature array<long>, buckets array<long>"
)

# Approximate false negative rate of LSH banding, or of the estimate, for a pair at the threshold.
_MISS_RATE = 1e-5
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme comparing texts by Jaccard similarity of `shingle_words`-word shingles.

    Texts are ASCII-lowercased. A text shorter than `shingle_words` is treated as a single shingle.
    The signature keeps the low `bits` bits of each of `minima` minimum hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.minima < 1
            or self.minima * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature whole 64-bit words"
            )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and width, using the widest bands that meet `_MISS_RATE`."""
        for width in range(self.minima, 0, -1):
            for n_bands in range(1, self.minima // width + 1):
                if (1 - self.threshold**width) ** n_bands <= _MISS_RATE:
                    return n_bands, width
        raise ValueError(f"a threshold of {self.threshold} needs more minima")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit hashes."""
        offsets, word_hashes = hash_words(pc.ascii_lower(texts))
        shingles = hash_shingles(word_hashes, self.shingle_words)
        sets = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            if stop - start < self.shingle_words:
                sets.append(hash_shingles(word_hashes[start:stop], stop - start))
            else:
                ordered = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        return sets

    def reaches_threshold(
        self, intersections: np.ndarray, unions: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so that exactly 80% meets 0.8."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return intersections * denominator >= unions * numerator

    def sign(self, texts: pa.Array) -> tuple:
        """Compute the `SIGNATURE_COLUMNS` for each text. Equal shingle sets have equal digests."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(hashes) for hashes in sets])
        min_hashes = self._minima(
            np.concatenate(sets), lengths_to_offsets(sizes[sizes > 0])[:-1]
        )

        fields = min_hashes.reshape(-1, 64 // self.bits) & ((1 << self.bits) - 1)
        packed = (fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=1)
        n_bands, width = self.banding()
        buckets = min_hashes[:, : n_bands * width].reshape(-1, width).sum(axis=1)
        offsets = lengths_to_offsets(sizes > 0)
        return (
            sizes,
            [blake2b(hashes, digest_size=16).digest() for hashes in sets],
            list_array(offsets * self._words, packed.view(np.int64)),
            list_array(offsets * n_bands, buckets.view(np.int64)),
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions."""
        low_bit_mask = int(self._lowest_bits.view(np.int64))

        def count_mismatches(word_index: int) -> Column:
            difference = F.get(left, word_index).bitwiseXOR(F.get(right, word_index))
            shifted = (
                F.shiftrightunsigned(difference, bit) for bit in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        return self._corrected(reduce(add, map(count_mismatches, range(self._words))))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the pairwise `estimate` between the rows of two signature matrices."""
        difference = (left.T[:, :, None] ^ right.T[:, None, :]).view(np.uint64)
        mismatch_bits = reduce(or_, (difference >> bit for bit in range(self.bits)))
        return self._corrected(
            np.bitwise_count(mismatch_bits & self._lowest_bits).sum(axis=0)
        )

    @property
    def cutoff(self) -> float:
        """The estimated similarity below which a pair is assumed not to meet the threshold."""
        match_prob = self._chance + (1 - self._chance) * self.threshold
        standard_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - self._chance
        )
        return self.threshold - _STANDARD_ERRORS * standard_error

    @property
    def _words(self) -> int:
        return self.minima * self.bits // 64

    @property
    def _chance(self) -> float:
        return 2.0**-self.bits

    @property
    def _lowest_bits(self) -> np.uint64:
        return np.uint64((2**64 - 1) // (2**self.bits - 1))

    def _corrected(self, n_mismatches):
        return (1 - n_mismatches / self.minima - self._chance) / (1 - self._chance)

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row per shingle set, holding its minimum hash under each permutation."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.minima, dtype=np.uint32) | 1
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((len(starts), self.minima), np.uint64)
        for column, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[:, column] = np.minimum.reduceat(permuted, starts)
        # Multiplication leaves the low bits correlated across permutations, so salt and rehash.
        return splitmix64(
            min_hashes + (np.arange(1, self.minima + 1, dtype=np.uint64) << 32)
        )
