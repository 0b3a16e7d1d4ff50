"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
Similar vectors collide in some filter, while dissimilar ones rarely do. A product code represents
millions of directions implicitly: the rotated space is split into blocks, and each direction uses
one of a few hundred random subcodewords (`parts`) per block. List decoding finds every filter a
vector passes using only its inner products with the subcodewords.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from gridspark.llm.arrays import lengths_to_offsets, concat_ranges
from gridspark.llm.vectors import random_rotation, normalize_rows

_MAX_PARTS = 256
_FILTERS_PER_CODE = 2
_TRIAL_PAIRS = 2000
_MIN_HIT_RATE = 0.08


@dataclass(frozen=True)
class CapFilters:
    """A set of `codes` independent product codes, each with `parts ** blocks` directions."""

    dimensions: int
    blocks: int = 1
    parts: int = 1
    bound: float = -2.0
    codes: int = 1
    seed: int = 0

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row offsets and the ids of all filters that each unit vector passes."""
        matches = [self.decode(unit_vectors, code) for code in range(self.codes)]
        rows = np.concatenate([row for row, _, _ in matches])
        filter_ids = np.concatenate(
            [codewords * self.codes + i for i, (_, codewords, _) in enumerate(matches)]
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(unit_vectors)))
        return offsets, filter_ids[np.argsort(rows, kind="stable")]

    def decode(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List-decode one code, returning the row index, codeword and inner product of each match.

        Codewords are extended one block at a time. A prefix is pruned unless the best subcodewords
        of the remaining blocks could raise its sum above the bound, so dead ends are not explored.
        """
        scores = unit_vectors.astype(np.float32) @ self.directions(code).transpose(
            0, 2, 1
        )
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.bound
        rows = np.flatnonzero(slack > 0)
        codewords, margin = np.zeros(len(rows), np.int64), slack[rows]
        for block_scores, block_max in zip(scores, max_scores):
            candidate_rows, candidate_parts = np.nonzero(
                block_scores > (block_max - slack)[:, None]
            )
            offsets = np.searchsorted(candidate_rows, np.arange(len(unit_vectors) + 1))
            counts = np.diff(offsets)[rows]
            part_ids = candidate_parts[concat_ranges(offsets[rows], counts)]
            rows, codewords, margin = (
                np.repeat(column, counts) for column in (rows, codewords, margin)
            )
            margin = margin - (block_max[rows] - block_scores[rows, part_ids])
            codewords = codewords * self.parts + part_ids
            rows, codewords, margin = (
                rows[margin > 0],
                codewords[margin > 0],
                margin[margin > 0],
            )
        return rows, codewords, self.bound + margin

    def directions(self, code: int) -> np.ndarray:
        """Return a code's subcodewords by block. Summing one per block gives a unit vector."""
        return _random_directions(
            self.dimensions, self.blocks, self.parts, self.seed, code
        )


def design_filters(
    dimensions: int, num_vectors: int, cosine: float, miss_rate: float
) -> CapFilters:
    """Tune filters so that random collisions among `num_vectors` vectors are rare, while a pair
    with the given cosine similarity is missed only with probability `miss_rate`.

    The bound and the number of codes are estimated from random pairs. Each code is randomly
    rotated, so the result holds for any data. In low dimensions, such small caps would separate
    most similar pairs, so the caps are widened, if necessary to one that every vector passes.
    """
    rng = np.random.default_rng(dimensions)
    anchors, noise = normalize_rows(rng.standard_normal((2, _TRIAL_PAIRS, dimensions)))
    code_size = 128 * num_vectors if dimensions > 1 else 0
    while code_size > 4 * _FILTERS_PER_CODE:
        orthogonal = normalize_rows(
            noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        blocks = max(
            1, min(math.ceil(math.log(code_size, _MAX_PARTS)), dimensions // 8)
        )
        parts = min(math.ceil(code_size ** (1 / blocks)), _MAX_PARTS)
        filters = _calibrate_bound(CapFilters(dimensions, blocks, parts), anchors)
        anchor_hits, neighbour_hits = (
            {*zip(*filters.decode(vectors, 0)[:2])} for vectors in (anchors, neighbours)
        )
        hit_rate = len({row for row, _ in anchor_hits & neighbour_hits}) / (
            _TRIAL_PAIRS + 1
        )
        if hit_rate >= _MIN_HIT_RATE:
            return replace(filters, codes=math.ceil(math.log(miss_rate, 1 - hit_rate)))
        code_size = min(code_size, parts**blocks) // 4
    return CapFilters(dimensions)


def _calibrate_bound(filters: CapFilters, unit_vectors: np.ndarray) -> CapFilters:
    """Lower the bound until the vectors pass `_FILTERS_PER_CODE` filters on average."""
    target_hits = _FILTERS_PER_CODE * len(unit_vectors)
    bound = 1.0
    inner_products = []
    while len(inner_products) <= target_hits:
        bound -= 0.25 / math.sqrt(filters.dimensions)
        inner_products = replace(filters, bound=bound).decode(unit_vectors, 0)[2]
    return replace(filters, bound=float(np.sort(inner_products)[-target_hits - 1]))


@lru_cache(maxsize=128)
def _random_directions(
    dimensions: int, blocks: int, parts: int, seed: int, code: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, code])
    subspaces = np.array_split(random_rotation(dimensions, rng), blocks)
    subcodes = [
        normalize_rows(rng.standard_normal((parts, len(basis)))) @ basis
        for basis in subspaces
    ]
    return (np.stack(subcodes) / math.sqrt(blocks)).astype(np.float32)
