"""k-nearest-neighbour scan with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the squared distance over the leading dimensions, once rescaled, is an
unbiased estimate of the full squared distance. A hypothesis test on that estimate prunes a
candidate as soon as it is very unlikely to beat the query's current k-th nearest neighbour. Vectors
are stored in column blocks, so each step reads only the next dimensions of the unpruned candidates.
"""

import math
from dataclasses import dataclass

import numpy as np

BLOCK_DIMENSIONS = 16

# Number of candidates scanned between updates of the k-th nearest distance.
_STRIP_SIZE = 256
# Covers the rounding error of one rotated value, stored as float32 in [-1, 1].
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Block:
    """Vectors sorted by id, with a rotated copy divided by `scale` and split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    scale: float
    columns: np.ndarray


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Zero-pad and reshape vectors to (blocks, rows, `BLOCK_DIMENSIONS`)."""
    padded = np.pad(rotated, [(0, 0), (0, -rotated.shape[1] % BLOCK_DIMENSIONS)])
    return np.ascontiguousarray(
        padded.reshape(len(rotated), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
    )


def make_block(ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> Block:
    """Build a `Block` for scanning. All vectors must be nonzero."""
    rotated = vectors @ rotation
    scale = float(np.abs(rotated).max())
    return Block(
        ids, vectors, scale, to_column_blocks((rotated / scale).astype(np.float32))
    )


def scan(
    block: Block,
    queries: np.ndarray,
    rotation: np.ndarray,
    radii: np.ndarray,
    k: int,
    standard_errors: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's k nearest neighbours within its radius.

    Return query indices, neighbour ids and exact distances. A candidate is pruned when its estimate
    exceeds the radius by the given number of `standard_errors`. Ties go to the smaller id.
    """
    dimensions = queries.shape[1]
    query_columns = to_column_blocks(queries @ rotation / block.scale)
    threshold_ratios = _pruning_thresholds(dimensions, standard_errors)
    radii = radii.copy()
    top_k = (np.empty(0, int), np.empty(0, int), np.empty(0))
    for start in range(0, len(block.ids), _STRIP_SIZE):
        scaled_radii = radii / block.scale * (
            1 + _ROUNDING_TOLERANCE
        ) + _ROUNDING_TOLERANCE * math.sqrt(dimensions)
        thresholds = threshold_ratios[:, None] * scaled_radii**2
        query_idx, vector_idx = _survivors(
            block.columns[:, start : start + _STRIP_SIZE], query_columns, thresholds
        )
        vector_idx += start
        distances = _exact_distances(queries, query_idx, block.originals, vector_idx)
        in_radius = distances <= radii[query_idx]
        matches = (query_idx[in_radius], vector_idx[in_radius], distances[in_radius])
        query_idx, vector_idx, distances = (
            np.concatenate(pair) for pair in zip(top_k, matches)
        )
        order = np.lexsort((vector_idx, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = tuple(
            column[order[rank < k]] for column in (query_idx, vector_idx, distances)
        )
        kth_idx = order[rank == k - 1]
        radii[query_idx[kth_idx]] = distances[kth_idx]
    return top_k[0], block.ids[top_k[1]], top_k[2]


def _pruning_thresholds(dimensions: int, standard_errors: float) -> np.ndarray:
    """Return the pruning threshold after each column block, as a fraction of the squared radius."""
    scanned_dims = np.arange(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS)
    relative_error = np.sqrt((1 - scanned_dims / dimensions) / (2 * scanned_dims))
    return np.append(
        np.minimum(
            scanned_dims / dimensions * (1 + standard_errors * relative_error) ** 2, 1
        ),
        1,
    )


def _survivors(
    columns: np.ndarray, query_columns: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that pass every block's pruning test."""
    queries = query_columns[0]
    vectors = columns[0].astype(np.float64)
    sq_dist = (
        (queries**2).sum(axis=1)[:, None]
        - 2 * queries @ vectors.T
        + (vectors**2).sum(axis=1)
    )
    query_idx, vector_idx = np.nonzero(sq_dist <= thresholds[0][:, None])
    sq_dist = sq_dist[query_idx, vector_idx]
    for queries, vectors, threshold in zip(
        query_columns[1:], columns[1:], thresholds[1:]
    ):
        diffs = queries.take(query_idx, axis=0)
        diffs -= vectors.take(vector_idx, axis=0)
        sq_dist += np.einsum("ij,ij->i", diffs, diffs)
        passed = sq_dist <= threshold[query_idx]
        query_idx = query_idx[passed]
        vector_idx = vector_idx[passed]
        sq_dist = sq_dist[passed]
    return query_idx, vector_idx


def _exact_distances(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    num_chunks = 1 + len(vector_idx) * queries.shape[1] // (1 << 20)
    chunks = zip(
        np.array_split(query_idx, num_chunks), np.array_split(vector_idx, num_chunks)
    )
    return np.concatenate(
        [np.linalg.norm(queries[q] - vectors[v], axis=1) for q, v in chunks]
    )
