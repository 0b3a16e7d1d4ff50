"""Approximate nearest neighbour search using an inverted file (IVF) index and adaptive scanning.

Centroids are fitted on a bounded sample, then every vector is assigned to an inverted list. Lists
are split into blocks and queries into batches, both of bounded size. This avoids broadcasting the
index or the query set, and distributes skewed lists across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.llm.arrays import binary_array, list_array, lengths_to_offsets
from gridspark.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    iter_sorted_groups,
    with_arrow_columns,
)
from gridspark.llm.dimension_scan import BLOCK_DIMENSIONS, Block, make_block, scan
from gridspark.llm.frames import bounded_sample, storing_only_result
from gridspark.llm.vectors import (
    as_matrix,
    is_valid_vector,
    deduplicate_by_id,
    random_rotation,
)
from gridspark.sources.literals import create_empty_df
from gridspark.storage.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Approximate limits on the number of values per block and queries per batch.
_BLOCK_VALUES = 1 << 17
_BATCH_QUERIES = 256
# K-means need not converge, because the probe count is calibrated on the resulting centroids.
_KMEANS_PASSES = 10
_TRIAL_QUERIES = 500


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: materialized vector `blocks` and the metadata to select and scan lists.

    `model` holds the centroids and the rotation, `sizes` the number of vectors in each list, and
    `probes` the number of lists needed to reach the target recall on the sample.
    """

    blocks: DataFrame
    dimensions: int
    model: Broadcast
    sizes: np.ndarray
    probes: int


@storing_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_size: int = 30_000,
) -> DataFrame:
    """Build an index and `search` it. Return an empty DataFrame if there are no valid vectors."""
    index = build_index(vectors, k, recall, sample_size)
    if index is None:
        return create_empty_df(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    return search(index, queries, k)


def build_index(
    vectors: DataFrame, k: int = 10, recall: float = 0.97, sample_size: int = 30_000
) -> VectorIndex | None:
    """Build an index of all valid vectors, or return None if there are none.

    Collects at most `sample_size` vectors to fit the centroids and calibrate the probe count for
    the target `recall` at k. Skips rows with a null id, and vectors that are null, are zero, have
    a null or infinite component, or are not of the most common length. Rows are deduplicated by
    id, keeping the greatest embedding.
    """
    valid_df = _clean_vectors(vectors)
    length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimensions, n_vectors = most_common
    valid_df = valid_df.filter(F.size("embedding") == dimensions)

    rng = np.random.default_rng(0)
    sample = as_matrix(
        bounded_sample(valid_df, sample_size).toArrow()["embedding"].combine_chunks()
    )
    # Hold out the calibration queries so that they don't bias the centroids.
    n_held_out = min(_TRIAL_QUERIES, len(sample) // 2)
    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // 16))
    centroids = _fit_centroids(sample[n_held_out:], n_lists)
    n_probes = _probes_for_recall(sample, n_held_out, centroids, k, recall)
    model = broadcast(vectors, (centroids, random_rotation(dimensions, rng)))

    def assign_lists(embeddings: pa.Array) -> list[np.ndarray]:
        return [_nearest_centroids(as_matrix(embeddings), model.value[0])]

    assigned_df = materialize(
        with_arrow_columns(valid_df, F.col("embedding"), assign_lists, "list int")
    )
    counts = dict(assigned_df.groupBy("list").count().collect())
    list_sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
    blocks = _build_blocks(assigned_df, _block_counts(list_sizes, dimensions), model)
    return VectorIndex(materialize(blocks), dimensions, model, list_sizes, n_probes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    n_probes: int | None = None,
    standard_errors: float = 3.0,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Queries need a `vec_id` and an `embedding`, and are filtered and deduplicated like indexed
    vectors. Matches with the query's own id are excluded. The score is the exact Euclidean
    distance, with ties broken by the smaller id. A query returns fewer than k rows only if the
    index has too few vectors.

    Each query scans its nearest list first to get a search radius for its remaining probes.
    Probing every list with infinite `standard_errors` gives the exact result.
    """
    model, list_sizes, n_probes = index.model, index.sizes, n_probes or index.probes
    # Fetch one extra candidate, since the results may include the query's own id.
    n_candidates = k + 1

    def select_lists(embeddings: pa.Array) -> list[pa.Array]:
        order = np.argsort(
            _offset_distances(as_matrix(embeddings), model.value[0]), axis=1
        )
        n_preceding = np.cumsum(list_sizes[order], axis=1) - list_sizes[order]
        probe_mask = (np.arange(len(list_sizes)) < n_probes) | (
            n_preceding < n_candidates
        )
        return [
            list_array(lengths_to_offsets(probe_mask.sum(axis=1)), order[probe_mask])
        ]

    valid_queries = _clean_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )
    valid_queries = valid_queries.withColumnRenamed("vec_id", "query_id")
    valid_queries = materialize(
        with_arrow_columns(
            valid_queries, F.col("embedding"), select_lists, "lists array<int>", 1 << 15
        )
    )
    unbounded = F.lit(math.inf)
    first_probes = valid_queries.withColumns(
        {"list": F.col("lists")[0], "radius": unbounded}
    )
    first_hits = materialize(
        _scan_lists(index, first_probes, n_candidates, standard_errors)
    )
    radius = F.when(F.count("*") == n_candidates, F.max("score")).alias("radius")
    other_probes = (
        valid_queries.join(
            _select_top_k(first_hits, n_candidates).groupBy("query_id").agg(radius),
            "query_id",
            "left",
        )
        .withColumn("radius", F.coalesce("radius", unbounded))
        .withColumn("list", F.explode(F.slice("lists", 2, F.size("lists"))))
    )
    candidates = first_hits.union(
        _scan_lists(index, other_probes, n_candidates, standard_errors)
    )
    ranked = _select_top_k(candidates.filter("vec_id != query_id"), k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        vectors.filter(is_valid_vector(F.col("embedding"))), "embedding"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _block_counts(list_sizes: np.ndarray, dimensions: int) -> Column:
    """Return the block count per list, capping block size by memory and twice the mean list size."""
    return _pieces(list_sizes, min(_BLOCK_VALUES / dimensions, 2 * list_sizes.mean()))


def _pieces(row_counts: np.ndarray, size: float) -> Column:
    """Return an expression for the number of chunks of `size` rows needed for a row's list."""
    chunk_counts = np.maximum(np.ceil(row_counts / size), 1).astype(int)
    return F.expr(f"array({', '.join(map(str, chunk_counts))})")[F.col("list")]


def _build_blocks(
    assigned_df: DataFrame, n_blocks: Column, model: Broadcast
) -> DataFrame:
    block_key = ["list", "block"]

    def serialize_blocks(batches: Batches) -> Iterator[tuple]:
        for (list_id, block_id), rows in iter_sorted_groups(batches, block_key):
            ids = rows["vec_id"]
            embeddings = rows["embedding"]
            block = make_block(ids.to_numpy(), as_matrix(embeddings), model.value[1])
            offsets = [0, len(ids)]
            columns = binary_array([0, block.columns.size], block.columns.ravel())
            vectors = list_array(offsets, ids), list_array(offsets, embeddings)
            yield [list_id], [block_id], *vectors, [block.scale], columns

    blocked_df = assigned_df.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))
    embedding_type = assigned_df.schema["embedding"].dataType.simpleString()
    return map_batches(
        blocked_df.repartition(*block_key).sortWithinPartitions(*block_key, "vec_id"),
        serialize_blocks,
        f"list int, block int, ids array<long>, originals array<{embedding_type}>, "
        "scale double, columns binary",
    )


def _scan_lists(
    index: VectorIndex, probes: DataFrame, k: int, standard_errors: float
) -> DataFrame:
    """Scan all blocks of each probed list. Each joined row pairs a query batch with a block."""
    counts = dict(probes.groupBy("list").count().collect())
    query_counts = np.array(
        [counts.get(list_id, 0) for list_id in range(len(index.sizes))]
    )
    n_blocks = _block_counts(index.sizes, index.dimensions)
    joined_df = (
        probes.groupBy(
            "list",
            F.pmod(F.xxhash64("query_id"), _pieces(query_counts, _BATCH_QUERIES)),
        )
        .agg(
            F.collect_list(F.struct("query_id", "embedding", "radius")).alias("queries")
        )
        .select(
            "list",
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
            "queries",
        )
        # Force a sort-merge join: Spark's size estimates miss the fan-out from queries to probes,
        # so it would otherwise broadcast the queries.
        .join(index.blocks.hint("merge"), ["list", "block"])
    )
    model = index.model

    def scan_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for _, _, queries, ids, originals, scale, columns in zip(*batch.columns):
                ids = ids.values.to_numpy()
                originals = as_matrix(originals.values)
                columns = np.frombuffer(columns.as_buffer(), np.float32)
                block = Block(
                    ids,
                    originals,
                    scale.as_py(),
                    columns.reshape(-1, len(ids), BLOCK_DIMENSIONS),
                )
                query_ids, vectors, radii = queries.values.flatten()
                query_indices, neighbour_ids, scores = scan(
                    block,
                    as_matrix(vectors),
                    model.value[1],
                    radii.to_numpy(),
                    k,
                    standard_errors,
                )
                yield query_ids.take(query_indices), neighbour_ids, scores

    return map_batches(joined_df, scan_rows, "query_id long, vec_id long, score double")


def _offset_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect ranking."""
    return (targets**2).sum(axis=1) - 2 * points @ targets.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, 1 + len(points) // 1024)
    return np.concatenate(
        [_offset_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(shuffled: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = shuffled[:n_lists]
    for _ in range(_KMEANS_PASSES):
        _, labels, sizes = np.unique(
            _nearest_centroids(shuffled, centroids), False, True, True
        )
        sums = np.column_stack([np.bincount(labels, values) for values in shuffled.T])
        centroids = sums / sizes[:, None]
    return centroids


def _probes_for_recall(
    sample: np.ndarray, n_queries: int, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the probe count for `recall` at k, querying with the first `n_queries` vectors.

    The estimate is conservative, because neighbours are closer in the full table than in a sample.
    """
    if len(sample) <= k + 1:
        return len(centroids)
    list_ids = _nearest_centroids(sample, centroids)
    squared_norms = (sample**2).sum(axis=1)
    list_ranks = (
        _offset_distances(sample[:n_queries], centroids).argsort(axis=1).argsort(axis=1)
    )
    required_ranks = []
    for query_index, ranks in enumerate(list_ranks):
        distances = squared_norms - 2 * (sample @ sample[query_index])
        distances[query_index] = np.inf
        required_ranks.append(ranks[list_ids[np.argpartition(distances, k)[:k]]])
    return int(np.quantile(required_ranks, recall, method="higher")) + 1
