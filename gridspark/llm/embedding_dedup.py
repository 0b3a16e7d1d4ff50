"""Embedding deduplication: join on spherical-cap filters, then verify exact cosine similarity.

Filters with the same minimum vector id are merged into one bucket (a *hub*), so two similar vectors
are compared once rather than in each of their dozens of shared filters. A pair is counted only in
the shared hub with the lowest id.

Groups of duplicates are counted without pairwise comparison. Identical vectors are deduplicated
into one weighted vector. Vectors within half the threshold angle of a common centroid form a
*clique*, in which every pair is linked by the triangle inequality. Only the remaining pairs are
verified, using matrix products over bounded-size tiles. Each tile emits link counts and a spanning
forest instead of individual pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm import cap_filters
from gridspark.llm.arrays import list_array, offsets_and_values
from gridspark.llm.batches import (
    Batches,
    rows_to_column_batches,
    map_batches,
    slice_batches,
)
from gridspark.llm.components import local_connected_components, connected_components
from gridspark.llm.frames import quoted, storing_only_result
from gridspark.llm.tiles import (
    partition_by_tile_pair,
    pairs_from_mask,
    iter_tile_pairs,
    with_tile_pairs,
)
from gridspark.llm.vectors import (
    as_matrix,
    is_valid_vector,
    deduplicate_by_id,
    normalize_rows,
)
from gridspark.storage.scratch import materialize

TILE_VECTORS = 512


@storing_only_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    miss_rate: float = 1e-4,
    tile_size: int = TILE_VECTORS,
) -> DataFrame:
    """Return the direct link count (`n_links`), `component_id` and `kept` flag for each `vec_id`.

    Two vectors are linked if their cosine similarity is at least `threshold` and, when `within` is
    given, they have the same non-null value in that column. There are no false positives.
    `miss_rate` is the false negative rate exactly at the threshold; more similar pairs are missed
    far less often. The component id is the smallest id in the connected component, and that vector
    is kept.

    Vectors that are null, empty or zero, or contain a null or infinite element, are never linked,
    nor are vectors of different dimensions. Rows that share an id are deduplicated to the greatest
    row, and rows with a null id are dropped.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    label = (quoted(within) if within else F.lit(0)).alias("label")
    deduped = materialize(deduplicate_by_id(vectors, label, "embedding"))
    valid_df = deduped.filter(
        is_valid_vector(F.col("embedding")) & F.col("label").isNotNull()
    ).withColumn(
        "digest",
        F.struct(*(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))),
    )
    unique_vectors = materialize(
        valid_df.groupBy("digest").agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("weight"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        )
    )
    members = _with_cliques(
        _find_bucket_members(unique_vectors, threshold, miss_rate), threshold
    )
    matches = materialize(
        _verified(members, threshold, tile_size).union(_summarize_cliques(members))
    )

    link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    links_by_digest = unique_vectors.join(link_counts, "vec_id", "left").selectExpr(
        "digest", "vec_id AS original", "weight - 1 + coalesce(n_links, 0) AS n_links"
    )
    linked = materialize(
        valid_df.select("vec_id", "digest").join(links_by_digest, "digest")
    )
    roots = connected_components(
        linked.select("vec_id", "original").union(matches.drop("n_links"))
    )
    component_id = F.coalesce("root", "vec_id")
    return (
        deduped.join(linked, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def _find_bucket_members(
    unique_vectors: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return vectors that share a filter, with their `hubs` and largest filter's hub (`home`)."""
    dim_counts = unique_vectors.groupBy(F.size("embedding")).count().collect()
    filters = {
        dim: cap_filters.design_filters(dim, n, threshold, miss_rate)
        for dim, n in dim_counts
    }

    def assign_filters(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches, "embedding", 1 << 16):
            dims = batch["embedding"].value_lengths()
            for dim in dims.unique():
                ids, space_keys, embeddings = batch.filter(pc.equal(dims, dim)).columns
                matched_filters = filters[dim.as_py()].passed(
                    normalize_rows(as_matrix(embeddings))
                )
                yield ids, space_keys, list_array(*matched_filters)

    space_key = F.xxhash64("label", F.size("embedding"))
    entries = map_batches(
        unique_vectors.select("vec_id", space_key, "embedding"),
        assign_filters,
        "vec_id long, space long, filters array<long>",
    )
    entries = materialize(entries).select(
        "vec_id", "space", F.explode("filters").alias("filter")
    )
    shared_filters = (
        entries.groupBy("space", "filter")
        .agg(F.min("vec_id").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    primary_hub = F.max(F.struct("size", "hub"))["hub"]
    return materialize(
        entries.join(materialize(shared_filters), ["space", "filter"])
        .groupBy("vec_id")
        .agg(F.collect_set("hub").alias("hubs"), primary_hub.alias("home"))
        .join(unique_vectors.select("vec_id", "weight", "embedding"), "vec_id")
    )


def _with_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Replace `home` with `clique`: the same hub if the vector is near its centroid, else null."""
    unit_vector = _l2_normalize(F.col("embedding"))
    dim_sums = (
        members.select("home", F.posexplode(unit_vector))
        .groupBy("home", "pos")
        .sum("col")
    )
    vector_sum = F.array_sort(F.collect_list(F.struct("pos", "sum(col)")))["sum(col)"]
    centroids = materialize(
        dim_sums.groupBy("home").agg(_l2_normalize(vector_sum).alias("centre"))
    )
    in_clique = (
        _dot(unit_vector, F.col("centre")) >= math.cos(math.acos(threshold) / 2) + 1e-9
    )
    return materialize(
        members.join(centroids, "home")
        .withColumn("clique", F.when(in_clique, F.col("home")))
        .drop("home", "centre")
    )


def _dot(one: Column, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(one, other, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.zip_with(vector, F.array_repeat(norm, F.size(vector)), F.try_divide)


def _summarize_cliques(members: DataFrame) -> DataFrame:
    """Return each clique member's intra-clique link count and the smallest id in its clique."""
    clique_members = members.filter(F.col("clique").isNotNull())
    cliques = clique_members.groupBy("clique").agg(
        F.min("vec_id").alias("root"), F.sum("weight").alias("size")
    )
    joined = clique_members.join(materialize(cliques), "clique")
    return joined.selectExpr("vec_id", "root", "size - weight AS n_links")


def _verified(members: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Verify pairs that share no clique. Return a link count and root per vector and tile pair."""
    entries = members.withColumn("group", F.explode("hubs"))
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    unresolved_hubs = (
        entries.groupBy("group", "clique")
        .count()
        .groupBy("group")
        .agg(largest_clique.alias("largest"), F.sum("count").alias("size"))
        .filter("size IS DISTINCT FROM largest.count")
    )
    in_largest_clique = F.coalesce(
        F.col("clique") == F.col("largest.clique"), F.lit(False)
    )
    groups = entries.join(materialize(unresolved_hubs), "group")
    groups = materialize(
        groups.select(*entries.columns, in_largest_clique.alias("is_inner"))
    )

    def verify_pairs(batches: Batches) -> Iterator[tuple]:
        for batch, left_tile, right_tile in iter_tile_pairs(batches):
            yield from _compare_tiles(batch, left_tile, right_tile, threshold)

    return map_batches(
        partition_by_tile_pair(with_tile_pairs(groups, "vec_id", F.lit(1 / tile_size))),
        lambda batches: rows_to_column_batches(verify_pairs(batches)),
        "vec_id long, root long, n_links long",
    )


def _compare_tiles(
    batch: pa.RecordBatch,
    left_tile: np.ndarray,
    right_tile: np.ndarray,
    threshold: float,
) -> Iterator[tuple]:
    unit_vectors = normalize_rows(as_matrix(batch["embedding"]))
    is_similar = unit_vectors[left_tile] @ unit_vectors[right_tile].T >= threshold
    np.putmask(is_similar, left_tile[:, None] == right_tile, False)
    if not is_similar.any():
        return

    offsets, hubs = offsets_and_values(batch["hubs"])
    is_lower_hub = hubs < batch["group"][0].as_py()
    lower_hubs, hub_indices = np.unique(hubs[is_lower_hub], return_inverse=True)
    in_hub = np.zeros((len(batch), len(lower_hubs)), np.float32)
    in_hub[
        np.repeat(np.arange(len(batch)), np.diff(offsets))[is_lower_hub], hub_indices
    ] = 1
    src, dst = pairs_from_mask(
        is_similar & (in_hub[left_tile] @ in_hub[right_tile].T == 0),
        left_tile,
        right_tile,
    )
    is_cross_clique = pc.not_equal(
        batch["clique"].take(src), batch["clique"].take(dst)
    ).fill_null(True)
    src, dst = (
        indices[is_cross_clique.to_numpy(zero_copy_only=False)]
        for indices in (src, dst)
    )

    ids = batch["vec_id"].to_numpy()
    weights = batch["weight"].to_numpy()
    counts = np.bincount(src, weights[dst], len(ids)) + np.bincount(
        dst, weights[src], len(ids)
    )
    roots = ids[local_connected_components(len(ids), src, dst)]
    yield from zip(
        *(values[counts > 0].tolist() for values in (ids, roots, counts.astype(int)))
    )
