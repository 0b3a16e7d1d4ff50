"""Distributed connected components for a large graph with integer node ids."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import Batches, map_batches
from gridspark.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its component. Root nodes are omitted.

    `edges` is an undirected edge list with two id columns. Each task first contracts its edges
    locally. Rounds of hooking and pointer jumping then merge the partial results, halving path
    lengths until the graph is a star forest. No step collects a whole component in one place.
    """
    src, dst = map(F.col, edges.columns)
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("root")))

    def contract_partition(batches: Batches) -> Iterator[tuple]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            if buffer.shape[1] >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = buffer[:, :0]
        yield _contract_to_stars(buffer)

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = materialize(
        map_batches(
            edges.coalesce(num_partitions), contract_partition, "node long, root long"
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_hook_and_jump(edges))
    return edges


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_to_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, indices = np.unique(edges, return_inverse=True)
    roots = ids[local_connected_components(len(ids), *indices.reshape(edges.shape))]
    return ids[ids != roots], roots[ids != roots]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a child and a root."""
    endpoints = edges.selectExpr("node", "1 AS roots").union(
        edges.selectExpr("root", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").count() == 0


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and its other smaller neighbours at its parent."""
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    hooked = (
        edges.join(parents, "node").filter("root != parent").select("root", "parent")
    )
    jumped = parents.join(
        parents.toDF("parent", "grandparent"), "parent", "left"
    ).select("node", F.coalesce("grandparent", "parent").alias("root"))
    return jumped.union(hooked).distinct()
