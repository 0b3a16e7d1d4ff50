"""Connected components for multiple graphs at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.storage.scratch import materialize


def connected_components(edges_df: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Label each `node` in the edge list with the smallest node in its `component`.

    `edges_df` is a materialized table of `node` and `neighbour` with each edge in both directions,
    and `graph_cols` identify the graph. Label propagation runs until convergence. In each
    iteration a node takes the minimum label among its neighbours and the node its own label points
    to. This pointer jumping lets long chains converge in few iterations.
    """
    min_node = F.least("node", F.min("neighbour"))
    labels_df = materialize(
        edges_df.groupBy(*graph_cols, "node").agg(min_node.alias("component"))
    )
    while True:
        shortcuts_df = labels_df.select(
            *graph_cols,
            "node",
            F.col("component").alias("neighbour"),
            F.col("component").alias("old")
        )
        labels_df = materialize(
            edges_df.unionByName(shortcuts_df, allowMissingColumns=True)
            .join(
                labels_df.withColumnRenamed("node", "neighbour"),
                [*graph_cols, "neighbour"],
            )
            .groupBy(*graph_cols, "node")
            .agg(F.min("component").alias("component"), F.max("old").alias("old"))
        )
        converged = labels_df.filter(F.col("component") != F.col("old")).isEmpty()
        labels_df = labels_df.drop("old")
        if converged:
            return labels_df
