"""Split groups of any size into pairs of bounded tiles, which tasks compare as small matrices.

A group's *inner* members don't need to be compared with each other. They get non-negative tile ids
and all other members get negative ids. Only pairs with at least one negative tile are generated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import Batches, iter_sorted_groups
from gridspark.storage.scratch import materialize

_TILE_PAIR_KEY = ["group", "low", "high"]


def with_tile_pairs(
    members: DataFrame, id_column: str, tile_fraction: Column
) -> DataFrame:
    """Assign each member a `tile` and replicate it for every pair (`low`, `high`) with that tile.

    `members` must be materialized and have an integer `group` column and an `is_inner` flag.
    `tile_fraction` is the fraction of a tile's capacity that each member uses.
    """
    is_inner = F.col("is_inner")

    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(tile_fraction, F.lit(1.0))).otherwise(0))
        )

    tile_counts = members.groupBy("group").agg(
        count_tiles(is_inner).alias("inner"), count_tiles(~is_inner).alias("outer")
    )
    id_hash = F.xxhash64(id_column)
    tile = F.when(is_inner, F.pmod(id_hash, "inner")).otherwise(
        -1 - F.pmod(id_hash, "outer")
    )
    paired_tiles = F.sequence(
        -F.col("outer"), F.when(is_inner, -1).otherwise(F.col("inner") - 1)
    )
    return (
        members.join(materialize(tile_counts.filter(F.col("outer") > 0)), "group")
        .select(
            *members.columns,
            tile.alias("tile"),
            F.explode(paired_tiles).alias("partner")
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("is_inner", "partner")
    )


def partition_by_tile_pair(tiled_df: DataFrame) -> DataFrame:
    """Repartition and sort rows by tile pair, as required by `iter_tile_pairs`."""
    return tiled_df.repartition(*_TILE_PAIR_KEY).sortWithinPartitions(*_TILE_PAIR_KEY)


def iter_tile_pairs(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each pair's rows and both tiles' row indices. A tile may be paired with itself."""
    for (_, low, high), rows in iter_sorted_groups(batches, _TILE_PAIR_KEY):
        tile_ids = rows["tile"].to_numpy()
        yield rows, np.flatnonzero(tile_ids == low), np.flatnonzero(tile_ids == high)


def pairs_from_mask(
    mask: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair selected by a mask over two tiles."""
    rows, cols = np.nonzero(
        np.triu(mask, 1) if np.array_equal(left_indices, right_indices) else mask
    )
    return left_indices[rows], right_indices[cols]
