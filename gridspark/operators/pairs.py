"""Pairwise statistics for the price series within a zone, computed without a self-join.

A self-join on zone and timestamp would produce a row per pair per timestamp. Instead, each task
pivots one week of a few regions into a matrix and reduces it to one summary per pair. Large zones
are split into tiles of regions, and a task processes at most two tiles, which bounds its size.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.stamps import epoch_seconds
from gridspark.models.silver import PRICE
from gridspark.operators.joins import lookup_join
from gridspark.storage.scratch import materialize

REGIONS_PER_TILE = 32

# Takes two matrices with a row per pair and a column per timestamp, which are NaN wherever either
# region has no price, and returns one array per statistic.
PairStatistics = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def compute_weekly_pair_statistics(
    intervals_df: DataFrame,
    zones_df: DataFrame,
    stats_fn: PairStatistics,
    stats_schema: str,
    regions_per_tile: int = REGIONS_PER_TILE,
) -> DataFrame:
    """Apply `stats_fn` to each pair of regions in a zone, for each week with shared timestamps.

    `intervals_df` has one row per region and timestamp, and `zones_df` has one row per `region_id`
    with its `interconnect_zone`. The result contains the zone, `settlement_month`, `region_a` and
    `region_b` (in sorted order), and the columns in `stats_schema`. Weeks do not cross month
    boundaries; the caller combines the weekly results.
    """
    zone_window = Window.partitionBy("interconnect_zone")
    tiles_df = zones_df.select(
        "region_id",
        "interconnect_zone",
        F.ceil(
            F.row_number().over(zone_window.orderBy("region_id")) / regions_per_tile
        ).alias("tile"),
        F.ceil(F.count("*").over(zone_window) / regions_per_tile).alias("tiles"),
    )
    blocks_df = (
        lookup_join(intervals_df, materialize(tiles_df), ["region_id"])
        .withColumn("partner", F.explode(F.sequence(F.lit(1), "tiles")))
        .select(
            "interconnect_zone",
            "settlement_month",
            F.ceil(F.dayofmonth("settlement_date") / 7).alias("week"),
            F.least("tile", "partner").alias("tile_a"),
            F.greatest("tile", "partner").alias("tile_b"),
            "tile",
            "region_id",
            epoch_seconds(F.col("settlement_ts")).alias("second"),
            F.col(PRICE).alias("price"),
        )
    )

    def summarise_block(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        zone_name, month, _, tile_a, tile_b = key
        row_idx, regions = pd.factorize(block_pdf["region_id"], sort=True)
        col_idx, timestamps = pd.factorize(block_pdf["second"])
        prices = np.full((len(regions), len(timestamps)), np.nan)
        prices[row_idx, col_idx] = block_pdf["price"]
        tile_ids = np.zeros(len(regions), dtype=int)
        tile_ids[row_idx] = block_pdf["tile"]

        summaries = []
        for i in np.flatnonzero(tile_ids == tile_a):
            overlap = ~np.isnan(prices[i]) & ~np.isnan(prices)
            pair_mask = (
                (tile_ids == tile_b)
                & (np.arange(len(regions)) > i)
                & overlap.any(axis=1)
            )
            if pair_mask.any():
                valid_mask = overlap[pair_mask]
                prices_a, prices_b = (
                    np.where(valid_mask, p, np.nan)
                    for p in (prices[i], prices[pair_mask])
                )
                pair_keys = {"region_a": regions[i], "region_b": regions[pair_mask]}
                summaries.append(
                    pd.DataFrame({**pair_keys, **stats_fn(prices_a, prices_b)})
                )
        if not summaries:
            return pd.DataFrame()
        return pd.concat(summaries).assign(
            interconnect_zone=zone_name, settlement_month=month
        )

    return blocks_df.groupBy(*blocks_df.columns[:5]).applyInPandas(
        summarise_block,
        "interconnect_zone string, settlement_month date, region_a string, region_b string, "
        + stats_schema,
    )
