"""Cross-region reports: zone and market rollups, coincident peaks, price spreads and coupling."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.numbers import exact_sum, percentage
from gridspark.functions.tariff import per_interval
from gridspark.market import SPIKE_PRICE
from gridspark.models import silver
from gridspark.models.regions import with_region_attributes, build_zone_lookup
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.components import connected_components
from gridspark.operators.joins import lookup_join
from gridspark.operators.latest import top_n_per_key
from gridspark.operators.pairs import REGIONS_PER_TILE, compute_weekly_pair_statistics
from gridspark.storage.scratch import materialize

_ZONE = "interconnect_zone"
_MONTH = "settlement_month"
_PAIR_KEY = ["region_a", "region_b"]


def compute_cost_rollup(intervals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up monthly energy and cost at four levels: region, zone, market and total."""
    hourly_cost = F.col(PRICE) * F.col(DEMAND)
    spike_cost = F.when(F.col("is_price_spike"), hourly_cost).otherwise(0)
    metrics = {
        "intervals": F.count("*"),
        "energy_mwh": per_interval(F.sum(DEMAND)),
        "cost_aud": per_interval(F.sum(hourly_cost)),
        "spike_cost_aud": per_interval(F.sum(spike_cost)),
    }
    region_totals = intervals.groupBy(_MONTH, "region_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    key = [_MONTH, "market", _ZONE, "region_id"]
    level = F.get(
        F.lit(["region", "zone", "market", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        with_region_attributes(region_totals, catalog.drop("region_name"))
        .groupingSets([key[:depth] for depth in range(1, len(key) + 1)], *key)
        .agg(
            level.alias("rollup_level"), *(F.sum(name).alias(name) for name in metrics)
        )
        .select("rollup_level", *key, *metrics)
    )


def find_coincident_peaks(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each region's demand at the time of its zone's monthly peak demand.

    The valid silver rows in `df` are scanned twice, but the second scan shuffles only peak rows.
    """
    zones = build_zone_lookup(catalog)
    peak_key = [_ZONE, "settlement_ts"]
    rank_window = Window.partitionBy(_ZONE, _MONTH).orderBy(
        F.desc("zone_demand_mw"), peak_key[1]
    )
    peaks = materialize(
        zones.join(silver.current(df))
        .groupBy(_MONTH, *peak_key)
        .agg(exact_sum(F.col(DEMAND)).alias("zone_demand_mw"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(*peak_key, "zone_demand_mw")
    )
    peak_rows = lookup_join(zones.join(df), peaks, peak_key)
    latest_rows = top_n_per_key(peak_rows, silver.INTERVAL_KEY, silver.VERSION_ORDER)
    return latest_rows.withColumnRenamed("settlement_ts", "peak_at").select(
        _ZONE,
        _MONTH,
        "region_id",
        "peak_at",
        "zone_demand_mw",
        F.col(DEMAND).alias("demand_mw"),
        PRICE,
        percentage(F.col(DEMAND), F.col("zone_demand_mw")).alias("share_pct"),
    )


def compute_price_spreads(
    df: DataFrame, catalog: DataFrame, tile_size: int = REGIONS_PER_TILE
) -> DataFrame:
    """Compute price spread, separation, joint spikes and correlation per region pair in a zone."""

    def compute_stats(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
        stats = {
            "shared": np.sum(~np.isnan(a), axis=1),
            "equal": np.sum(a == b, axis=1),
            "joint_spikes": np.sum((a > SPIKE_PRICE) & (b > SPIKE_PRICE), axis=1),
            "spread_sum": np.nansum(a - b, axis=1),
            "abs_spread_sum": np.nansum(np.abs(a - b), axis=1),
        }
        centered = []
        for side, prices in (("a", a), ("b", b)):
            mean = np.nanmean(prices, axis=1)
            centered.append(prices - mean[:, None])
            stats[f"mean_{side}"] = mean
            stats[f"squares_{side}"] = np.nansum(centered[-1] ** 2, axis=1)
            stats[f"low_{side}"] = np.nanmin(prices, axis=1)
            stats[f"high_{side}"] = np.nanmax(prices, axis=1)
        return {**stats, "products": np.nansum(centered[0] * centered[1], axis=1)}

    side_cols = [
        f"{name}_{side}" for name in ("mean", "squares", "low", "high") for side in "ab"
    ]
    schema = "shared bigint, equal bigint, joint_spikes bigint, " + ", ".join(
        f"{name} double"
        for name in ("spread_sum", "abs_spread_sum", "products", *side_cols)
    )
    zones = _get_active_region_zones(df, catalog)
    weekly = compute_weekly_pair_statistics(
        silver.current(df), zones, compute_stats, schema, tile_size
    )

    # Weekly moments are centered on weekly means, so re-center them on the pair's overall means.
    shared_count = F.col("shared")
    pair_window = Window.partitionBy(_ZONE, *_PAIR_KEY)
    norms = {}
    for side in "ab":
        mean, offset = F.col(f"mean_{side}"), F.col(f"offset_{side}")
        overall_mean = F.sum(shared_count * mean).over(pair_window) / F.sum(
            shared_count
        ).over(pair_window)
        weekly = weekly.withColumn(f"offset_{side}", mean - overall_mean)
        sum_squares = F.sum(F.col(f"squares_{side}") + shared_count * offset * offset)
        norms[side] = F.when(
            F.min(f"low_{side}") < F.max(f"high_{side}"), F.sqrt(sum_squares)
        )
    sum_products = F.sum(
        F.col("products") + shared_count * F.col("offset_a") * F.col("offset_b")
    )
    return weekly.groupBy(_ZONE, *_PAIR_KEY).agg(
        F.sum(shared_count).alias("shared_intervals"),
        F.sum(shared_count - F.col("equal")).alias("separated_intervals"),
        F.sum("joint_spikes").alias("joint_spikes"),
        (F.sum("spread_sum") / F.sum(shared_count)).alias("mean_spread"),
        (F.sum("abs_spread_sum") / F.sum(shared_count)).alias("mean_abs_spread"),
        F.try_divide(sum_products, norms["a"] * norms["b"]).alias("correlation"),
    )


def find_coupling_groups(
    df: DataFrame, catalog: DataFrame, tile_size: int = REGIONS_PER_TILE
) -> DataFrame:
    """Find each month's groups of price-coupled regions using connected components.

    Two regions in a zone share an edge when their prices match at more than half of their common
    timestamps. The group ID is its smallest region ID; an isolated region forms its own group.
    """

    def compute_match_margin(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
        return {"margin": 2 * np.sum(a == b, axis=1) - np.sum(~np.isnan(a), axis=1)}

    nodes = materialize(df.select(_MONTH, "region_id").distinct())
    zones = _get_active_region_zones(nodes, catalog)
    weekly = compute_weekly_pair_statistics(
        silver.current(df), zones, compute_match_margin, "margin bigint", tile_size
    )
    coupled = (
        weekly.groupBy(_MONTH, *_PAIR_KEY)
        .agg(F.sum("margin").alias("margin"))
        .filter("margin > 0")
    )
    symmetric_pairs = F.stack(F.lit(2), *_PAIR_KEY, *reversed(_PAIR_KEY)).alias(
        "node", "neighbour"
    )
    edges = materialize(coupled.select(_MONTH, symmetric_pairs))

    join_key = [_MONTH, "node"]
    grouped = (
        nodes.withColumnRenamed("region_id", "node")
        .join(connected_components(edges, [_MONTH]), join_key, "left")
        .join(edges.groupBy(*join_key).count(), join_key, "left")
        .withColumn("group_id", F.coalesce("component", "node"))
    )
    return grouped.select(
        _MONTH,
        F.col("node").alias("region_id"),
        "group_id",
        F.count("*").over(Window.partitionBy(_MONTH, "group_id")).alias("group_size"),
        F.coalesce("count", F.lit(0)).alias("direct_links"),
    )


def _get_active_region_zones(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up zones only for regions in `df`, so that regions without data use no tile slots."""
    return build_zone_lookup(catalog).join(df.select("region_id").distinct())
