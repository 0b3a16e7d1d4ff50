"""Approximate aggregations using bounded-size sketches.

Monthly sketches are saved once and merged for coarser aggregations, which avoids rescanning the
time series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import is_finite
from gridspark.models.silver import INTERVAL_KEY, PRICE, extract_valid_prices

QUANTILE_PERCENTS = (5, 25, 50, 75, 95, 99)

# A KLL sketch of this size takes about 50 KB and has a rank error below 0.15% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048
# 2 ** 15 HyperLogLog registers take 32 KB and have a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# A frequent-items sketch that tracks this many values has a count error below 0.1% of the rows.
_MAX_TRACKED_PRICES = 3000


def build_price_sketches(df: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch of prices per region and month."""
    return df.groupBy("region_id", "settlement_month").agg(
        F.count("*").alias("intervals"),
        F.kll_sketch_agg_double(PRICE, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def estimate_price_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles per region and month, per region (null month) and overall (both null)."""
    merged = sketches.rollup("region_id", "settlement_month").agg(
        F.sum("intervals").alias("intervals"),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    prices = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), prices))
    return merged.select(
        "*", by_percentile.alias("quantile_pct", "price_aud_mwh")
    ).select(
        "region_id", "settlement_month", "quantile_pct", "intervals", "price_aud_mwh"
    )


def build_interval_sketches(bronze: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the valid rows' interval keys per source month."""
    valid_df = extract_valid_prices(
        bronze.drop("region_id").filter(is_finite(F.col("totaldemand")))
    )
    return valid_df.groupBy("source_month").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*INTERVAL_KEY), _DISTINCT_SKETCH_BITS).alias(
            "sketch"
        ),
    )


def distinct_intervals(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct intervals per month and overall (null month).

    The difference between the two estimates the number of duplicates.
    """
    aggregates = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_intervals"),
    ]
    monthly = sketches.groupBy("source_month").agg(*aggregates)
    return monthly.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def find_frequent_prices(df: DataFrame) -> DataFrame:
    """Estimate each region's most frequent clearing prices.

    Prices in at least 1% of the region's rows are included, and those in under 0.5% are excluded.
    The threshold is the midpoint, so its distance from both bounds exceeds the sketch error.
    """
    threshold = 0.0075
    # Adding zero normalizes -0.0 to 0.0.
    top_k = F.expr(
        f"approx_top_k({PRICE} + 0.0D, {int(2 / threshold)}, {_MAX_TRACKED_PRICES})"
    )
    return (
        df.groupBy("region_id")
        .agg(F.count("*").alias("region_intervals"), top_k.alias("top"))
        .select("region_id", "region_intervals", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("region_intervals"))
        .select(
            "region_id",
            F.col("item").alias("price_aud_mwh"),
            "region_intervals",
            F.col("count").alias("est_intervals"),
        )
    )
