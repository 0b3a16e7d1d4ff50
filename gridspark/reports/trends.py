"""Price trends: rolling statistics, volatility, outlier removal and smoothing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.market import INTERVAL_SECONDS
from gridspark.models.silver import INTERVAL_KEY, PRICE
from gridspark.operators.timeseries import with_lagged_value, with_rolling_aggregates


def compute_rolling_week_stats(intervals: DataFrame) -> DataFrame:
    """Compute each interval's trailing 168-hour mean price, max price and spike count."""
    sum_columns = {
        "intervals_7d": F.lit(1),
        "price_sum": F.col(PRICE),
        "spikes_7d": F.col("is_price_spike").cast("int"),
    }
    prices = intervals.select(*INTERVAL_KEY, PRICE, "is_price_spike")
    return with_rolling_aggregates(
        prices, 7, sum_columns, {"max_price_7d": F.col(PRICE)}
    ).select(
        *INTERVAL_KEY,
        "intervals_7d",
        (F.col("price_sum") / F.col("intervals_7d")).alias("avg_price_7d"),
        "max_price_7d",
        "spikes_7d",
    )


def compute_volatility(intervals: DataFrame) -> DataFrame:
    """Compute each region's monthly price standard deviation and interval-to-interval changes."""
    price_change = F.col(PRICE) - F.col("previous_price")
    return (
        with_lagged_value(intervals, PRICE, INTERVAL_SECONDS, "previous_price")
        .groupBy("region_id", "settlement_month")
        .agg(
            F.count("*").alias("intervals"),
            F.count(price_change).alias("moves"),
            F.stddev_samp(PRICE).alias("price_stddev"),
            F.avg(F.abs(price_change)).alias("mean_abs_move"),
            F.max(price_change).alias("max_move"),
            F.min(price_change).alias("min_move"),
        )
    )


def underlying_price(intervals: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each region's monthly mean price after sigma clipping to convergence.

    A region-month has one price per timestamp: about 9,000, and always under 2.7 million.
    All iterations can therefore run in a single task instead of one Spark job each.
    """

    def sigma_clip(key: tuple, month_pdf: pd.DataFrame) -> pd.DataFrame:
        inliers = np.sort(month_pdf["price"].to_numpy())
        iterations = 0
        while inliers[0] < inliers[-1]:
            # Scaling by a power of two is exact, and keeps the squares from overflowing.
            scaled = np.ldexp(inliers, -np.frexp(np.abs(inliers).max())[1])
            is_inlier = np.abs(scaled - scaled.mean()) <= num_stddevs * scaled.std(
                ddof=1
            )
            if is_inlier.all():
                break
            inliers = inliers[is_inlier]
            iterations = iterations + 1
        counts = (iterations, len(inliers), len(month_pdf) - len(inliers))
        return pd.DataFrame([(*key, *counts, inliers.mean(), inliers[0], inliers[-1])])

    if num_stddevs < 1:
        raise ValueError("clipping at under one deviation could remove every price")
    return (
        intervals.select("region_id", "settlement_month", F.col(PRICE).alias("price"))
        .groupBy("region_id", "settlement_month")
        .applyInPandas(
            sigma_clip,
            "region_id string, settlement_month date, rounds int, kept_intervals bigint, "
            "removed_intervals bigint, underlying_price_aud_mwh double, low_price double, "
            "high_price double",
        )
    )


def smoothed_price(intervals: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute the exponentially smoothed daily price per region and band, skipping missing dates.

    `alpha` is the weight of the most recent date. Smoothing runs after aggregation, when each
    series has one value per calendar date.
    """
    series_key = ["region_id", "time_of_use_band"]
    daily = intervals.groupBy(*series_key, "settlement_date").agg(
        F.avg(PRICE).alias("mean")
    )

    @F.pandas_udf("array<double>")
    def compute_ewma(means: pd.Series) -> pd.Series:
        return means.map(
            lambda m: pd.Series(m).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        )

    sorted_days = F.sort_array(F.collect_list(F.struct("settlement_date", "mean")))
    return (
        daily.groupBy(*series_key)
        .agg(sorted_days.alias("day"))
        .withColumn("smoothed", compute_ewma("day.mean"))
        .select(*series_key, F.inline(F.arrays_zip("day", "smoothed")))
        .select(
            *series_key,
            "day.settlement_date",
            F.col("day.mean").alias("avg_price_aud_mwh"),
            F.col("smoothed").alias("smoothed_price_aud_mwh"),
        )
    )
