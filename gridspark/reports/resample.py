"""Time series resampling: half-hourly averages and a forward-filled five-minute grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.stamps import (
    epoch_seconds,
    floor_timestamp,
    from_epoch_seconds,
)
from gridspark.market import INTERVAL_SECONDS, TRADING_PERIOD_SECONDS
from gridspark.models import silver
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.timeseries import with_next_timestamp

MAX_FILL_SECONDS = 30 * 60


def resample_half_hourly(df: DataFrame) -> DataFrame:
    """Compute the mean price per region and half hour. The period start is inclusive."""
    start = floor_timestamp(F.col("settlement_ts"), TRADING_PERIOD_SECONDS).alias(
        "period_start"
    )
    return df.groupBy("region_id", start).agg(
        F.avg(PRICE).alias("avg_price_aud_mwh"), F.count("*").alias("intervals")
    )


def forward_fill_grid(
    df: DataFrame, max_fill_seconds: int = MAX_FILL_SECONDS
) -> DataFrame:
    """Align each region's current values to a five-minute grid, forward-filling short gaps.

    An interval fills grid points from its own timestamp until the next one or the fill limit.
    Values are never filled past a region's last timestamp, and never filled backward.
    """
    intervals = with_next_timestamp(silver.current(df), df, "next_ts")
    ts_seconds = epoch_seconds(F.col("settlement_ts"))
    gap_end_seconds = F.coalesce(epoch_seconds(F.col("next_ts")) - 1, ts_seconds)
    fill_ranges = intervals.withColumns(
        {
            "first": ts_seconds + F.pmod(-ts_seconds, INTERVAL_SECONDS),
            "last": F.least(ts_seconds + max_fill_seconds, gap_end_seconds),
        }
    )
    grid = F.sequence("first", "last", F.lit(INTERVAL_SECONDS))
    grid_ts = from_epoch_seconds(F.col("grid"))
    return fill_ranges.withColumn(
        "grid", F.explode(F.when(F.expr("first <= last"), grid))
    ).select(
        "region_id",
        grid_ts.alias("settlement_ts"),
        F.col("settlement_ts").alias("source_ts"),
        PRICE,
        DEMAND,
        (grid_ts != F.col("settlement_ts")).alias("is_filled"),
    )
