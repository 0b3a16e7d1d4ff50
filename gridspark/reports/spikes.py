"""Price spike episode detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.stamps import add_seconds
from gridspark.functions.tariff import per_interval
from gridspark.market import INTERVAL_SECONDS, SPIKE_PRICE
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.timeseries import run_start


def find_spike_episodes(intervals: DataFrame) -> DataFrame:
    """Find runs of consecutive spikes, with their length, max price and cost above the threshold.

    A non-spike price or a gap of more than one interval ends a run. Runs are first detected within
    each date. Only those at the start or end of a date share a region-wide window partition, where
    they are merged across midnight.
    """
    is_day_boundary = F.col("opens_day") | F.col("closes_day")
    partition_date = F.when(~is_day_boundary, F.col("settlement_date"))
    window = Window.partitionBy("region_id", "lane").orderBy("started_at")
    adjacent = F.col("started_at") <= add_seconds(
        F.lag("ended_at").over(window), INTERVAL_SECONDS
    )
    continues_run = F.col("opens_day") & F.lag("closes_day").over(window) & adjacent
    return (
        _find_daily_spike_runs(intervals)
        .withColumn("lane", partition_date)
        .withColumn("started_at", run_start("started_at", continues_run, window))
        .groupBy("region_id", "lane", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("intervals").alias("intervals"),
            F.max("high_price").alias("max_price_aud_mwh"),
            per_interval(F.sum("hourly_excess")).alias("excess_cost_aud"),
        )
        .drop("lane")
    )


def _find_daily_spike_runs(intervals: DataFrame) -> DataFrame:
    window = Window.partitionBy("region_id", "settlement_date").orderBy("settlement_ts")
    previous_ts = F.lag("settlement_ts").over(window)
    adjacent = F.col("settlement_ts") <= add_seconds(previous_ts, INTERVAL_SECONDS)
    continues_run = F.lag("is_price_spike").over(window) & adjacent
    run_columns = {
        "started_at": run_start("settlement_ts", continues_run, window),
        "opens_day": previous_ts.isNull(),
        "closes_day": F.lead("settlement_ts").over(window).isNull(),
    }
    return (
        intervals.withColumns(run_columns)
        .filter("is_price_spike")
        .groupBy("region_id", "settlement_date", "started_at")
        .agg(
            F.max("settlement_ts").alias("ended_at"),
            F.count("*").alias("intervals"),
            F.max(PRICE).alias("high_price"),
            F.sum((F.col(PRICE) - SPIKE_PRICE) * F.col(DEMAND)).alias("hourly_excess"),
            F.bool_or("opens_day").alias("opens_day"),
            F.bool_or("closes_day").alias("closes_day"),
        )
    )
