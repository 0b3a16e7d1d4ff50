"""Price reports for the dashboard, all derived from a single daily aggregate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark import market
from gridspark.functions.numbers import percentage
from gridspark.functions.tariff import flat_day_cost
from gridspark.models.silver import DEMAND, PRICE
from gridspark.storage.scratch import materialize

BAND_METRICS = ["peak_sum", "peak_rows", "off_peak_sum", "off_peak_rows"]
HEADLINE_DAYS = 30


def aggregate_daily_totals(silver_df: DataFrame) -> DataFrame:
    """Aggregate sums, counts and min/max prices per region and date for rollup to longer periods."""
    price, demand = F.col(PRICE), F.col(DEMAND)
    band_aggs = []
    for band in (market.PEAK, market.OFF_PEAK):
        price_in_band = F.when(F.col("time_of_use_band") == band, price)
        band_aggs.append(
            F.coalesce(F.sum(price_in_band), F.lit(0.0)).alias(f"{band}_sum")
        )
        band_aggs.append(F.count(price_in_band).alias(f"{band}_rows"))
    return silver_df.groupBy("region_id", "settlement_date").agg(
        *band_aggs,
        F.count("*").alias("intervals"),
        F.sum(price).alias("price_sum"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        F.count_if("is_price_spike").alias("spikes"),
        F.sum(demand).alias("demand_sum"),
        F.sum(price * demand).alias("weighted_sum"),
    )


def band_price(totals: Column, band: str) -> Column:
    """Return a band's mean price from a `BAND_METRICS` struct, or null if the band has no rows."""
    return F.try_divide(totals[f"{band}_sum"], totals[f"{band}_rows"])


def megawatt_day_cost(totals: Column) -> Column:
    """Return the daily cost of a flat 1 MW load at the band prices from a `BAND_METRICS` struct."""
    return flat_day_cost(
        band_price(totals, market.PEAK), band_price(totals, market.OFF_PEAK)
    )


def price_overview(daily_df: DataFrame) -> DataFrame:
    """Compute the mean, minimum, maximum and demand-weighted price per region and month."""
    month = F.trunc("settlement_date", "month").alias("settlement_month")
    return daily_df.groupBy("region_id", month).agg(
        F.sum("intervals").alias("intervals"),
        (F.sum("price_sum") / F.sum("intervals")).alias("avg_price_aud_mwh"),
        F.min("low_price").alias("min_price_aud_mwh"),
        F.max("high_price").alias("max_price_aud_mwh"),
        F.try_divide(F.sum("weighted_sum"), F.sum("demand_sum")).alias(
            "weighted_price_aud_mwh"
        ),
    )


def peak_offpeak_spread(daily_df: DataFrame) -> DataFrame:
    """Compute the daily peak/off-peak spread and its change from the previous available date."""
    totals = F.struct(*BAND_METRICS)
    peak = band_price(totals, market.PEAK)
    off_peak = band_price(totals, market.OFF_PEAK)
    prev_spread = F.lag("spread").over(
        Window.partitionBy("region_id").orderBy("settlement_date")
    )
    return daily_df.select(
        "region_id",
        "settlement_date",
        peak.alias("peak_price"),
        off_peak.alias("off_peak_price"),
        (peak - off_peak).alias("spread"),
    ).withColumn("spread_change", F.col("spread") - prev_spread)


def spike_risk_ranking(daily_df: DataFrame) -> DataFrame:
    """Rank regions by spike count. Ties share a rank and leave a gap, as with SQL `RANK`."""
    regions_df = materialize(
        daily_df.groupBy("region_id").agg(
            F.sum("spikes").alias("spike_intervals"),
            F.sum("intervals").alias("total_intervals"),
            percentage(F.sum("spikes"), F.sum("intervals")).alias("spike_pct"),
            F.max("high_price").alias("max_price_aud_mwh"),
        )
    )
    # This unpartitioned window stays small: n total spikes give at most ~sqrt(2n) distinct counts.
    regions_above = F.sum("count").over(
        Window.orderBy(F.desc("spike_intervals"))
    ) - F.col("count")
    counts_df = regions_df.groupBy("spike_intervals").count()
    ranks_df = counts_df.select(
        "spike_intervals", (regions_above + 1).alias("spike_rank")
    )
    return regions_df.join(ranks_df, "spike_intervals").select(
        *regions_df.columns, "spike_rank"
    )


def headlines(daily_df: DataFrame, recent_days: int = HEADLINE_DAYS) -> DataFrame:
    """Summarize each region's mean price, peak spread, spike percentage and recent daily cost."""
    latest_date = F.max("settlement_date").over(Window.partitionBy("region_id"))
    flagged_df = daily_df.withColumn(
        "is_recent", F.datediff(latest_date, "settlement_date") < recent_days
    )
    overall_totals = F.struct(*(F.sum(name).alias(name) for name in BAND_METRICS))
    recent_totals = F.struct(
        *(
            F.sum(F.when(F.col("is_recent"), F.col(name))).alias(name)
            for name in BAND_METRICS
        )
    )
    spread = band_price(overall_totals, market.PEAK) - band_price(
        overall_totals, market.OFF_PEAK
    )
    return flagged_df.groupBy("region_id").agg(
        F.max("settlement_date").alias("latest_date"),
        (F.sum("price_sum") / F.sum("intervals")).alias("avg_price_aud_mwh"),
        spread.alias("peak_spread"),
        percentage(F.sum("spikes"), F.sum("intervals")).alias("spike_pct"),
        megawatt_day_cost(recent_totals).alias("cost_per_mw_day_aud"),
    )
