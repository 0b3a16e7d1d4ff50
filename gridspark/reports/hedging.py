"""Historical value of common spot price hedges: contracts and energy storage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark import market
from gridspark.functions.numbers import exact_sum
from gridspark.functions.stamps import is_weekend
from gridspark.functions.tariff import per_interval
from gridspark.models.silver import PRICE

ROUND_TRIP_EFFICIENCY = 0.85


def compute_contract_settlements(
    intervals_df: DataFrame, strike: float = market.SPIKE_PRICE
) -> DataFrame:
    """Compute base swap, peak swap and cap settlement prices per region and quarter.

    The base swap covers all intervals, and the peak swap covers the weekday peak band. The cap
    pays the excess of the price over the strike; `cap_price` is its break-even premium per MWh.
    """
    quarter = F.trunc("settlement_date", "quarter").alias("quarter_start")
    is_weekday_peak = (F.col("time_of_use_band") == market.PEAK) & ~is_weekend(
        "settlement_date"
    )
    excess = F.greatest(F.col(PRICE) - strike, F.lit(0.0))
    return intervals_df.groupBy("region_id", quarter).agg(
        F.count("*").alias("intervals"),
        F.avg(PRICE).alias("base_price"),
        F.avg(F.when(is_weekday_peak, F.col(PRICE))).alias("peak_price"),
        F.avg(excess).alias("cap_price"),
        per_interval(F.sum(excess)).alias("cap_payout_aud_per_mw"),
    )


def compute_storage_arbitrage(
    intervals_df: DataFrame, efficiency: float = ROUND_TRIP_EFFICIENCY
) -> DataFrame:
    """Find the most profitable hours to charge and later discharge 1 MWh per region and date.

    The margin is discharge revenue after round-trip losses minus the charging cost, at hourly mean
    prices. Dates with no profitable trade are excluded, and ties resolve to the earliest hour.
    """
    day_key = ["region_id", "settlement_date"]
    # Use an exact sum so that hours with identical prices tie regardless of row order.
    avg_price = exact_sum(F.col(PRICE)) / F.count("*")
    hourly_df = intervals_df.groupBy(*day_key, F.col("hour_of_day").alias("hour")).agg(
        avg_price.alias("price")
    )
    preceding_window = (
        Window.partitionBy(*day_key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*day_key).orderBy(
        F.desc("margin_aud"), "discharge_hour"
    )
    return (
        hourly_df.withColumn(
            "cheapest", F.min(F.struct("price", "hour")).over(preceding_window)
        )
        .select(
            *day_key,
            F.col("cheapest.hour").alias("charge_hour"),
            F.col("cheapest.price").alias("charge_price"),
            F.col("hour").alias("discharge_hour"),
            F.col("price").alias("discharge_price"),
            (efficiency * F.col("price") - F.col("cheapest.price")).alias("margin_aud"),
        )
        .filter(F.col("margin_aud") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )
