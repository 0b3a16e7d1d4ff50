"""Spot costs of buyers' flat loads. `daily_df` is the output of `daily.aggregate_daily_totals`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark import market
from gridspark.functions.numbers import is_finite
from gridspark.functions.tariff import per_interval
from gridspark.operators.joins import lookup_join
from gridspark.operators.periods import (
    FIRST_DAY,
    LAST_DAY,
    to_epoch_day,
    with_period_totals,
)
from gridspark.reports.daily import BAND_METRICS, band_price, megawatt_day_cost
from gridspark.storage.scratch import materialize

AT_RISK_PERCENTILE = 95


def estimate_current_cost(plans_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Estimate each plan's cost from trailing band prices as of its region's latest date."""
    # Clamp the lookback to the supported date range to bound the distinct lengths per region.
    lookback_days = F.least(
        F.greatest("trailing_days", F.lit(0)), F.lit(LAST_DAY - FIRST_DAY + 1)
    )
    plans_df = plans_df.withColumn("length", lookback_days)
    join_key = ["region_id", "length"]
    totals_df = materialize(
        _compute_trailing_totals(plans_df.select(*join_key).distinct(), daily_df)
    )
    priced_df = lookup_join(plans_df, totals_df, join_key, "left")

    trailing = F.col("trailing")
    load = F.col("load_mw")
    horizon = F.col("horizon_days")
    day_cost = megawatt_day_cost(trailing)
    cost = F.when(is_finite(day_cost, load) & (horizon >= 1), day_cost * load * horizon)
    return priced_df.select(
        "plan_id",
        "priced_through",
        band_price(trailing, market.PEAK).alias("peak_price"),
        band_price(trailing, market.OFF_PEAK).alias("off_peak_price"),
        cost.alias("est_cost_aud"),
    )


def _compute_trailing_totals(periods_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Total the band metrics over each region's last `length` days using a reverse running sum."""
    region_window = Window.partitionBy("region_id")
    age_days = F.coalesce("length", F.datediff("priced_through", "settlement_date") + 1)
    trailing = F.struct(
        *(F.sum(c).over(region_window.orderBy("age")).alias(c) for c in BAND_METRICS)
    )
    return (
        daily_df.unionByName(periods_df, allowMissingColumns=True)
        .withColumn("priced_through", F.max("settlement_date").over(region_window))
        .withColumn("age", age_days)
        .select("region_id", "length", "priced_through", trailing.alias("trailing"))
        .filter(F.col("length").isNotNull())
    )


def backtest(plans_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compare each plan's quote-date estimate and its offer with realised spot prices."""
    quote_day = to_epoch_day("quoted_on")
    periods = {
        "trailing": (quote_day - F.col("trailing_days"), quote_day),
        "horizon": (quote_day, quote_day + F.col("horizon_days")),
    }
    bands_df = daily_df.select("region_id", "settlement_date", *BAND_METRICS)
    horizon = F.col("horizon")
    interval_count = F.coalesce(
        horizon["peak_rows"] + horizon["off_peak_rows"], F.lit(0)
    )
    realised_price = F.try_divide(
        horizon["peak_sum"] + horizon["off_peak_sum"], interval_count
    )

    def compute_cost(price: Column) -> Column:
        load = F.col("load_mw")
        return F.when(
            is_finite(price, load), price * per_interval(load * interval_count)
        )

    return with_period_totals(plans_df, bands_df, periods).select(
        "plan_id",
        (megawatt_day_cost(F.col("trailing")) / 24).alias("expected_price"),
        interval_count.alias("priced_intervals"),
        realised_price.alias("realised_price"),
        compute_cost(realised_price).alias("spot_cost_aud"),
        compute_cost(F.col("offer_aud_mwh")).alias("offer_cost_aud"),
    )


def compute_cost_at_risk(plans_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the historical mean, p95 and maximum daily cost of each buyer's total load.

    A buyer's plans are netted per region before the join with prices. The holdings are then
    range-partitioned, which keeps a small buyer in one task and spreads a large one across many.
    """
    holdings_df = (
        plans_df.filter(F.col("buyer_id").isNotNull() & is_finite(F.col("load_mw")))
        .groupBy("buyer_id", "region_id")
        .agg(F.sum("load_mw").alias("load_mw"), F.count("*").alias("plans"))
    )
    daily_price = F.struct(
        "settlement_date", (F.col("price_sum") / F.col("intervals")).alias("price")
    )
    # This array and the cost array below are bounded at one element per calendar date.
    price_history_df = materialize(
        daily_df.groupBy("region_id").agg(F.collect_list(daily_price).alias("history"))
    )
    num_partitions = int(plans_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily_costs_df = (
        lookup_join(holdings_df, price_history_df, ["region_id"])
        .repartitionByRange(num_partitions, "buyer_id", "region_id")
        .select(
            "buyer_id",
            "load_mw",
            "plans",
            F.posexplode("history").alias("place", "day"),
        )
        .groupBy("buyer_id", "day.settlement_date")
        .agg(
            F.sum(F.col("load_mw") * 24 * F.col("day.price")).alias("cost"),
            F.sum(F.when(F.col("place") == 0, F.col("plans"))).alias("plans"),
        )
    )
    nearest_rank = F.ceil(AT_RISK_PERCENTILE * F.count("*") / 100).cast("int")
    return daily_costs_df.groupBy("buyer_id").agg(
        F.sum("plans").alias("plans"),
        F.count("*").alias("priced_days"),
        F.avg("cost").alias("mean_day_cost_aud"),
        F.element_at(F.sort_array(F.collect_list("cost")), nearest_rank).alias(
            "p95_day_cost_aud"
        ),
        F.max("cost").alias("worst_day_cost_aud"),
    )
