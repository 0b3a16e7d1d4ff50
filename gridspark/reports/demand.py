"""Reports on demand and the relationship between price and demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.stamps import HOUR_SECONDS
from gridspark.functions.tariff import per_interval
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.timeseries import with_lagged_value


def summarize_monthly_demand(intervals_df: DataFrame) -> DataFrame:
    """Compute each region's monthly energy, earliest peak, load factor and max hourly ramp-up."""
    demand = F.col(DEMAND)
    peak = F.min(F.struct((-demand).alias("order"), "settlement_ts", PRICE))
    return (
        with_lagged_value(intervals_df, DEMAND, HOUR_SECONDS, "hour_before")
        .groupBy("region_id", "settlement_month")
        .agg(
            per_interval(F.sum(demand)).alias("energy_mwh"),
            F.min(demand).alias("min_demand_mw"),
            F.max(demand).alias("peak_demand_mw"),
            peak["settlement_ts"].alias("peak_at"),
            peak[PRICE].alias("price_at_peak"),
            F.when(F.max(demand) > 0, F.avg(demand) / F.max(demand)).alias(
                "load_factor"
            ),
            F.max(demand - F.col("hour_before")).alias("max_ramp_mw"),
        )
    )


def fit_price_demand_regression(intervals_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on demand per region and band, excluding spikes."""
    demand_varies, price_varies = (
        F.min(name) < F.max(name) for name in (DEMAND, PRICE)
    )
    covariance = F.covar_pop(PRICE, DEMAND)
    slope = F.when(demand_varies, F.try_divide(covariance, F.var_pop(DEMAND)))
    r_squared = F.when(price_varies, slope * F.try_divide(covariance, F.var_pop(PRICE)))
    return (
        intervals_df.filter(~F.col("is_price_spike"))
        .groupBy("region_id", "time_of_use_band")
        .agg(
            F.count("*").alias("intervals"),
            slope.alias("slope"),
            (F.avg(PRICE) - slope * F.avg(DEMAND)).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )
