"""Daily fact table of price, demand, spikes and market cost per region and time-of-use band.

There are two variants with the same schema. `energy_cost` is the validated one, and reports the
band's total cost. `interval_mean_cost` feeds the serving database: it reports the cost of one
average interval, and applies half-even rounding once, at the end.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.numbers import (
    exact_sum,
    percentage,
    round_half_away,
    round_half_even,
)
from gridspark.functions.tariff import per_interval
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.ranks import aggregate_with_median

NAME = "fct_energy_cost"
MEDIAN_COLUMN = "median_price_aud_mwh"
SERIES_KEY = ["region_id", "time_of_use_band"]
GROUP_COLUMNS = ["region_id", "settlement_date", "settlement_month", "time_of_use_band"]
SCHEMA = (
    "region_id string, settlement_date date, settlement_month date, time_of_use_band string, "
    "avg_price_aud_mwh double, min_price_aud_mwh double, max_price_aud_mwh double, "
    "median_price_aud_mwh double, avg_demand_mw double, peak_demand_mw double, "
    "spike_intervals bigint, total_intervals bigint, est_market_cost_aud double, "
    "spike_pct double, price_change_dod double"
)

_DAILY_KEY = ["region_id", "settlement_date", "time_of_use_band"]
# Maps each price and demand measure to its unrounded source column in `daily_totals`.
_MEASURE_SOURCE_COLUMNS = {
    "avg_price_aud_mwh": "mean_price",
    "min_price_aud_mwh": "low_price",
    "max_price_aud_mwh": "high_price",
    MEDIAN_COLUMN: "median",
    "avg_demand_mw": "mean_demand",
    "peak_demand_mw": "high_demand",
}


def energy_cost(silver_df: DataFrame) -> DataFrame:
    """Build the validated fact. Duplicate rows are counted, and null regions and dates form groups."""
    return _select_fact_columns(daily_totals(silver_df), checked_measures())


def energy_cost_columns(silver_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the given columns of `energy_cost`. Others are computed only if the median is requested."""
    if MEDIAN_COLUMN in columns:
        return energy_cost(silver_df).select(*columns)
    totals_df = silver_df.groupBy(*_DAILY_KEY).agg(
        *_aggregates(), F.count("*").alias("row_count")
    )
    measures = {
        name: expr for name, expr in checked_measures().items() if name in columns
    }
    return _select_fact_columns(_with_month(totals_df), measures).select(*columns)


def interval_mean_cost(silver_df: DataFrame) -> DataFrame:
    """Build the serving fact, excluding rows with a null settlement timestamp."""
    return to_serving_fact(
        daily_totals(silver_df.filter(F.col("settlement_ts").isNotNull()))
    )


def to_serving_fact(totals_df: DataFrame) -> DataFrame:
    """Build `interval_mean_cost` from precomputed `daily_totals`."""
    return _select_fact_columns(
        totals_df.filter(F.col("settlement_date").isNotNull()), serving_measures()
    )


def daily_totals(silver_df: DataFrame) -> DataFrame:
    """Compute the unrounded daily aggregates for both fact variants in one pass over silver."""
    return _with_month(
        aggregate_with_median(silver_df, _DAILY_KEY, PRICE, _aggregates())
    )


def checked_measures() -> dict[str, Column]:
    """Return the measures of `energy_cost` as expressions over `daily_totals`."""
    base_measures = {
        name: round_half_away(F.col(source))
        for name, source in _MEASURE_SOURCE_COLUMNS.items()
    }
    mean_price = base_measures["avg_price_aud_mwh"]
    return {
        **base_measures,
        "spike_intervals": F.col("spikes"),
        "total_intervals": F.col("row_count"),
        "est_market_cost_aud": round_half_away(per_interval(F.col("hourly_cost")), 0),
        "spike_pct": round_half_away(percentage(F.col("spikes"), F.col("row_count"))),
        "price_change_dod": round_half_away(mean_price - lag_by_date(mean_price)),
    }


def serving_measures() -> dict[str, Column]:
    """Return the measures of `interval_mean_cost` as expressions over `daily_totals`."""
    mean_price = F.col("mean_price")
    return {
        **{
            name: round_half_even(F.col(source))
            for name, source in _MEASURE_SOURCE_COLUMNS.items()
        },
        "spike_intervals": F.col("spikes"),
        "total_intervals": F.col("row_count"),
        "est_market_cost_aud": round_half_even(
            per_interval(mean_price * F.col("mean_demand"))
        ),
        "spike_pct": round_half_even(F.col("spikes") / F.col("row_count") * 100),
        "price_change_dod": round_half_even(mean_price - lag_by_date(mean_price)),
    }


def lag_by_date(value: Column) -> Column:
    """Return the value on the previous available date for the region and band. Null dates sort last.

    Each window partition has one row per date, so its size is bounded by the date range.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.asc_nulls_last("settlement_date")
    )
    return F.lag(value).over(window)


def _aggregates() -> list[Column]:
    price = F.col(PRICE)
    demand = F.col(DEMAND)
    row_count = F.count("*")
    return [
        (exact_sum(price) / row_count).alias("mean_price"),
        F.min(price).alias("low_price"),
        F.max(price).alias("high_price"),
        (exact_sum(demand) / row_count).alias("mean_demand"),
        F.max(demand).alias("high_demand"),
        F.count_if("is_price_spike").alias("spikes"),
        exact_sum(price, demand).alias("hourly_cost"),
    ]


def _with_month(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("settlement_month", F.trunc("settlement_date", "month"))


def _select_fact_columns(
    totals_df: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    return totals_df.select(
        *GROUP_COLUMNS, *(expr.alias(name) for name, expr in measures.items())
    )
