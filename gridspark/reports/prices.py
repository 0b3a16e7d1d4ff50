"""Price distribution reports: top prices, duration curves, price bands and intraday profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.numbers import percentage
from gridspark.functions.stamps import is_weekend
from gridspark.functions.tariff import per_interval
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.ranks import aggregate_with_median, rank_values

_REGION_MONTH = ["region_id", "settlement_month"]


def get_top_price_intervals(intervals_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-priced intervals per region and month, breaking ties by earliest time."""
    rank_window = Window.partitionBy(*_REGION_MONTH).orderBy(
        F.desc(PRICE), "settlement_ts"
    )
    rank = F.row_number().over(rank_window).alias("price_rank")
    ranked_df = intervals_df.select(
        *_REGION_MONTH, rank, "settlement_ts", PRICE, DEMAND
    )
    return ranked_df.filter(F.col("price_rank") <= count)


def compute_duration_curves(intervals_df: DataFrame) -> DataFrame:
    """Compute the exact price and demand levels met or exceeded in 1% to 100% of intervals.

    Returns one curve per region, plus an all-regions curve with a null `region_id`.
    """
    unpivoted_df = intervals_df.select(
        F.explode(F.array("region_id", F.lit(None))).alias("region_id"), PRICE, DEMAND
    ).select(
        "region_id", F.posexplode(F.array(PRICE, DEMAND)).alias("measure", "level")
    )
    ranked_df = rank_values(unpivoted_df, ["region_id", "measure"], "level")

    def floor_percent(row_count: Column) -> Column:
        return F.call_function("div", 100 * row_count, "group_rows").cast("int")

    at_or_above = F.col("group_rows") - F.col("rows_below")
    first_pct = floor_percent(at_or_above - F.col("ties")) + 1
    last_pct = floor_percent(at_or_above)
    return (
        ranked_df.filter(first_pct <= last_pct)
        .withColumn("exceeded_pct", F.explode(F.sequence(first_pct, last_pct)))
        .groupBy("region_id", "exceeded_pct")
        .agg(
            F.min_by("level", "measure").alias("price_aud_mwh"),
            F.max_by("level", "measure").alias("demand_mw"),
        )
    )


def compute_band_contribution(intervals_df: DataFrame) -> DataFrame:
    """Break down each region's monthly cost and mean price by negative, normal and spike bands."""
    price = F.col(PRICE)
    band = (
        F.when(price < 0, "negative")
        .when(F.col("is_price_spike"), "spike")
        .otherwise("normal")
    )
    bands_df = intervals_df.groupBy(*_REGION_MONTH, band.alias("price_band")).agg(
        F.count("*").alias("intervals"),
        per_interval(F.sum(price * F.col(DEMAND))).alias("cost_aud"),
        F.sum(price).alias("price_sum"),
    )
    monthly_count = F.sum("intervals").over(Window.partitionBy(*_REGION_MONTH))
    return bands_df.withColumn(
        "price_contribution", F.col("price_sum") / monthly_count
    ).drop("price_sum")


def compute_intraday_profile(intervals_df: DataFrame) -> DataFrame:
    """Summarize price, demand and spike rate by region and hour, for weekdays and weekends."""
    day_type = F.when(is_weekend("settlement_date"), "weekend").otherwise("weekday")
    group_key = ["region_id", "day_type", "hour_of_day"]
    hourly_df = aggregate_with_median(
        intervals_df.withColumn("day_type", day_type),
        group_key,
        PRICE,
        [
            F.avg(PRICE).alias("avg_price_aud_mwh"),
            F.avg(DEMAND).alias("avg_demand_mw"),
            percentage(F.count_if("is_price_spike"), F.count("*")).alias("spike_pct"),
            percentage(F.count_if(F.col(PRICE) < 0), F.count("*")).alias(
                "negative_pct"
            ),
        ],
    )
    return hourly_df.select(
        *group_key,
        F.col("row_count").alias("intervals"),
        "avg_price_aud_mwh",
        F.col("median").alias("median_price_aud_mwh"),
        "avg_demand_mw",
        "spike_pct",
        "negative_pct",
    )
