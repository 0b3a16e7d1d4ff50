"""Reconciliations between different sources or variants of the same data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.stamps import ceil_timestamp
from gridspark.functions.tariff import per_interval
from gridspark.market import TRADING_PERIOD_SECONDS
from gridspark.models import fact
from gridspark.models.silver import DEMAND, INTERVAL_KEY, PRICE, current
from gridspark.operators.joins import lookup_join
from gridspark.storage.scratch import materialize


def reconcile_fact_variants(silver_df: DataFrame) -> DataFrame:
    """Report how often and by how much the serving and checked facts differ for each measure.

    Both variants are derived row by row from the same daily totals, so no join is needed.
    """
    totals_df = fact.daily_totals(silver_df.filter(F.col("settlement_ts").isNotNull()))
    checked = fact.checked_measures()
    serving = fact.serving_measures()
    diffs_df = totals_df.select(
        *(
            F.abs(checked[name] - serving[name]).cast("double").alias(name)
            for name in checked
        )
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("compared_rows"),
            F.count_if(F.col(name) != 0).alias("differing_rows"),
            F.max(name).alias("max_abs_difference"),
        )
        for name in checked
    ]
    return diffs_df.agg(F.array(*summaries).alias("measures")).select(
        F.inline("measures")
    )


def compute_trading_basis(intervals_df: DataFrame, trading_df: DataFrame) -> DataFrame:
    """Summarize the basis (half-hourly price minus mean five-minute price) per region and date.

    Both inputs must have one row per region and timestamp. A trading period excludes its start and
    includes its end. Trading timestamps that are not aligned to a half hour are ignored.
    """
    period_end = ceil_timestamp(F.col("settlement_ts"), TRADING_PERIOD_SECONDS)
    dispatch_df = intervals_df.groupBy(
        "region_id", period_end.alias("settlement_ts")
    ).agg(F.avg(PRICE).alias("dispatch_price"))
    basis = F.col(PRICE) - F.col("dispatch_price")
    return (
        trading_df.filter(F.col("settlement_ts") == period_end)
        .join(dispatch_df, INTERVAL_KEY, "left")
        .groupBy("region_id", "settlement_date")
        .agg(
            F.count("*").alias("half_hours"),
            F.count(basis).alias("matched_half_hours"),
            F.avg(basis).alias("mean_basis"),
            F.avg(F.abs(basis)).alias("mean_abs_basis"),
            F.max(F.abs(basis)).alias("max_abs_basis"),
        )
    )


def reconcile_live_with_archive(
    silver_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Compare live messages with the archive files for each region and date that has live data.

    `messages_df` must have one row per region and timestamp. `silver_df` is the output of
    `silver.drop_null_keys` and is deduplicated only for those dates. `cost_difference_aud` is the
    live cost minus the archive cost over the intervals present in both.
    """
    day_key = ["region_id", F.to_date("settlement_ts").alias("settlement_date")]
    messages_df = materialize(messages_df.select(*INTERVAL_KEY, PRICE, DEMAND))
    live_days_df = materialize(messages_df.select(*day_key).distinct())
    intervals_df = current(
        lookup_join(silver_df, live_days_df, live_days_df.columns, "left_semi")
    )

    def nest_measures(df: DataFrame, name: str) -> DataFrame:
        return df.select(*INTERVAL_KEY, F.struct(PRICE, DEMAND).alias(name))

    live, archive = F.col("live"), F.col("filed")
    hourly_cost_diff = live[PRICE] * live[DEMAND] - archive[PRICE] * archive[DEMAND]
    return (
        nest_measures(messages_df, "live")
        .join(nest_measures(intervals_df, "filed"), INTERVAL_KEY, "full")
        .groupBy(*day_key)
        .agg(
            F.count(live).alias("live_intervals"),
            F.count_if(archive.isNull()).alias("only_live"),
            F.count_if(live.isNull()).alias("only_archive"),
            F.count_if(live != archive).alias("differing"),
            per_interval(F.sum(hourly_cost_diff)).alias("cost_difference_aud"),
        )
    )
