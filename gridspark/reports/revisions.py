"""Revisions from later downloads: price version history and daily restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.tariff import is_spike, per_interval
from gridspark.models.silver import DEMAND, INTERVAL_KEY, PRICE
from gridspark.operators.joins import lookup_join
from gridspark.storage.scratch import materialize

# The number of downloads per interval is unbounded, so its history is partitioned by download
# hour. The hour is a prefix of the timestamp string, so it preserves the sort order.
_INTERVAL_HOUR_KEY = [*INTERVAL_KEY, "download_hour"]


def price_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each revised price, with validity based on download time.

    If a download has several rows for an interval, the highest price is used. A new version starts
    whenever the price differs from the previous download, even if it reverts to an earlier value.
    """
    changes = materialize(_find_hourly_price_changes(df))
    row_num = F.col("place")
    repeat_count = F.col("repeats")
    return (
        changes.join(_compute_cross_hour_context(changes), _INTERVAL_HOUR_KEY)
        .filter(row_num > repeat_count)
        .select(
            *INTERVAL_KEY,
            (F.col("versions_before") + row_num - repeat_count)
            .cast("int")
            .alias("version_no"),
            PRICE,
            F.col("ingested_at").alias("valid_from"),
            F.coalesce("next_change", "next_hour_change").alias("valid_to"),
        )
    )


def _find_hourly_price_changes(df: DataFrame) -> DataFrame:
    """For revised intervals, return each hour's first download and any that change the price."""
    variation = df.groupBy(*INTERVAL_KEY).agg(
        (F.min(PRICE) < F.max(PRICE)).alias("varies")
    )
    candidate_keys = materialize(variation.filter("varies").select(*INTERVAL_KEY))
    hour_window = Window.partitionBy(*_INTERVAL_HOUR_KEY).orderBy("ingested_at")
    return (
        lookup_join(df, candidate_keys, INTERVAL_KEY, "left_semi")
        .groupBy(*INTERVAL_KEY, "ingested_at")
        .agg(F.max(PRICE).alias(PRICE))
        .withColumn(
            "download_hour", F.substring("ingested_at", 1, len("yyyy-mm-ddThh"))
        )
        .withColumn("previous_price", F.lag(PRICE).over(hour_window))
        .filter(~F.col(PRICE).eqNullSafe(F.col("previous_price")))
        .withColumn("place", F.row_number().over(hour_window))
        .withColumn("next_change", F.lead("ingested_at").over(hour_window))
    )


def _compute_cross_hour_context(changes: DataFrame) -> DataFrame:
    """Compute each hour's version offset and the time of the next change in a later hour.

    `repeats` is 1 if the hour's first price equals the previous hour's last price.
    """
    is_first = F.col("place") == 1
    hourly = changes.groupBy(*_INTERVAL_HOUR_KEY).agg(
        F.count("*").alias("entries"),
        F.min_by(PRICE, "place").alias("opening_price"),
        F.max_by(PRICE, "place").alias("closing_price"),
        F.min("ingested_at").alias("opened_at"),
        F.max(F.when(is_first, F.col("next_change"))).alias("changed_at"),
    )
    window = Window.partitionBy(*INTERVAL_KEY)
    ordered_window = window.orderBy("download_hour")
    later_hours = window.orderBy(F.desc("download_hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_repeat = F.col("opening_price").eqNullSafe(
        F.lag("closing_price").over(ordered_window)
    )
    version_count = F.col("entries") - F.col("repeats")
    first_change = F.when(F.col("repeats") == 1, F.col("changed_at")).otherwise(
        F.col("opened_at")
    )
    return (
        hourly.withColumn("repeats", is_repeat.cast("int"))
        .withColumn(
            "versions_before", F.sum(version_count).over(ordered_window) - version_count
        )
        .withColumn("next_hour_change", F.min(first_change).over(later_hours))
        .withColumn("all_versions", F.sum(version_count).over(window))
        .filter(F.col("all_versions") > 1)
    )


def compute_restatements(df: DataFrame) -> DataFrame:
    """Compare original and current cost and spike counts for each revised region and date."""
    price, demand = F.col(PRICE), F.col(DEMAND)
    # Ties within a download resolve to the highest values, so negate them when taking the minimum.
    earliest = F.min(
        F.struct("ingested_at", (-price).alias(PRICE), (-demand).alias(DEMAND))
    )
    latest = F.max(F.struct("ingested_at", PRICE, DEMAND))
    versions = df.groupBy(*INTERVAL_KEY).agg(
        F.struct(
            (-earliest[PRICE]).alias(PRICE), (-earliest[DEMAND]).alias(DEMAND)
        ).alias("was"),
        latest.dropFields("ingested_at").alias("now"),
    )
    original, current = F.col("was"), F.col("now")

    def sum_cost(version: Column) -> Column:
        return per_interval(F.sum(version[PRICE] * version[DEMAND]))

    daily = versions.groupBy(
        "region_id", F.to_date("settlement_ts").alias("settlement_date")
    ).agg(
        F.count("*").alias("intervals"),
        F.count_if(original != current).alias("revised_intervals"),
        sum_cost(original).alias("first_cost_aud"),
        sum_cost(current).alias("current_cost_aud"),
        F.count_if(is_spike(original[PRICE])).alias("first_spikes"),
        F.count_if(is_spike(current[PRICE])).alias("current_spikes"),
    )
    return daily.filter(F.col("revised_intervals") > 0)
