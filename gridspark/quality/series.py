"""Monitors for duplicate intervals, gaps and incomplete days in the five-minute time series.

Each takes the output of `silver.drop_null_keys`, before deduplication.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.stamps import DAY_SECONDS, epoch_seconds, from_epoch_seconds
from gridspark.market import INTERVAL_SECONDS, INTERVALS_PER_DAY
from gridspark.models.silver import DEMAND, PRICE
from gridspark.operators.crowding import SKEW_THRESHOLD_ROWS, split_skewed_groups

_DAY_KEY = ["region_id", "settlement_date"]
_WORD_BITS = 64


def find_duplicate_intervals(
    silver_df: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Find duplicate intervals and flag those with conflicting price or demand values.

    Most intervals are unique, so partial aggregation before the shuffle would only widen the rows.
    Each region-day is therefore shuffled once without pre-aggregation, unless it has more than
    `skew_threshold` rows.
    """
    regular_df, skewed_df = split_skewed_groups(silver_df, _DAY_KEY, skew_threshold)
    row_count = F.count("*").over(Window.partitionBy(*_DAY_KEY, "settlement_ts"))
    duplicates_df = (
        regular_df.repartition(*_DAY_KEY)
        .withColumn("held", row_count)
        .filter("held > 1")
    )
    return _aggregate_duplicates(duplicates_df).union(_aggregate_duplicates(skewed_df))


def _aggregate_duplicates(df: DataFrame) -> DataFrame:
    is_conflict = (F.min(PRICE) < F.max(PRICE)) | (F.min(DEMAND) < F.max(DEMAND))
    intervals_df = df.groupBy(*_DAY_KEY, "settlement_ts").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("ingested_at").alias("n_downloads"),
        is_conflict.alias("is_conflict"),
    )
    return intervals_df.filter(F.col("n_records") > 1).drop("settlement_date")


def interval_gaps(silver_df: DataFrame) -> DataFrame:
    """Find consecutive timestamps in each region that are more than one interval apart.

    Intraday gaps are found in each date's set of epoch seconds, which has at most 86,400 elements.
    Only each date's first and last timestamps and its gaps are passed to the per-region window.
    """
    daily_df = silver_df.groupBy("region_id", "settlement_date").agg(
        F.sort_array(F.collect_set(epoch_seconds(F.col("settlement_ts")))).alias(
            "stamps"
        )
    )
    timestamps = F.col("stamps")
    adjacent_pairs = F.zip_with(
        timestamps, F.slice(timestamps, 2, F.size(timestamps)), _make_range
    )
    daily_gaps_df = daily_df.select(
        "region_id",
        F.array_min(timestamps).alias("first"),
        F.array_max(timestamps).alias("last"),
        F.filter(
            adjacent_pairs, lambda pair: _range_length(pair) > INTERVAL_SECONDS
        ).alias("gaps"),
    )
    prev_end = F.lag("last").over(Window.partitionBy("region_id").orderBy("first"))
    gap = F.col("gap")
    return (
        daily_gaps_df.withColumn(
            "gaps", F.array_append("gaps", _make_range(prev_end, F.col("first")))
        )
        .select("region_id", F.explode("gaps").alias("gap"))
        .filter(_range_length(gap) > INTERVAL_SECONDS)
        .select(
            "region_id",
            from_epoch_seconds(gap["start"]).alias("gap_after"),
            from_epoch_seconds(gap["end"]).alias("resumes_at"),
            (F.ceil(_range_length(gap) / INTERVAL_SECONDS) - 1).alias(
                "missing_intervals"
            ),
        )
    )


def _make_range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _range_length(time_range: Column) -> Column:
    return time_range["end"] - time_range["start"]


def daily_completeness(silver_df: DataFrame) -> DataFrame:
    """Compute present, missing, duplicate and off-grid counts for each date in a region's history.

    Each date's interval slots are tracked in a five-word bitmap, which avoids the shuffle of a
    distinct count.
    """
    second_of_day = F.pmod(epoch_seconds(F.col("settlement_ts")), DAY_SECONDS)
    slot = F.col("slot")
    slots_df = silver_df.withColumn(
        "slot",
        F.when(
            second_of_day % INTERVAL_SECONDS == 0,
            (second_of_day / INTERVAL_SECONDS).cast("int"),
        ),
    )
    slot_mask = F.expr(f"shiftleft(1L, slot % {_WORD_BITS})")
    bitmap_words = [
        F.bit_or(
            F.when(slot.between(start, start + _WORD_BITS - 1), slot_mask).otherwise(0)
        )
        for start in range(0, INTERVALS_PER_DAY, _WORD_BITS)
    ]
    present_count = reduce(add, map(F.bit_count, bitmap_words)).cast("long")
    daily_df = slots_df.groupBy("region_id", "settlement_date").agg(
        present_count.alias("present"),
        (F.count(slot) - present_count).alias("repeated"),
        F.count_if(slot.isNull()).alias("off_grid"),
    )

    # Build a date spine by expanding each date to cover any missing dates before the next one.
    date_window = Window.partitionBy("region_id").orderBy("settlement_date")
    days_to_next = F.datediff(
        F.lead("settlement_date").over(date_window), "settlement_date"
    )
    date_spine_df = daily_df.withColumn(
        "span", F.coalesce(days_to_next, F.lit(1))
    ).withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))

    def zero_fill(column: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(column)).otherwise(0)

    return date_spine_df.select(
        "region_id",
        F.date_add("settlement_date", "offset").alias("settlement_date"),
        zero_fill("present").alias("present_intervals"),
        (INTERVALS_PER_DAY - zero_fill("present")).alias("missing_intervals"),
        zero_fill("repeated").alias("repeated_rows"),
        zero_fill("off_grid").alias("off_grid_rows"),
        (zero_fill("present") == INTERVALS_PER_DAY).alias("is_complete"),
    )
