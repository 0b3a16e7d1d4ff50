"""Lag, lead and rolling windows that avoid sorting a region's entire series in one task.

The input has one row per `region_id` and `settlement_ts`, at second precision. Each operator
partitions time into blocks, which bounds every window by the seconds in a block, and replicates
the few required boundary rows to neighbouring blocks.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspark.functions.stamps import DAY_SECONDS, epoch_seconds, add_seconds

_BLOCKS_PER_PARTITION = 8


def with_bounded_window(
    intervals_df: DataFrame,
    lookback: int,
    lookahead: int,
    build_columns: Callable[[WindowSpec, Column], Mapping[str, Column]],
) -> DataFrame:
    """Add per-region window columns with a bounded `lookback` and `lookahead`, in seconds.

    `build_columns` receives an unordered window that covers at least that range, and the
    timestamp in epoch seconds to order it by. Neither bound may exceed one day.
    """
    if max(lookback, lookahead) > DAY_SECONDS:
        raise ValueError("a window may reach one day at most")
    ts = F.col("settlement_ts")
    target_days = [
        F.to_date(add_seconds(ts, offset))
        for offset in sorted({lookback, 0, -lookahead})
    ]
    return (
        intervals_df.withColumn("_second", epoch_seconds(ts))
        .withColumn("_day", F.explode(F.array_distinct(F.array(*target_days))))
        .withColumns(
            build_columns(Window.partitionBy("region_id", "_day"), F.col("_second"))
        )
        .filter(F.col("_day") == F.to_date(ts))
        # Alias the partition column so a later join or groupBy on region and date avoids a shuffle.
        .withColumn("settlement_date", F.col("_day"))
        .drop("_day", "_second")
    )


def with_lagged_value(
    intervals_df: DataFrame, value_col: str, lag_seconds: int, output_col: str
) -> DataFrame:
    """Add the region's `value_col` from exactly `lag_seconds` earlier, or null if no row exists."""

    def build_lag_column(window: WindowSpec, epoch_ts: Column) -> dict[str, Column]:
        return {
            output_col: F.max(value_col).over(
                window.orderBy(epoch_ts).rangeBetween(-lag_seconds, -lag_seconds)
            )
        }

    return with_bounded_window(intervals_df, lag_seconds, 0, build_lag_column)


def with_next_timestamp(
    intervals_df: DataFrame, timestamps_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the region's next timestamp, regardless of the gap, or null for its last row.

    `timestamps_df` has the same regions and timestamps, with duplicates if that is cheaper to read.
    """
    day = F.to_date("settlement_ts").alias("_day")
    previous_day = F.lag("_day").over(Window.partitionBy("region_id").orderBy("_day"))
    boundary_df = (
        timestamps_df.groupBy("region_id", day)
        .agg(F.min("settlement_ts").alias("settlement_ts"))
        .withColumns({"_day": previous_day, "_borrowed": F.lit(True)})
    )
    day_window = Window.partitionBy("region_id", "_day").orderBy("settlement_ts")
    return (
        intervals_df.select("*", day)
        .unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(output_col, F.lead("settlement_ts").over(day_window))
        .filter(F.col("_borrowed").isNull())
        .drop("_day", "_borrowed")
    )


def with_rolling_aggregates(
    intervals_df: DataFrame,
    window_days: int,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums and maxima over the trailing `window_days`, including the current row.

    A sliding frame would re-aggregate the whole window for every row. With blocks as long as the
    window, each row's window is a prefix of its own block plus a suffix of the previous block.
    Both are cumulative aggregates, so the cost per row is constant.

    Each partition spans several blocks, so only its last block is shuffled twice. All columns are
    shuffled, so drop any that are not needed first. Values must be integers or floating-point
    numbers, and nulls are ignored.
    """
    window_seconds = window_days * DAY_SECONDS
    measures, sum_cols = {**maxima, **sums}, set(sums)
    agg_schema = intervals_df.agg(
        *(
            (F.sum if name in sum_cols else F.max)(expr).alias(name)
            for name, expr in measures.items()
        )
    ).schema

    def aggregate_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_second")
        seconds = table["_second"].to_numpy()
        block_ids = seconds // window_seconds
        split_idx = np.flatnonzero(np.diff(block_ids)) + 1
        start_idx = np.searchsorted(seconds, seconds - window_seconds, side="right")
        for name in agg_schema.names:
            valid_mask = table[name].is_valid().to_numpy()
            if not valid_mask.any():
                continue
            ufunc, fill_value = (
                (np.add, 0) if name in sum_cols else (np.maximum, pc.min(table[name]))
            )
            blocks = np.split(table[name].fill_null(fill_value).to_numpy(), split_idx)
            with np.errstate(over="ignore", invalid="ignore"):
                prefix = np.concatenate([ufunc.accumulate(block) for block in blocks])
                suffix = np.concatenate(
                    [ufunc.accumulate(block[::-1])[::-1] for block in blocks]
                )
                values = np.where(
                    block_ids[start_idx] < block_ids,
                    ufunc(prefix, suffix[start_idx]),
                    prefix,
                )
            valid_counts = np.cumsum(valid_mask)
            column = pa.array(
                values, mask=valid_counts == (valid_counts - valid_mask)[start_idx]
            )
            table = table.set_column(table.schema.get_field_index(name), name, column)
        num_boundary_rows = np.searchsorted(
            block_ids, key[-1].as_py() * _BLOCKS_PER_PARTITION
        )
        return table.slice(num_boundary_rows).drop_columns(["_second", "_stretch"])

    epoch_ts = epoch_seconds(F.col("settlement_ts"))
    partition_cols = ["region_id", "_stretch"]
    partition_ids = [
        F.floor((epoch_ts + offset) / (window_seconds * _BLOCKS_PER_PARTITION))
        for offset in (0, window_seconds)
    ]
    partitioned_df = (
        intervals_df.withColumn(
            "_stretch", F.explode(F.array_distinct(F.array(*partition_ids)))
        )
        .repartition(*partition_cols)
        .withColumns(
            {
                field.name: measures[field.name].cast(field.dataType)
                for field in agg_schema
            }
        )
        .withColumn("_second", epoch_ts)
    )
    output_schema = partitioned_df.drop("_second", "_stretch").schema.toNullable()
    return partitioned_df.groupBy(*partition_cols).applyInArrow(
        aggregate_partition, output_schema
    )


def run_start(
    time_col: str, continues_run: Column, ordered_window: WindowSpec
) -> Column:
    """Return the `time_col` value at the start of each row's run (gaps and islands)."""
    start = F.when(continues_run, None).otherwise(F.col(time_col))
    return F.max(start).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
