"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.joins import lookup_join, null_safe_join
from gridspark.settings import default_setting
from gridspark.storage.scratch import materialize

# Groups up to this size get their median in the same pass as their other aggregates.
SMALL_GROUP_ROWS = 10_000

# To build quantile sketches a task sorts all its input rows, at many times their Parquet size.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 16 * 1024 * 1024


def rank_values(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct values within each group in ascending order.

    The result contains the key, the value, `ties` (rows with that value), `rows_below` and
    `group_rows`. Equal values are counted map-side, and the counts are evenly range-partitioned.
    Each task ranks only its own partition, offset by the row count of the preceding partitions.
    """
    counts_df = df.groupBy(*key_cols, value_col).agg(F.count("*").alias("ties"))
    partitioned_df = materialize(
        counts_df.repartitionByRange(*key_cols, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*key_cols)
    offsets_df = (
        partitioned_df.groupBy(*key_cols, "_range")
        .agg(F.sum("ties").alias("size"))
        .select(
            *key_cols,
            "_range",
            (F.sum("size").over(group_window.orderBy("_range")) - F.col("size")).alias(
                "ties"
            ),
            F.sum("size").over(group_window).alias("group_rows"),
        )
    )
    # Offset rows have a null value, so they sort first and carry the preceding partitions' total.
    running_window = (
        Window.partitionBy(*key_cols, "_range")
        .orderBy(F.asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *key_cols,
            value_col,
            "ties",
            (F.sum("ties").over(running_window) - F.col("ties")).alias("rows_below"),
            F.max("group_rows").over(running_window).alias("group_rows"),
        )
        .filter(F.col(value_col).isNotNull())
    )


def aggregate_with_median(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column],
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute `aggregates`, `row_count` and the exact `median` of a non-null column per group.

    Spark's built-in median collects all of a group's distinct values in one task. This uses a
    bounded-size quantile sketch instead. For small groups the error is under half a rank, so the
    sketch returns the two middle values exactly. For large groups it gives narrow bounds around
    them. The input is rescanned for a distributed ranking only if there are large groups.

    The sketch pass reads files in small splits, unless the session configures a split size.
    """
    accuracy = 2 * small_group_rows + 100
    upper_mid = 0.5 + 0.25 / small_group_rows
    margin = 10 / accuracy
    quantiles = F.percentile_approx(
        value_col, [0.5 - margin, 0.5, upper_mid, 0.5 + margin], accuracy
    )
    summaries_df = df.groupBy(*key_cols).agg(
        *aggregates,
        F.count("*").alias("row_count"),
        _midpoint(quantiles[1], quantiles[2]).alias("median"),
        quantiles[0].alias("_floor"),
        quantiles[3].alias("_ceiling"),
    )
    with default_setting(df.sparkSession, SPLIT_SETTING, SPLIT_BYTES):
        groups_df = materialize(summaries_df)
    is_large = F.col("row_count") > small_group_rows
    bounds_df = groups_df.filter(is_large).select(*key_cols, "_floor", "_ceiling")
    groups_df = groups_df.drop("_floor", "_ceiling")
    if bounds_df.isEmpty():
        return groups_df

    # Clamping to the bounds preserves the median and leaves few distinct values to rank.
    clamped = F.least(F.greatest(value_col, "_floor"), "_ceiling")
    clamped_df = lookup_join(df, bounds_df, key_cols).withColumn(value_col, clamped)
    medians_df = _ranked_median(clamped_df, key_cols, value_col)
    large_df = null_safe_join(
        groups_df.filter(is_large).drop("median"), medians_df, key_cols, "inner"
    )
    return groups_df.filter(~is_large).unionByName(materialize(large_df))


def _ranked_median(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    rows_below = F.col("rows_below")
    group_size = F.col("group_rows")
    is_middle = (2 * rows_below <= group_size) & (
        2 * (rows_below + F.col("ties")) >= group_size
    )
    middle_df = rank_values(df, key_cols, value_col).filter(is_middle)
    return middle_df.groupBy(*key_cols).agg(
        _midpoint(F.min(value_col), F.max(value_col)).alias("median")
    )


def _midpoint(low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise((low + high) / 2)
