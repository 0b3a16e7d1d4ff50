"""Sum daily measures over per-row date ranges, using prefix sums instead of a range join."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.joins import LookupTable
from gridspark.storage.scratch import materialize

# The minimum and maximum supported dates, as epoch days.
FIRST_DAY, LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))
# Daily values below this magnitude are summed as decimals. Overflow values are summed separately.
_DECIMAL_LIMIT = 1e15


def to_epoch_day(date_col: Column | str) -> Column:
    """Return days since the Unix epoch as a long, so adding a 32-bit day offset cannot overflow."""
    return F.unix_date(date_col).cast("long")


def with_period_totals(
    df: DataFrame, daily_df: DataFrame, periods: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Add one struct column per period with the totals of the daily measures for the row's region.

    `daily_df` has one row per `region_id` and `settlement_date`; its other columns are the
    measures. Each period is a half-open range [start, end) of epoch days (see `to_epoch_day`).
    Its struct is null if the range is empty or either bound is null.

    Each total is the difference of two prefix sums, so the cost per row is independent of period
    length. Prefix sums are computed only for distinct bounds, at most one per calendar date.
    Values of magnitude `_DECIMAL_LIMIT` or more are excluded from the prefix sums and added only
    to the periods that contain them.
    """
    measure_types = {
        n: dtype
        for n, dtype in daily_df.dtypes
        if n not in ("region_id", "settlement_date")
    }
    bounds = {
        f"_{name}_{side}": F.least(
            F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY + 1)
        )
        for name, period in periods.items()
        for side, day in zip(("start", "end"), period)
    }
    bounds_df = df.select(
        "region_id", F.explode(F.array(*bounds.values())).alias("_day")
    )
    prefix_sums = LookupTable(
        materialize(_compute_prefix_sums(bounds_df, daily_df, measure_types)),
        ["region_id", "_day"],
    )
    for name, day in bounds.items():
        df = prefix_sums.join(df.withColumn("_day", day), "left").withColumnRenamed(
            "before", name
        )

    def build_totals(start: Column, end: Column) -> Column:
        overflow_days = F.slice(
            end["_outsized"], F.size(start["_outsized"]) + 1, F.size(end["_outsized"])
        )

        def sum_measure(name: str) -> Column:
            overflow_sum = F.aggregate(
                overflow_days[name], F.lit(0.0), lambda acc, x: acc + x
            )
            prefix_diff = (end[name] - start[name]).cast("double")
            return (prefix_diff + overflow_sum).cast(measure_types[name]).alias(name)

        return F.struct(*map(sum_measure, measure_types))

    return df.withColumns(
        {
            name: F.when(
                start < end,
                build_totals(F.col(f"_{name}_start"), F.col(f"_{name}_end")),
            )
            for name, (start, end) in periods.items()
        }
    ).drop("_day", *bounds)


def _compute_prefix_sums(
    bounds_df: DataFrame, daily_df: DataFrame, measure_types: Mapping[str, str]
) -> DataFrame:
    timeline_df = (
        daily_df.withColumn("_day", to_epoch_day("settlement_date"))
        .unionByName(
            bounds_df.withColumn("is_wanted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("region_id", "_day")
        .agg(
            F.max("is_wanted").alias("is_wanted"),
            *(F.sum(name).alias(name) for name in measure_types),
        )
    )
    preceding_window = (
        Window.partitionBy("region_id")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_overflow(name: str) -> Column:
        return F.abs(name) >= _DECIMAL_LIMIT

    def build_prefix_sum(name: str) -> Column:
        # Decimals subtract without precision loss, however much history precedes the period.
        decimal_value = F.when(~is_overflow(name), F.col(name)).cast("decimal(27,12)")
        return F.coalesce(F.sum(decimal_value).over(preceding_window), F.lit(0)).alias(
            name
        )

    overflow_cols = [
        F.when(is_overflow(n), F.col(n)).otherwise(0.0).alias(n) for n in measure_types
    ]
    overflow_day = F.when(
        reduce(or_, map(is_overflow, measure_types)), F.struct(*overflow_cols)
    )
    overflow_days = (
        F.collect_list(overflow_day).over(preceding_window).alias("_outsized")
    )
    totals_df = timeline_df.withColumn(
        "before", F.struct(*map(build_prefix_sum, measure_types), overflow_days)
    )
    return totals_df.filter("is_wanted").select("region_id", "_day", "before")
