"""Seasonal decomposition of daily prices into trend, annual and weekly components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.models.silver import PRICE

# Two years of data are needed for every season to have a complete trend window.
MIN_DATES = 730
TREND_HALF_WINDOW_DAYS = 182


def decompose_daily_prices(intervals: DataFrame) -> DataFrame:
    """Decompose each region's daily mean price into `trend`, `seasonal`, `weekly` and `remainder`.

    The trend is a centered one-year moving average, defined where the region's history spans the
    window. The seasonal and weekly components are the mean residuals by calendar month and then by
    weekday. Regions with fewer than `MIN_DATES` dates get only their daily prices. Gaps are not
    filled. Each window has one row per date, so its size is bounded by the date range.
    """
    by_region = Window.partitionBy("region_id")
    day = F.unix_date("settlement_date")
    year_window = by_region.orderBy(day).rangeBetween(
        -TREND_HALF_WINDOW_DAYS, TREND_HALF_WINDOW_DAYS
    )
    margin = F.least(day - F.min(day).over(by_region), F.max(day).over(by_region) - day)
    has_trend = (F.count("*").over(by_region) >= MIN_DATES) & (
        margin >= TREND_HALF_WINDOW_DAYS
    )
    month_window = Window.partitionBy("region_id", F.month("settlement_date"))
    weekday_window = Window.partitionBy("region_id", F.weekday("settlement_date"))
    return (
        intervals.groupBy("region_id", "settlement_date")
        .agg(F.avg(PRICE).alias("day_price"))
        .withColumn("trend", F.when(has_trend, F.avg("day_price").over(year_window)))
        .withColumn("seasonal", F.avg(F.expr("day_price - trend")).over(month_window))
        .withColumn(
            "weekly", F.avg(F.expr("day_price - trend - seasonal")).over(weekday_window)
        )
        .withColumn("remainder", F.expr("day_price - trend - seasonal - weekly"))
    )
