"""Day-ahead hourly forecasts, evaluated on a holdout of each region's latest dates.

The baseline is the region's rolling mean for that hour, adjusted for weekday or weekend effects
and the previous day's deviation. Normalizing by each region's scale lets one regression cover all
regions, even those with little history. Features only use observations before the forecast date.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.forecasting.training import fit_linear, is_held_out
from gridspark.functions.stamps import at_hour, is_weekend
from gridspark.market import SPIKE_PRICE
from gridspark.models.silver import DEMAND, PRICE
from gridspark.storage.scratch import materialize

LOOKBACK_DAYS = 28
# Decay time constant, in hours, for the effect of the previous evening's last reading.
_EVENING_DECAY_HOURS = 4
# Clip scaled values to this magnitude so that a single outlier cannot dominate the fit.
_FEATURE_CLIP_LIMIT = 3.0

_DAY_KEY = ["region_id", "settlement_date"]


def demand_forecast(intervals: DataFrame) -> DataFrame:
    """Return the actual, naive and forecast mean demand for each holdout hour."""
    renames = {"actual": "actual_mw", "naive": "naive_mw", "forecast": "forecast_mw"}
    return forecast_hourly(intervals, F.col(DEMAND)).withColumnsRenamed(renames)


def price_forecast(intervals: DataFrame) -> DataFrame:
    """Return the actual, naive and forecast mean price for each holdout hour.

    Prices are capped at the spike threshold because spikes are modeled separately.
    """
    renames = {
        "actual": "actual_price",
        "naive": "naive_price",
        "forecast": "forecast_price",
    }
    capped_price = F.least(PRICE, F.lit(float(SPIKE_PRICE)))
    return forecast_hourly(intervals, capped_price).withColumnsRenamed(renames)


def forecast_hourly(intervals: DataFrame, target: Column) -> DataFrame:
    """Train on earlier dates and forecast the hourly mean of `target` for the holdout dates.

    `naive` is the benchmark forecast: the value 24 hours earlier. Hours without one are excluded.
    """
    hourly_df = intervals.groupBy(*_DAY_KEY, "hour_of_day").agg(
        F.avg(target).alias("actual")
    )
    hourly_df = materialize(_with_hourly_history(hourly_df))
    examples = materialize(
        hourly_df.filter(F.col("naive").isNotNull()).join(
            _build_daily_features(hourly_df), _DAY_KEY
        )
    )

    baseline = F.col("usual")
    train_df = examples.filter(~F.col("held_out")).withColumn(
        "label", _scale_deviation(F.col("actual") - baseline)
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, fitIntercept=True)
    correction = fit_linear(regression, train_df, _build_features())
    return examples.filter("held_out").select(
        "region_id",
        at_hour("settlement_date", F.col("hour_of_day")).alias("hour_start"),
        "actual",
        "naive",
        (baseline + correction * F.col("yesterday.scale")).alias("forecast"),
    )


def _with_hourly_history(hourly_df: DataFrame) -> DataFrame:
    """Add lag and rolling-mean features by region and hour. The window has one row per date."""
    hour_window = Window.partitionBy("region_id", "hour_of_day").orderBy("day")
    lookback_window = hour_window.rangeBetween(-LOOKBACK_DAYS, -1)
    actual = F.col("actual")
    weekend = is_weekend("settlement_date")
    weekend_mean, weekday_mean = (
        F.avg(F.when(cond, actual)).over(lookback_window)
        for cond in (weekend, ~weekend)
    )
    return hourly_df.withColumn("day", F.unix_date("settlement_date")).withColumns(
        {
            "naive": F.max(actual).over(hour_window.rangeBetween(-1, -1)),
            "usual": F.avg(actual).over(lookback_window),
            "usual_on_like_days": F.when(weekend, weekend_mean).otherwise(weekday_mean),
            "weekend_share": F.avg(weekend.cast("int")).over(lookback_window),
            "profile": F.avg(actual).over(
                hour_window.rangeBetween(1 - LOOKBACK_DAYS, 0)
            ),
        }
    )


def _build_daily_features(hourly_df: DataFrame) -> DataFrame:
    """Return each date's holdout flag and the previous date's deviations from its profile."""
    actual = F.col("actual")
    profile = F.col("profile")
    summary = F.struct(
        F.greatest(F.avg(F.abs(profile)), F.lit(1.0)).alias("scale"),
        (F.try_divide(F.sum(actual * profile), F.sum(profile * profile)) - 1).alias(
            "lift"
        ),
        F.max_by(actual - profile, "hour_of_day").alias("closing_gap"),
        F.max_by(F.try_divide(actual, profile) - 1, "hour_of_day").alias(
            "closing_lift"
        ),
    )
    date_window = Window.partitionBy("region_id").orderBy("settlement_date")
    return (
        hourly_df.groupBy(*_DAY_KEY)
        .agg(summary.alias("summary"))
        .select(
            *_DAY_KEY,
            is_held_out().alias("held_out"),
            F.lag("summary").over(date_window).alias("yesterday"),
        )
    )


def _build_features() -> list[Column]:
    baseline = F.col("usual")
    yesterday = F.col("yesterday")

    def weekend_effect(day: Column) -> Column:
        return (is_weekend(day).cast("int") - F.col("weekend_share")) * baseline

    deviations = [
        F.col("naive") - baseline,
        F.col("usual_on_like_days") - baseline,
        yesterday["lift"] * baseline,
        _clamp(yesterday["closing_lift"], 0.5) * baseline,
        yesterday["closing_gap"] * F.exp(-F.col("hour_of_day") / _EVENING_DECAY_HOURS),
        weekend_effect(F.col("settlement_date")),
        weekend_effect(F.date_sub("settlement_date", 1)),
    ]
    return [_scale_deviation(deviation) for deviation in deviations]


def _scale_deviation(deviation: Column) -> Column:
    return _clamp(deviation / F.col("yesterday.scale"), _FEATURE_CLIP_LIMIT)


def _clamp(value: Column, limit: float) -> Column:
    """Clamp the value to [-limit, limit], replacing null and NaN with zero."""
    filled = F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(filled, F.lit(-limit)), F.lit(limit))
