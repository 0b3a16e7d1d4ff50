"""Predict the probability of a regional price spike within the next 30 minutes.

Spikes cluster in time, and their frequency varies by hour and region. These features, all known
at the row's timestamp, are bucketed into a few thousand combinations. A single pass counts the
labels per combination, and a weighted logistic regression is fitted to the counts, not the rows.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspark.forecasting.training import fit_linear, is_held_out
from gridspark.functions.stamps import add_seconds
from gridspark.market import SPIKE_PRICE
from gridspark.models.silver import INTERVAL_KEY, PRICE
from gridspark.operators.timeseries import with_bounded_window
from gridspark.storage.scratch import materialize

HORIZON_SECONDS = 30 * 60

_DAY_KEY = ["region_id", "settlement_date"]
_FEATURE_COLUMNS = [
    "is_price_spike",
    "spiked_lately",
    "hour_of_day",
    "price_step",
    "proneness",
]
_PRICE_BUCKETS = 6
# Prior spike rate for a region without history, and its weight as a number of intervals.
_PRIOR_RATE, _PRIOR_INTERVALS = 0.01, 1000


def predict_spike_probability(intervals: DataFrame) -> DataFrame:
    """Return the label and predicted spike probability for each holdout interval.

    Intervals with no later interval within the horizon are excluded.
    """
    examples = materialize(_build_examples(intervals))
    spike_follows = F.col("spike_follows")
    # Additive smoothing keeps the coefficients finite if one of the classes never occurs.
    weighted_labels = F.stack(
        F.lit(2), F.lit(1.0), F.col("yes") + 0.01, F.lit(0.0), F.col("no") + 0.01
    )
    label_counts = (
        examples.filter("is_example")
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.count_if(spike_follows).alias("yes"),
            F.count_if(~spike_follows).alias("no"),
        )
        .select(*_FEATURE_COLUMNS, weighted_labels.alias("label", "weight"))
        # Sort the rows so that the fit is exactly reproducible.
        .orderBy(*_FEATURE_COLUMNS, "label")
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
    log_odds = fit_linear(regression, materialize(label_counts), _build_features())
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.filter("held_out").select(
        *INTERVAL_KEY, "spike_follows", probability
    )


def _build_examples(intervals: DataFrame) -> DataFrame:
    price_bucket = F.width_bucket(
        PRICE, F.lit(0.0), F.lit(float(SPIKE_PRICE)), _PRICE_BUCKETS
    )
    # Exclude the last 30 minutes before the holdout from training to avoid label leakage.
    horizon_end = add_seconds(F.col("settlement_ts"), HORIZON_SECONDS)
    ends_same_day = F.to_date(horizon_end) == F.col("settlement_date")
    is_training_row = ~F.col("held_out") & (ends_same_day | ~F.col("next_held_out"))
    return (
        with_bounded_window(
            intervals, HORIZON_SECONDS, HORIZON_SECONDS, _nearby_spike_columns
        )
        .filter("is_followed")
        .join(_build_daily_features(intervals), _DAY_KEY)
        .withColumns({"price_step": price_bucket, "is_example": is_training_row})
        .select(
            *INTERVAL_KEY, *_FEATURE_COLUMNS, "spike_follows", "is_example", "held_out"
        )
    )


def _nearby_spike_columns(window: WindowSpec, second: Column) -> dict[str, Column]:
    """Build flags for a recent spike, an upcoming spike and any later interval within the horizon.

    Running min/max aggregates keep the cost per row independent of timestamp density.
    """
    spike_second = F.when(F.col("is_price_spike"), second)
    past_window = window.orderBy(second).rowsBetween(Window.unboundedPreceding, 0)
    future_window = window.orderBy(second.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def is_within_horizon(other_second: Column) -> Column:
        return F.coalesce(F.abs(other_second - second) <= HORIZON_SECONDS, F.lit(False))

    return {
        "spiked_lately": is_within_horizon(F.max(spike_second).over(past_window)),
        "spike_follows": is_within_horizon(F.min(spike_second).over(future_window)),
        "is_followed": is_within_horizon(F.min(second).over(future_window)),
    }


def _build_daily_features(intervals: DataFrame) -> DataFrame:
    """Return each date's holdout flags and the region's bucketed spike rate over earlier dates."""
    daily_counts = intervals.groupBy(*_DAY_KEY).agg(
        F.count_if("is_price_spike").alias("spikes"), F.count("*").alias("intervals")
    )
    date_window = Window.partitionBy("region_id").orderBy("settlement_date")
    past_spikes, past_intervals = (
        F.sum(name).over(date_window) - F.col(name) for name in ("spikes", "intervals")
    )
    spike_rate = (past_spikes + _PRIOR_RATE * _PRIOR_INTERVALS) / (
        past_intervals + _PRIOR_INTERVALS
    )
    log_rate_bucket = F.round(2 * F.log2(spike_rate / _PRIOR_RATE))
    daily_df = daily_counts.select(
        *_DAY_KEY, is_held_out().alias("held_out"), log_rate_bucket.alias("proneness")
    )
    return daily_df.withColumn("next_held_out", F.lead("held_out").over(date_window))


def _build_features() -> list[Column]:
    """Build a no-current-spike indicator and its interactions with the spike onset features."""
    angle = 2 * math.pi * F.col("hour_of_day") / 24
    fourier_terms = [
        trig_fn(harmonic * angle)
        for harmonic in (1, 2, 3)
        for trig_fn in (F.sin, F.cos)
    ]
    onset_features = [
        F.col("spiked_lately").cast("int"),
        F.col("price_step"),
        F.col("proneness"),
    ]
    no_spike = (~F.col("is_price_spike")).cast("int")
    return [
        no_spike,
        *(no_spike * feature for feature in onset_features + fourier_terms),
    ]
