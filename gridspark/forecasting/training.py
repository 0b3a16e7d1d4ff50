"""Shared training helpers: the holdout split and linear model scoring as a column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.25


def is_held_out() -> Column:
    """Flag the latest 25% of each region's dates. Expects one row per region and date."""
    region_window = Window.partitionBy("region_id")
    recency_rank = F.row_number().over(region_window.orderBy(F.desc("settlement_date")))
    return recency_rank <= F.ceil(F.count("*").over(region_window) * HOLDOUT_FRACTION)


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear model and return its score as a column expression over the same features.

    The score is zero if the training set is empty.
    """
    if train_df.isEmpty():
        return F.lit(0.0)
    feature_cols = [feature.cast("double") for feature in features]
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    terms = (
        float(weight) * col
        for weight, col in zip(model.coefficients.toArray(), feature_cols)
    )
    return sum(terms, F.lit(model.intercept))
