"""Queries that run the forecasting models on the input tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.forecasting import day_ahead, load_shapes, outlook, spikes
from gridspark.models.inputs import read_current_intervals
from gridspark.sources.tables import read_table
from gridspark.storage.scratch import scratch_folder


def load_shape_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each region and date to one of four load shape clusters."""
    return load_shapes.cluster_days(
        read_current_intervals(spark, sf_dir), scratch_folder(spark, "centres")
    )


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return day-ahead forecasts of hourly demand for each region's latest dates."""
    return day_ahead.demand_forecast(read_current_intervals(spark, sf_dir))


def price_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return day-ahead forecasts of the capped hourly price for each region's latest dates."""
    return day_ahead.price_forecast(read_current_intervals(spark, sf_dir))


def spike_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of a price spike within 30 minutes for each region's latest dates."""
    return spikes.predict_spike_probability(read_current_intervals(spark, sf_dir))


def procurement_cost_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each load plan's spot cost over its horizon, with an 80% prediction interval."""
    plans = read_table(spark, sf_dir, "load_plans")
    return outlook.forecast_plan_costs(plans, read_current_intervals(spark, sf_dir))
