"""Queries that replay a source folder's feeds through a streaming job and return its final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridspark.sources.tables import read_table
from gridspark.storage.scratch import scratch_folder
from gridspark.streaming.alerts import SpikeAlerts
from gridspark.streaming.bronze import FeedToBronze
from gridspark.streaming.job import StreamJob
from gridspark.streaming.pairing import DispatchTradingPairs
from gridspark.streaming.prices import HalfHourBars, LiveFact, PriceBoard
from gridspark.streaming.replay import replay
from gridspark.streaming.silver import QualityMonitor, SilverMessages


def stream_feed_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the files in bronze after each incoming file has replaced its previous version."""
    return _replay_job(spark, sf_dir, FeedToBronze)


def stream_silver_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid dispatch messages, deduplicated by message ID."""
    return _replay_job(spark, sf_dir, SilverMessages)


def stream_latest_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest and previous price for each region."""
    return _replay_job(spark, sf_dir, PriceBoard)


def stream_gold_energy_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily cost fact table built from dispatch messages, with revisions applied."""
    return _replay_job(spark, sf_dir, LiveFact)


def stream_trading_price_30min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return half-hourly open, high, low, close and mean prices from dispatch messages."""
    return _replay_job(spark, sf_dir, HalfHourBars)


def stream_spike_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per burst of price spikes in a region."""
    return _replay_job(spark, sf_dir, SpikeAlerts)


def stream_dispatch_trading_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each five-minute dispatch price joined to the trading price for its 30-minute period."""
    return _replay_job(spark, sf_dir, DispatchTradingPairs)


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts of invalid, duplicate and late dispatch messages per publication hour."""
    return _replay_job(
        spark, sf_dir, QualityMonitor, read_table(spark, sf_dir, "region_catalog")
    )


def _replay_job(
    spark: SparkSession, sf_dir: str, job_class: type[StreamJob], *job_args
) -> DataFrame:
    tables = {name: read_table(spark, sf_dir, name) for name in job_class.inputs}
    return replay(
        partial(job_class, spark, scratch_folder(spark, "stream"), *job_args), tables
    )
