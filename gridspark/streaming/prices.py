"""Streaming price tables: latest prices, half-hourly OHLC bars and the daily cost fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.stamps import floor_timestamp
from gridspark.functions.tariff import is_spike
from gridspark.market import TRADING_PERIOD_SECONDS
from gridspark.models import dispatch
from gridspark.models.fact_table import FactTable
from gridspark.models.silver import DEMAND, PRICE, with_derived_columns
from gridspark.operators.joins import LookupTable
from gridspark.operators.latest import top_n_per_key
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_day, by_hour
from gridspark.streaming.job import StreamJob

_VERSIONS_SCHEMA = (
    f"region_id string, settlement_ts timestamp_ntz, {PRICE} double, {DEMAND} double, "
    "published_at timestamp_ntz, message_id bigint"
)
_BARS_SCHEMA = (
    "region_id string, period_start timestamp_ntz, intervals bigint, open_price double, "
    "high_price double, low_price double, close_price double, avg_price_aud_mwh double"
)


class PriceBoard(StreamJob):
    """Track the latest and previous price for each region. The state is two rows per region."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = Table(spark, f"{folder}/board", _VERSIONS_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return dispatch.filter_valid_messages(messages).select(*self.board.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        intervals = dispatch.get_latest_versions(self.board.read().unionByName(batch))
        self.board.overwrite(
            top_n_per_key(intervals, ["region_id"], ["settlement_ts"], count=2)
        )

    def result(self) -> DataFrame:
        interval = F.struct("settlement_ts", "message_id", PRICE, DEMAND)
        prior = F.when(F.count("*") > 1, F.min(interval))
        by_region = self.board.read().groupBy("region_id")
        return by_region.agg(
            F.max(interval).alias("latest"), prior.alias("prior")
        ).select(
            "region_id",
            "latest.*",
            is_spike(F.col("latest")[PRICE]).alias("is_price_spike"),
            F.col("prior.settlement_ts").alias("previous_ts"),
            F.col("prior")[PRICE].alias("previous_price"),
        )


class _RevisableAggregate(StreamJob):
    """Base job that recomputes groups from stored messages, as revisions can invalidate any aggregate."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = Table(
            spark, f"{folder}/messages", _VERSIONS_SCHEMA, by_day("settlement_ts")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return dispatch.filter_valid_messages(messages).select(
            *self.messages.schema.names
        )

    def record(self, batch: DataFrame) -> set[str]:
        """Append the batch and return its date partitions. Retries are deduplicated before aggregation."""
        return self.messages.append(dispatch.get_latest_versions(batch))


class HalfHourBars(_RevisableAggregate):
    """Compute the open, high, low, close and mean price per region and half hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = Table(
            spark, f"{folder}/bars", _BARS_SCHEMA, by_hour("period_start")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.record(batch)
        keys = ["region_id", "period_start"]
        period_start = floor_timestamp(
            F.col("settlement_ts"), TRADING_PERIOD_SECONDS
        ).alias("period_start")
        periods = materialize(batch.select("region_id", period_start).distinct())
        affected_periods = LookupTable(periods, keys)
        hours = self.bars.partitions_of(periods)
        messages = affected_periods.join(
            self.messages.read(days).select("*", period_start), "left_semi"
        )
        intervals = dispatch.get_latest_versions(messages)
        updated_bars = intervals.groupBy(*keys).agg(
            F.count("*").alias("intervals"),
            F.min_by(PRICE, "settlement_ts").alias("open_price"),
            F.max(PRICE).alias("high_price"),
            F.min(PRICE).alias("low_price"),
            F.max_by(PRICE, "settlement_ts").alias("close_price"),
            F.avg(PRICE).alias("avg_price_aud_mwh"),
        )
        unchanged_bars = affected_periods.join(self.bars.read(hours), "left_anti")
        self.bars.replace_partitions(unchanged_bars.unionByName(updated_bars), hours)

    def result(self) -> DataFrame:
        return self.bars.read()


class LiveFact(_RevisableAggregate):
    """Maintain the daily cost fact table from the latest message for each interval."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact = FactTable(spark, f"{folder}/fact", by_day("settlement_date"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.record(batch)
        keys = ["region_id", "settlement_month", "settlement_date"]
        affected_groups = materialize(
            with_derived_columns(batch).select(*keys).distinct()
        )
        messages = LookupTable(affected_groups, keys).join(
            with_derived_columns(self.messages.read(days)), "left_semi"
        )
        self.fact.restate(affected_groups, dispatch.get_latest_versions(messages))

    def result(self) -> DataFrame:
        return self.fact.rows.read()
