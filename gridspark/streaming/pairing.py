"""Join each live five-minute dispatch price to the trading price for its 30-minute period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.stamps import ceil_timestamp
from gridspark.market import TRADING_PERIOD_SECONDS
from gridspark.models.silver import PRICE, extract_valid_prices
from gridspark.operators.joins import lookup_join
from gridspark.operators.latest import top_n_per_key
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_day, by_hour
from gridspark.streaming.job import StreamJob

_PERIOD_KEY = ["region_id", "period_end"]
_TRADING_SCHEMA = "region_id string, period_end timestamp_ntz, trading_price double, ingested_at string"
_PAIRS_SCHEMA = (
    "message_id bigint, region_id string, settlement_ts timestamp_ntz, period_end timestamp_ntz, "
    "dispatch_price double, trading_price double"
)


class DispatchTradingPairs(StreamJob):
    """Join each dispatch message to its period's latest trading price, in either arrival order.

    A stream-stream join cannot retract a row when the trading price is revised. Instead, both
    streams are unioned into one query and the join is recomputed for the hourly partitions affected
    by either side. Trading prices are append-only; a retried batch only adds harmless duplicates.
    """

    inputs = ("dispatch_prices", "trading_prices")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trading = Table(
            spark, f"{folder}/trading", _TRADING_SCHEMA, by_day("period_end")
        )
        self.pairs = Table(
            spark, f"{folder}/pairs", _PAIRS_SCHEMA, by_hour("period_end")
        )

    def prepare(self, messages: DataFrame, trading_prices: DataFrame) -> DataFrame:
        dispatch_df = extract_valid_prices(messages).select(
            "message_id",
            "region_id",
            "settlement_ts",
            ceil_timestamp(F.col("settlement_ts"), TRADING_PERIOD_SECONDS).alias(
                "period_end"
            ),
            F.col(PRICE).alias("dispatch_price"),
        )
        column_renames = {"settlement_ts": "period_end", PRICE: "trading_price"}
        trading_df = extract_valid_prices(trading_prices).withColumnsRenamed(
            column_renames
        )
        return dispatch_df.unionByName(trading_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_dispatch = F.col("message_id").isNotNull()
        new_prices = _get_latest_prices(
            batch.filter(~is_dispatch).select(*self.trading.schema.names)
        )
        self.trading.append(new_prices)
        new_messages = batch.filter(is_dispatch).drop("trading_price", "ingested_at")
        repriced_hours = (
            self.pairs.partitions_of(batch.filter(~is_dispatch)) & self.pairs.partitions
        )
        hours = self.pairs.partitions_of(new_messages) | repriced_hours

        versions = self.trading.read({hour[: len("yyyy-mm-dd")] for hour in hours})
        latest_prices = materialize(
            _get_latest_prices(
                versions.filter(self.pairs.partitioning.label.isin(hours))
            )
        )
        messages = (
            self.pairs.read(hours)
            .drop("trading_price")
            .unionByName(new_messages)
            .distinct()
        )
        self.pairs.replace_partitions(
            lookup_join(messages, latest_prices, _PERIOD_KEY, "left"), hours
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return top_n_per_key(prices, _PERIOD_KEY, ["ingested_at", "trading_price"])
