"""Load dispatch messages into silver exactly once and track their data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import market
from gridspark.functions.numbers import is_finite
from gridspark.functions.stamps import (
    HOUR_SECONDS,
    at_hour,
    parse_timestamp,
    add_seconds,
)
from gridspark.models import dispatch
from gridspark.models.regions import with_catalog_flag
from gridspark.models.silver import with_derived_columns
from gridspark.sources import schemas
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_day, by_month
from gridspark.streaming.job import StreamJob

LATE_AFTER_SECONDS = 15 * 60

_MESSAGES_SCHEMA = (
    "message_id bigint, region_id string, settlement_ts timestamp_ntz, settlement_date date, "
    "time_of_use_band string, rrp_aud_mwh double, total_demand_mw double, period_type string, "
    "is_price_spike boolean, published_at timestamp_ntz"
)
_HOURLY_COUNTS_SCHEMA = (
    "published_hour timestamp_ntz, received_rows bigint, messages bigint, bad_regions bigint, "
    "bad_stamps bigint, bad_measures bigint, late_messages bigint"
)


class SilverMessages(StreamJob):
    """Write deduplicated valid messages to an append-only table and quarantine invalid ones.

    Duplicates of a message share its publication timestamp, so however late they arrive,
    deduplication only needs the IDs stored in that date partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quarantine_schema = f"{schemas.DISPATCH_PRICES}, reason string"
        self.silver = Table(
            spark, f"{folder}/silver", _MESSAGES_SCHEMA, by_day("published_at")
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", quarantine_schema, by_day("published_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.silver.partitions_of(batch)
        valid_df = with_derived_columns(dispatch.filter_valid_messages(batch))
        rejected_df = batch.withColumn("reason", dispatch.rejection_reason()).dropna(
            subset="reason"
        )
        for table, df in ((self.silver, valid_df), (self.quarantine, rejected_df)):
            deduplicated_df = df.dropDuplicates(["message_id"])
            table.append(
                deduplicated_df.join(table.read(days), "message_id", "left_anti")
            )

    def result(self) -> DataFrame:
        return self.silver.read()


class QualityMonitor(StreamJob):
    """Count received, invalid and late messages per publication hour.

    The counts are running totals, so they are committed with the batch ID to avoid double counting
    on retry. The batch's message IDs are recorded as seen only after that commit.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        seen_schema = "message_id bigint, published_at timestamp_ntz"
        self.catalog = catalog
        self.counts = Table(
            spark, f"{folder}/counts", _HOURLY_COUNTS_SCHEMA, by_month("published_hour")
        )
        self.seen = Table(spark, f"{folder}/seen", seen_schema, by_day("published_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        seen_ids = self.seen.read(self.seen.partitions_of(batch))
        messages = materialize(
            batch.groupBy(*batch.columns)
            .agg(F.count("*").alias("copies"))
            .join(
                seen_ids.select("message_id", F.lit(False).alias("is_new")),
                "message_id",
                "left",
            )
            .fillna(True, "is_new")
            .withColumn(
                "published_hour", at_hour("published_at", F.hour("published_at"))
            )
        )
        if self.counts.notes.get("batch_id") != batch_id:
            months = self.counts.partitions_of(messages)
            hour_column, *metric_columns = self.counts.schema.names
            counts = self.counts.read(months).unionByName(self._increments(messages))
            totals = counts.groupBy(hour_column).agg(
                *(F.sum(name).alias(name) for name in metric_columns)
            )
            self.counts.replace_partitions(totals, months, batch_id=batch_id)
        self.seen.append(messages.filter("is_new"))

    def result(self) -> DataFrame:
        return self.counts.read()

    def _increments(self, messages: DataFrame) -> DataFrame:
        settlement_ts = parse_timestamp("settlementdate")
        market_time = add_seconds(
            F.col("published_at"), market.UTC_OFFSET_HOURS * HOUR_SECONDS
        )
        metric_conditions = {
            "messages": F.lit(True),
            "bad_regions": ~F.col("in_catalog"),
            "bad_stamps": settlement_ts.isNull(),
            "bad_measures": ~is_finite(F.col("rrp"), F.col("totaldemand")),
            "late_messages": market_time
            > add_seconds(settlement_ts, LATE_AFTER_SECONDS),
        }
        return with_catalog_flag(messages, self.catalog, "region").select(
            "published_hour",
            F.col("copies").alias("received_rows"),
            *(
                F.when(F.col("is_new") & condition, 1).otherwise(0).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
