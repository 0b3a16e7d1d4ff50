"""Sessionize price spikes into one alert per session."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.stamps import floor_timestamp, add_seconds
from gridspark.functions.tariff import is_spike
from gridspark.models import dispatch
from gridspark.models.silver import INTERVAL_KEY, PRICE
from gridspark.operators.timeseries import run_start
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_day, by_month
from gridspark.streaming.job import StreamJob

# Spikes in a region that are at most this far apart belong to the same alert.
SESSION_GAP_SECONDS = 30 * 60

_ALERTS_SCHEMA = (
    "region_id string, started_at timestamp_ntz, ended_at timestamp_ntz, spike_intervals bigint, "
    "max_price_aud_mwh double, first_published_at timestamp_ntz"
)


class SpikeAlerts(StreamJob):
    """Extend and merge alerts as spikes arrive. Downward price revisions never retract an alert.

    Interval counts are additive, so alerts are committed with the batch ID to avoid double counting
    on replay. The batch's intervals are recorded as seen only after that commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        seen_schema = "region_id string, settlement_ts timestamp_ntz"
        self.alerts = Table(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, by_month("ended_at")
        )
        self.seen = Table(spark, f"{folder}/seen", seen_schema, by_day("settlement_ts"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return dispatch.filter_valid_messages(messages).filter(is_spike(F.col(PRICE)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self.seen.partitions_of(batch_df)
        if not days:
            return
        # A previously seen interval may still raise the maximum price, but is not counted again.
        seen_df = self.seen.read(days).withColumn("spike_intervals", F.lit(0))
        spikes = materialize(
            batch_df.groupBy(*INTERVAL_KEY)
            .agg(
                F.max(PRICE).alias("max_price_aud_mwh"),
                F.min("published_at").alias("first_published_at"),
            )
            .join(seen_df, INTERVAL_KEY, "left")
            .fillna(1, "spike_intervals")
        )
        if self.alerts.notes.get("batch_id") != batch_id:
            ts = F.col("settlement_ts")
            new_alerts = spikes.withColumns({"started_at": ts, "ended_at": ts})
            months = self._months_in_reach(spikes)
            combined_alerts = self.alerts.read(months).unionByName(
                new_alerts.drop("settlement_ts")
            )
            self.alerts.replace_partitions(
                merge_alerts(combined_alerts), months, batch_id=batch_id
            )
        self.seen.append(spikes.filter(F.col("spike_intervals") == 1))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _months_in_reach(self, spikes: DataFrame) -> set[str]:
        """Return the month partitions that these spikes may affect.

        Alerts that ended more than one session gap before the earliest spike cannot change.
        """
        ts = F.col("settlement_ts")
        bounds = F.explode(F.array(add_seconds(ts, -SESSION_GAP_SECONDS), ts)).alias(
            "ended_at"
        )
        months = self.alerts.partitions_of(spikes.select(bounds))
        return months | {
            month for month in self.alerts.partitions if month > min(months)
        }


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge each region's alerts that overlap or are within the session gap of each other.

    Alerts starting in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This limits the window input to 48 rows per region per day.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("spike_intervals").alias("spike_intervals"),
        F.max("max_price_aud_mwh").alias("max_price_aud_mwh"),
        F.min("first_published_at").alias("first_published_at"),
    ]
    time_bucket = floor_timestamp(F.col("started_at"), SESSION_GAP_SECONDS).alias(
        "slot"
    )
    window = Window.partitionBy("region_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= add_seconds(
        prev_max_end, SESSION_GAP_SECONDS
    )
    return (
        alerts.groupBy("region_id", time_bucket)
        .agg(*aggregations)
        .withColumn("burst", run_start("started_at", is_same_session, window))
        .groupBy("region_id", "burst")
        .agg(*aggregations)
        .drop("burst")
    )
