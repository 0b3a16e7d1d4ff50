"""Incrementally ingest feed files into the bronze table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.stamps import parse_timestamp
from gridspark.operators.latest import top_n_per_key
from gridspark.sources import feed
from gridspark.sources.bronze import FILE_KEY, BronzeTable, replace_files
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_source_month
from gridspark.streaming.job import StreamJob

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = (
    "source_month string, region_id string, fetched_at timestamp_ntz, fetch_id bigint"
)


class FeedToBronze(StreamJob):
    """Replace each file's bronze rows with those of its latest readable response.

    The `versions` table tracks which response each file was loaded from. It is committed after
    bronze, so a replayed batch either rewrites the same rows or is a no-op.
    """

    inputs = ("feed_responses",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bronze = BronzeTable(spark, f"{folder}/bronze")
        self.versions = Table(
            spark, f"{folder}/versions", _VERSIONS_SCHEMA, by_source_month(gather=True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = feed.with_status(batch_df)
        status_df = materialize(
            classified_df.select(*FILE_KEY, *feed.RESPONSE_ORDER, "status")
        )
        _log_skipped(status_df, batch_id)
        valid_df = status_df.filter(F.col("status") == feed.LOADED).drop("status")
        existing_df = self.versions.read(self.versions.partitions_of(valid_df))
        latest_df = top_n_per_key(
            existing_df.unionByName(valid_df), FILE_KEY, feed.RESPONSE_ORDER
        )
        updates_df = materialize(latest_df.join(existing_df, "fetch_id", "left_anti"))

        parsed_df = feed.parse_responses(
            feed.select_responses_by_id(
                batch_df, updates_df, self.bronze.partitioning.label
            )
        )
        replace_files(self.bronze, updates_df, parsed_df)
        self.versions.replace_partitions(
            latest_df, self.versions.partitions_of(updates_df)
        )

    def result(self) -> DataFrame:
        """Return each loaded file with its source `fetch_id` and aggregates of its bronze rows."""
        bronze_df = self.bronze.read()
        file_stats = bronze_df.groupBy(*FILE_KEY).agg(
            F.count("*").alias("row_count"),
            F.sum("rrp").alias("rrp_sum"),
            F.max(parse_timestamp("settlementdate")).alias("last_stamp"),
        )
        summary_df = (
            self.versions.read()
            .join(file_stats, FILE_KEY, "left")
            .fillna(0, "row_count")
        )
        return summary_df.select(
            "region_id",
            "source_month",
            "fetch_id",
            "row_count",
            "rrp_sum",
            "last_stamp",
        )


def _log_skipped(status_df: DataFrame, batch_id: int) -> None:
    skipped = status_df.filter(F.col("status") != feed.LOADED).groupBy("status")
    for status, count, sample_id in skipped.agg(
        F.count("*"), F.min("fetch_id")
    ).collect():
        log.warning(
            "batch %d: skipping %d %s responses, such as fetch %d",
            batch_id,
            count,
            status,
            sample_id,
        )
