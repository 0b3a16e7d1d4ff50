"""Maintain the current intervals table by upserting live dispatch messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.stamps import parse_iso
from gridspark.models import dispatch, silver
from gridspark.models.silver import DEMAND, INTERVAL_SCHEMA, INTERVAL_KEY, PRICE
from gridspark.storage.scratch import materialize
from gridspark.storage.table import Table, by_day

# `known_at` is when the stored value was downloaded or published, in UTC.
_SCHEMA = (
    f"{INTERVAL_SCHEMA}, merge_action string, message_id bigint, known_at timestamp_ntz"
)


class CurrentIntervals:
    """A table with one row per region and timestamp, partitioned by date.

    An older value never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, _SCHEMA, by_day("settlement_ts"))

    def rebuild(self, silver_df: DataFrame) -> None:
        """Overwrite the table with the latest downloaded version of each interval."""
        audit_columns = {
            "merge_action": F.lit("kept"),
            "message_id": F.lit(None).cast("long"),
            "known_at": parse_iso(F.col("ingested_at")),
        }
        self.table.overwrite_gathered(
            silver.deduplicate_and_sort(silver_df).withColumns(audit_columns)
        )

    def merge(self, messages: DataFrame) -> set[str]:
        """Upsert the messages, and return the rewritten date partitions.

        Only partitions referenced by the messages are read, and only those with inserts or updates
        are rewritten. The merge is idempotent: replaying the same messages writes nothing.
        """
        latest_messages = dispatch.get_latest_versions(
            dispatch.filter_valid_messages(messages).drop("period_type")
        )
        changes = materialize(self._changes(materialize(latest_messages)))
        changed_partitions = self.table.partitions_of(changes)
        unchanged = self.table.read(changed_partitions).join(
            changes, INTERVAL_KEY, "left_anti"
        )
        self.table.replace_partitions(
            unchanged.unionByName(changes), changed_partitions
        )
        return changed_partitions

    def read(self) -> DataFrame:
        """Return the stored intervals with their last merge action and source message ID."""
        return self.table.read().drop("known_at")

    def intervals(self) -> DataFrame:
        """Return the table in the `silver.current` schema, so reports can skip deduplication."""
        return silver.with_derived_columns(
            self.table.read().select(*INTERVAL_KEY, PRICE, DEMAND)
        )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        existing = self.table.read(self.table.partitions_of(incoming)).select(
            *INTERVAL_KEY, F.struct("known_at", "message_id").alias("old")
        )
        published_at = F.col("published_at")
        known_at = F.col("old.known_at")
        # Break ties by message ID. Downloaded rows have none, so they are kept on a tie.
        wins_tiebreak = (published_at == known_at) & (
            F.col("message_id") > F.col("old.message_id")
        )
        action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
        # Force a sort-merge join: stored intervals compress so well that Spark would otherwise
        # broadcast millions of rows.
        return (
            incoming.join(existing.hint("merge"), INTERVAL_KEY, "left")
            .filter(known_at.isNull() | (published_at > known_at) | wins_tiebreak)
            .withColumns({"merge_action": action, "known_at": published_at})
            .select(*self.table.schema.names)
        )
