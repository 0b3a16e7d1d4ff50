"""Resumable backfill of the feed's full history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.plans.ingest import load_months
from gridspark.sources import feed
from gridspark.sources.bronze import BronzeTable
from gridspark.sources.literals import create_literal_df
from gridspark.storage.table import Table

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "source_month string, status string, files_loaded bigint, files_skipped bigint, run_number int"


class Backfill:
    """Backfill job for one bronze table, checkpointed in a `_backfill` ledger table inside bronze.

    Months are recorded in the ledger after their rows are committed. If the job is interrupted
    between the two writes, those months are reloaded, which is idempotent.
    """

    def __init__(self, responses: DataFrame, bronze_path: str):
        self._spark = responses.sparkSession
        self._responses = responses
        self.bronze = BronzeTable(self._spark, bronze_path)
        self.ledger = Table(self._spark, f"{bronze_path}/_backfill", _LEDGER_SCHEMA)

    def pending_months(self) -> list[str]:
        """Return the months in the response log that no run has completed, oldest first."""
        months_df = self._responses.select("source_month").distinct()
        pending_df = months_df.join(self.ledger.read(), "source_month", "left_anti")
        return sorted(month for (month,) in pending_df.collect())

    def run(self, max_months: int | None = None, months_per_step: int = 6) -> None:
        """Load the pending months, or the first `max_months` of them.

        Progress is checkpointed after each batch of `months_per_step` months. Larger batches scan
        the response log less often, while smaller ones lose less work if interrupted.
        """
        run_number = self.ledger.notes.get("runs", 0) + 1
        self.ledger.note(runs=run_number)
        months = self.pending_months()[:max_months]
        log.info("backfill run %d has %d months to load", run_number, len(months))
        for start in range(0, len(months), months_per_step):
            batch = months[start : start + months_per_step]
            ledger_rows = [
                (
                    month,
                    "written" if file_counts[feed.LOADED] else "no_data",
                    file_counts[feed.LOADED],
                    file_counts[feed.UNAVAILABLE] + file_counts[feed.UNREADABLE],
                    run_number,
                )
                for month, file_counts in load_months(
                    self._responses, self.bronze, batch
                ).items()
            ]
            self.ledger.append(
                create_literal_df(self._spark, ledger_rows, _LEDGER_SCHEMA)
            )

    def report(self) -> DataFrame:
        """Return each completed month with its bronze row count."""
        counts_df = self.bronze.read().groupBy("source_month").count()
        months_df = self.ledger.read().join(counts_df, "source_month", "left")
        return months_df.select(
            "source_month",
            "status",
            "files_loaded",
            "files_skipped",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            "run_number",
        )
