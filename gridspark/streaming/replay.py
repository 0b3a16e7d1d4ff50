"""Replay recorded feeds through a streaming job to rebuild its tables or test checkpoint recovery."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.stamps import epoch_seconds, parse_iso
from gridspark.storage import files
from gridspark.storage.partitioned import write_unsorted
from gridspark.storage.scratch import scratch_folder
from gridspark.streaming.job import StreamJob, read_feed_stream

# The arrival timestamp column for each recorded table.
_ARRIVAL_COLUMNS = {
    "dispatch_prices": "published_at",
    "feed_responses": "fetched_at",
    "trading_prices": "_ingested_at",
}


class Recording:
    """A recorded table split by arrival time into batches, delivered one by one to an input folder."""

    def __init__(self, table: str, df: DataFrame, num_batches: int):
        self._spark = df.sparkSession
        self._table = table
        self._folder = scratch_folder(self._spark, "replay")
        batched_df = df.withColumn("instalment", _assign_batch(df, table, num_batches))
        write_unsorted(batched_df, f"{self._folder}/waiting", "instalment")
        files.make_folder(self._spark, f"{self._folder}/inbox")

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        return read_feed_stream(self._spark, self._table, f"{self._folder}/inbox")

    def deliver(self, batch_index: int) -> None:
        """Move a batch's staged files into the stream's input folder."""
        staging_path = f"{self._folder}/waiting/instalment={batch_index}"
        if files.exists(self._spark, staging_path):
            files.move(self._spark, staging_path, f"{self._folder}/inbox/{batch_index}")


def replay(
    job_factory: Callable[[], StreamJob],
    tables: Mapping[str, DataFrame],
    num_batches: int = 3,
) -> DataFrame:
    """Replay the recorded tables through a job in batches and return the job's stored result.

    The query is stopped before the last batch, and a new job instance resumes from its checkpoint.
    """
    job = job_factory()
    recordings = [Recording(name, tables[name], num_batches) for name in job.inputs]
    _run_batches(job, recordings, range(num_batches - 1))
    resumed_job = job_factory()
    _run_batches(resumed_job, recordings, range(num_batches - 1, num_batches))
    return resumed_job.result()


def _run_batches(
    job: StreamJob, recordings: list[Recording], batch_indices: range
) -> None:
    query = job.start(*(recording.stream() for recording in recordings))
    try:
        for batch_index in batch_indices:
            for recording in recordings:
                recording.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()


def _assign_batch(df: DataFrame, table: str, num_batches: int) -> Column:
    """Return each row's batch index, using arrival time quantiles for roughly equal batch sizes."""
    column_name = _ARRIVAL_COLUMNS[table]
    is_string = dict(df.dtypes)[column_name] == "string"
    arrival_seconds = epoch_seconds(
        parse_iso(F.col(column_name)) if is_string else F.col(column_name)
    )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_seconds, quantiles)).first()[0] or []
    )
    return sum(
        (F.when(arrival_seconds > bound, 1).otherwise(0) for bound in upper_bounds),
        F.lit(0),
    )
