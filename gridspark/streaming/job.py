"""Shared file source and base class for checkpointed streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridspark.sources import schemas
from gridspark.storage.scratch import scratch_scope


def read_feed_stream(
    spark: SparkSession, table: str, inbox: str, **options
) -> DataFrame:
    """Stream an input table's Parquet files from `inbox` and its subfolders.

    `options`, such as `maxBytesPerTrigger`, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    return reader.options(recursiveFileLookup=True, **options).parquet(inbox)


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to tables stored alongside their checkpoint.

    After a failure, Spark replays the last batch with the same ID. `apply` must therefore be
    idempotent, regardless of where the previous attempt failed.
    """

    #: Input table names, in the order their streams are passed to `start`.
    inputs: tuple[str, ...] = ("dispatch_prices",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations and combine the inputs into one stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently committed output."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start from the checkpoint. Pass `availableNow=True` to process the backlog and stop."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self._apply_and_tidy)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
