"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridspark.storage import files

_ROW_GROUP_BYTES = 16 * 1024 * 1024
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = files.TemporaryFolder(
        spark, _get_shared_root(spark), f"gridspark-{purpose}"
    )
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, invalidating any DataFrames backed by them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame to Parquet to truncate its lineage and survive executor loss."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    # Keep row groups small: a reader may buffer a whole group, and a row may hold a full feed file.
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
