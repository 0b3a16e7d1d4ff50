"""Partitioned writes that skip the sort by partition column.

By default, a task sorts all its rows before writing, using about 300 bytes per row compared with
ten in Parquet. Concurrent writers instead keep one file open per partition and stream rows to it.
"""

from pyspark.sql import DataFrame

from gridspark.settings import default_setting

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = 256

# Each open writer buffers one row group, plus a page and a dictionary per column.
_BUFFER_BYTES = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.page.size": 64 * 1024,
    "parquet.dictionary.page.size": 32 * 1024,
}


def write_unsorted(
    df: DataFrame, path: str, partition_by: str, folder_count: int = 0
) -> None:
    """Write Parquet partitioned by a column, buffering a few megabytes per open file.

    A task that exceeds the concurrent writer limit falls back to sorting its remaining rows,
    spilling to disk if needed. Spark only reads that limit from the session config, so a default
    is applied for the duration of the write unless the session already sets one.

    `folder_count` is the maximum expected number of output partitions. If it reaches the limit, the
    data is first rebalanced by the partition column so that each task writes only a few partitions.
    """
    spark = df.sparkSession
    with default_setting(spark, OPEN_FILES_SETTING, DEFAULT_OPEN_FILES):
        if 0 < int(spark.conf.get(OPEN_FILES_SETTING)) <= folder_count:
            df = df.hint("rebalance", partition_by)
        df.write.options(**_BUFFER_BYTES).parquet(path, partitionBy=partition_by)
