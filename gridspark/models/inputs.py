"""Silver DataFrames built from a source directory's archive, without publishing any tables."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.models import silver
from gridspark.sources.tables import read_table
from gridspark.storage.table import read_table_or_parquet

CURRENT_SETTING = "spark.gridspark.current.path"


def read_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the archive and return its cleaned silver rows."""
    return silver.clean_bronze(read_table(spark, sf_dir, "price_and_demand"))


def read_valid_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read archive rows that have a region, timestamp, price and demand, including duplicates."""
    return silver.drop_null_keys(read_silver(spark, sf_dir))


def read_current_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest version of each interval in the archive.

    If `spark.gridspark.current.path` points to a table of current intervals, read that instead,
    so that each report does not have to deduplicate the archive again.
    """
    if path := spark.conf.get(CURRENT_SETTING, None):
        return silver.with_derived_columns(
            read_table_or_parquet(spark, path, silver.INTERVAL_SCHEMA)
        )
    return silver.current(read_silver(spark, sf_dir))


def read_full_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest version of each interval in the archive and the earlier hourly history."""
    archive_df, history_df = (
        read_table(spark, sf_dir, n) for n in ("price_and_demand", "price_history")
    )
    return silver.current(
        silver.clean_bronze(
            archive_df.unionByName(history_df, allowMissingColumns=True)
        )
    )
