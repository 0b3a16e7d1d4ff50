"""Readers for input tables, each stored in a source folder as a `NAME.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.sources import schemas
from gridspark.storage.table import read_table_or_parquet


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table from a source folder."""
    return read_with_schema(spark, table_name, table_path(folder, table_name))


def read_with_schema(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a versioned table or plain Parquet using the schema declared for `table_name`."""
    return read_table_or_parquet(spark, path, schemas.TABLE_SCHEMAS[table_name])
