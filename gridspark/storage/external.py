"""Manage external tables in the session catalog. These operations never delete data files."""

import json

from pyspark.sql import SparkSession

from gridspark.storage import files


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create the catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_location(spark, folder)}"
    )


def register(spark: SparkSession, table: str, schema_ddl: str, location: str) -> None:
    """Create an external Parquet table if it does not exist, then set its location."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_location(spark, location)}"
    )
    set_table_location(spark, table, location)


def set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Set the location of an existing table, which also affects every view over it."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_location(spark, location)}")


def is_table_in_folder(spark: SparkSession, table: str, folder: str) -> bool:
    """Return whether the table exists in the catalog and its location is within `folder`."""
    if not spark.catalog.tableExists(table):
        return False
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    location, folder = (
        files.qualify_path(spark, path) for path in (metadata["location"], folder)
    )
    return f"{location}/".startswith(f"{folder}/")


def _quote_location(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
