"""Publish multiple tables atomically so that readers see a consistent snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridspark.storage import external
from gridspark.storage.partitioned import write_unsorted
from gridspark.storage.versions import VersionedFolder


class StagedRelease:
    """A set of staged tables that are invisible to readers until `publish` is called."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = VersionedFolder(spark, root)
        self._version = self._folder.new_version()
        self._schemas: dict[str, dict] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        folder_count: int = 0,
    ) -> DataFrame:
        """Stage one table and return a DataFrame over the written files. See `write_unsorted`."""
        path = self._folder.path(f"{self._version}/{name}")
        if partition_by:
            # Partition by a copy of the column so that the original stays in the data files.
            partition_col = f"by_{partition_by}"
            write_unsorted(
                df.withColumn(partition_col, df[partition_by]),
                path,
                partition_col,
                folder_count,
            )
        else:
            df.write.parquet(path)
        self._schemas[name] = df.schema.jsonValue()
        return _read(df.sparkSession, path, df.schema)

    def publish(self, schema: str | None = None) -> None:
        """Atomically replace the previous release with the staged tables.

        If `schema` is given, also register each table by name in that catalog schema. Catalog
        entries are updated one at a time, immediately after the commit.
        """
        parts = {name: [f"{self._version}/{name}"] for name in self._schemas}
        self._folder.commit(parts, schemas=self._schemas)
        if schema:
            self._name_tables(external.quote_identifier(schema))

    def _name_tables(self, schema: str) -> None:
        spark = self._folder.spark
        external.create_schema(spark, schema, self._folder.root)
        for name, schema_json in self._schemas.items():
            table = f"{schema}.{external.quote_identifier(name)}"
            schema_ddl = StructType.fromJson(schema_json).toNullable().toDDL()
            path = self._folder.path(f"{self._version}/{name}")
            external.register(spark, table, schema_ddl, path)
            self._folder.pin(table)


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return the tables of the latest published release, keyed by name."""
    folder = VersionedFolder(spark, root)
    if not folder.current.parts:
        raise FileNotFoundError(f"nothing has been released under {root}")
    schemas = folder.current.notes["schemas"]
    return {
        name: _read(spark, folder.path(version), StructType.fromJson(schemas[name]))
        for name, (version,) in folder.current.parts.items()
    }


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
