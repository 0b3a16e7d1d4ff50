"""Bronze layer: raw feed file records with lineage metadata."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.numbers import finite_sum
from gridspark.operators.joins import lookup_join
from gridspark.sources import schemas
from gridspark.sources.prefix import scan_prefix
from gridspark.storage.table import (
    Partitioning,
    Table,
    by_source_month,
    read_table_or_parquet,
)

# A feed file covers one region and month. A delivery is one download of a feed file.
FILE_KEY = ["source_month", "region_id"]
DELIVERY_KEY = [*FILE_KEY, "_ingested_at"]

BUCKETS_SETTING = "spark.gridspark.bronze.buckets"
DEFAULT_BUCKETS = 8


class BronzeTable(Table):
    """The ingestion target table, partitioned by source month and region hash bucket.

    A region-month is only a few kilobytes, so partitioning by region would turn a large archive
    into millions of small files. Instead, replacing a file rewrites its bucket for that month. The
    number of buckets is taken from `spark.gridspark.bronze.buckets` when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.BRONZE)
        configured_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        self._buckets = (
            self.notes.get("buckets", 1) if self.exists else configured_buckets
        )
        label = by_source_month().label
        if self._buckets > 1:
            label = F.concat_ws(
                "-", label, F.pmod(F.xxhash64("region_id"), self._buckets)
            )
        self.partitioning = Partitioning("month", label, gather=False)

    def whole_months(self, partitions: Collection[str]) -> set[str]:
        """Expand `partitions` to include all existing partitions for the same months."""
        months = {label.partition("-")[0] for label in partitions}
        return {
            *partitions,
            *(label for label in self.partitions if label.partition("-")[0] in months),
        }

    def most_partitions(self, df: DataFrame) -> int:
        """Return the maximum number of partitions for the source months in `df`."""
        return count_source_months(df) * self._buckets

    def _commit(self, parts: dict[str, list[str]], **metadata) -> None:
        super()._commit(parts, buckets=self._buckets, **metadata)


def count_source_months(df: DataFrame) -> int:
    """Count the distinct source months in `df`."""
    return df.select("source_month").distinct().count()


def to_bronze(df: DataFrame) -> DataFrame:
    """Conform archive rows to the bronze schema by adding `extra_columns` if it is missing."""
    if "extra_columns" in df.columns:
        return df
    return df.withColumn("extra_columns", F.lit(None).cast(schemas.EXTRA_COLUMNS_TYPE))


def import_archive(
    archive: DataFrame, path: str, files: DataFrame | None = None
) -> BronzeTable:
    """Bootstrap a bronze table from an external archive.

    Source months are counted first. Pass a materialized `files` table to avoid that archive scan.
    """
    table = BronzeTable(archive.sparkSession, path)
    table.overwrite(
        to_bronze(archive), table.most_partitions(archive if files is None else files)
    )
    return table


def replace_files(bronze: Table, files: DataFrame, new_rows: DataFrame) -> set[str]:
    """Replace the listed files' rows with `new_rows` and return the affected partitions.

    `files` is a materialized table with one row per month and region. Other regions in the same
    buckets keep their rows, and other buckets are neither read nor written.
    """
    partitions = bronze.partitions_of(files)
    unchanged = lookup_join(
        bronze.read(partitions), files.select(*FILE_KEY), FILE_KEY, "left_anti"
    )
    bronze.replace_partitions(new_rows.unionByName(unchanged), partitions)
    return partitions


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze table, or plain Parquet with the same columns."""
    return read_table_or_parquet(spark, path, schemas.BRONZE)


def scan_bronze_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the columns that silver needs from bronze files of any layout under a storage prefix.

    `source_month` and `region_id` are dropped, since older files do not have them.
    """
    return scan_prefix(spark, prefix, schemas.PRICE_AND_DEMAND).drop(*FILE_KEY)


def compute_delivery_totals(bronze: DataFrame) -> DataFrame:
    """Compute each delivery's row count and sums of finite measures for load reconciliation."""
    return bronze.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count"),
        finite_sum(F.col("rrp")).alias("rrp_sum"),
        finite_sum(F.col("totaldemand")).alias("demand_sum"),
    )
