"""Export bronze, the daily fact and the dimension as plain Parquet at stable paths.

All three are written to a staging folder and then renamed into place. The `_READY` marker is absent
during the swap, so its presence indicates a complete export. The previous export is moved to
`_previous`, not deleted; expire that folder's contents according to your retention policy.
"""

from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.numbers import finite_sum
from gridspark.models import fact, silver
from gridspark.sources.bronze import count_source_months
from gridspark.storage import files
from gridspark.storage.table import Partitioning, by_month, by_source_month

DATASETS = ("bronze", "fact", "dimension")
READY_MARKER = "_READY"


def export(bronze: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Replace the export in `folder`. Rerun to recover from an interrupted export."""
    spark = bronze.sparkSession
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_folder = f"{folder}/_staging/{run_id}"
    backup_folder = f"{folder}/_previous/{run_id}"
    _write(
        bronze,
        f"{staging_folder}/bronze",
        by_source_month(),
        count_source_months(bronze),
    )
    _write(
        fact.energy_cost(silver.clean_bronze(bronze)),
        f"{staging_folder}/fact",
        by_month("settlement_month"),
    )
    catalog.write.parquet(f"{staging_folder}/dimension")
    files.write_text_atomic(spark, f"{staging_folder}/{READY_MARKER}", f"{run_id}\n")

    files.make_folder(spark, backup_folder)
    for name in (READY_MARKER, *DATASETS):
        if files.exists(spark, f"{folder}/{name}"):
            files.move(spark, f"{folder}/{name}", f"{backup_folder}/{name}")
    for name in (*DATASETS, READY_MARKER):
        files.move(spark, f"{staging_folder}/{name}", f"{folder}/{name}")


def compute_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row counts and sums by dataset, month and region from the exported Parquet files."""
    if not files.exists(spark, f"{folder}/{READY_MARKER}"):
        raise FileNotFoundError(f"there is no finished export in {folder}")
    bronze, daily_fact, dimension = (
        spark.read.parquet(f"{folder}/{name}") for name in DATASETS
    )
    null_double = F.lit(None).cast("double")
    agg_specs = [
        (bronze, F.col("source_month"), finite_sum(F.col("rrp")), null_double),
        (
            daily_fact,
            F.date_format("settlement_month", "yyyyMM"),
            F.sum("avg_price_aud_mwh"),
            F.sum("est_market_cost_aud"),
        ),
        (dimension, F.lit(None).cast("string"), null_double, null_double),
    ]
    totals = (
        df.groupBy(F.lit(name).alias("dataset"), month.alias("month"), "region_id").agg(
            F.count("*").alias("row_count"),
            price.alias("price_sum"),
            cost.alias("cost_sum"),
        )
        for name, (df, month, price, cost) in zip(DATASETS, agg_specs)
    )
    return reduce(DataFrame.union, totals)


def _write(
    df: DataFrame, path: str, partitioning: Partitioning, folder_count: int = 0
) -> None:
    # An empty partitioned write produces no data files, so readers could not infer the schema.
    if df.isEmpty():
        df.write.parquet(path)
    else:
        partitioning.write(df, path, folder_count)
