"""Compact an append-only archive to the latest delivery of each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.joins import lookup_join
from gridspark.sources.bronze import (
    DELIVERY_KEY,
    FILE_KEY,
    compute_delivery_totals,
    import_archive,
)
from gridspark.storage.scratch import materialize


def get_latest_deliveries(archive: DataFrame) -> DataFrame:
    """Return the rows of each file's latest delivery, unchanged."""
    # max() on a string column uses a sort-based aggregate, so reduce to distinct deliveries first.
    # Materialize them, or the optimizer would remove distinct() as redundant before max().
    deliveries = materialize(archive.select(*DELIVERY_KEY).distinct())
    latest_keys = deliveries.groupBy(*FILE_KEY).agg(
        F.max("_ingested_at").alias("_ingested_at")
    )
    return lookup_join(archive, materialize(latest_keys), DELIVERY_KEY, "left_semi")


def compact(archive: DataFrame, bronze_folder: str) -> DataFrame:
    """Write each file's latest delivery to bronze unchanged, and report kept and removed counts.

    The latest delivery is kept even if it has fewer rows than an earlier one, as with a monthly
    partition overwrite. `archive` may be read from `bronze_folder` itself.
    """
    file_stats = materialize(
        archive.groupBy(*DELIVERY_KEY)
        .count()
        .groupBy(*FILE_KEY)
        .agg(
            F.max("_ingested_at").alias("_ingested_at"),
            F.sum("count").alias("rows_before"),
            F.count("*").alias("deliveries"),
        )
    )
    latest_rows = lookup_join(
        archive, file_stats.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
    )
    delivery_totals = compute_delivery_totals(
        import_archive(latest_rows, bronze_folder, file_stats).read()
    )
    return delivery_totals.join(file_stats, DELIVERY_KEY).select(
        *DELIVERY_KEY,
        F.col("row_count").alias("rows_kept"),
        (F.col("rows_before") - F.col("row_count")).alias("rows_removed"),
        (F.col("deliveries") - 1).alias("deliveries_removed"),
        "rrp_sum",
    )
