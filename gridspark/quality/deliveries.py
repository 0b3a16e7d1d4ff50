"""Per-delivery validation of bronze, so that one bad download does not block the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.numbers import is_finite
from gridspark.functions.stamps import parse_timestamp
from gridspark.models import silver
from gridspark.models.regions import with_catalog_flag
from gridspark.operators.joins import lookup_join
from gridspark.sources.bronze import DELIVERY_KEY, FILE_KEY
from gridspark.storage.release import StagedRelease
from gridspark.storage.scratch import materialize


def find_region_mismatches(bronze_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return requested/found region pairs that differ or whose found region is not in the catalog."""
    file_counts_df = bronze_df.groupBy(
        F.col("region_id").alias("requested_region"),
        F.col("region").alias("found_region"),
        "_source_url",
    ).count()
    region_pairs_df = file_counts_df.groupBy("requested_region", "found_region").agg(
        F.sum("count").alias("n_records"), F.count("_source_url").alias("n_files")
    )
    return (
        with_catalog_flag(region_pairs_df, catalog_df, "found_region")
        .select(
            "requested_region",
            "found_region",
            F.col("found_region")
            .eqNullSafe(F.col("requested_region"))
            .alias("matches_request"),
            "in_catalog",
            "n_records",
            "n_files",
        )
        .filter(~(F.col("matches_request") & F.col("in_catalog")))
    )


def validate_deliveries(bronze_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Run the silver checks per delivery and flag each file's latest passing one as `released`."""
    is_checked = is_finite(F.col("rrp"), F.col("totaldemand"))
    region_counts_df = bronze_df.groupBy(*DELIVERY_KEY, "region").agg(
        F.count_if(is_checked).alias("checked"),
        F.count_if(is_checked & parse_timestamp("settlementdate").isNull()).alias(
            "unstamped"
        ),
    )
    region = F.col("region")
    row_count = F.col("checked")
    is_unknown = region.isNotNull() & ~F.col("in_catalog") & (row_count > 0)
    failures = F.col("null_regions") + F.col("bad_stamps") + F.col("unknown_regions")
    deliveries_df = materialize(
        with_catalog_flag(region_counts_df, catalog_df, "region")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(region.isNull(), row_count).otherwise(0)).alias(
                "null_regions"
            ),
            F.sum("unstamped").alias("bad_stamps"),
            F.count_if(is_unknown).alias("unknown_regions"),
        )
        .withColumn("passed", (F.col("checked_rows") > 0) & (failures == 0))
    )
    latest_df = (
        deliveries_df.filter("passed")
        .groupBy(*FILE_KEY)
        .agg(F.max("_ingested_at").alias("best"))
    )
    return (
        lookup_join(deliveries_df, materialize(latest_df), FILE_KEY, "left")
        .withColumn("released", F.col("_ingested_at").eqNullSafe(F.col("best")))
        .drop("best")
    )


def release_valid_deliveries(
    bronze_df: DataFrame, catalog_df: DataFrame, folder: str
) -> DataFrame:
    """Publish silver from each file's latest valid delivery and quarantine the failed deliveries.

    The validation results are written to the same release and returned as stored.
    """
    release = StagedRelease(bronze_df.sparkSession, folder)
    results_df = release.write("verdicts", validate_deliveries(bronze_df, catalog_df))

    def filter_bronze(deliveries_df: DataFrame) -> DataFrame:
        return lookup_join(
            bronze_df, deliveries_df.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
        )

    release.write(
        silver.NAME,
        silver.clean_bronze(filter_bronze(results_df.filter("released"))),
        "settlement_month",
    )
    release.write("quarantine", filter_bronze(results_df.filter("NOT passed")))
    release.publish()
    return results_df
