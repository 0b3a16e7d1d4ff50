"""Data quality queries over the input tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.models import dispatch, silver
from gridspark.models.inputs import (
    read_current_intervals,
    read_silver,
    read_valid_intervals,
)
from gridspark.models.trading import get_latest_trading_prices
from gridspark.quality import checks, deliveries, feed, reconcile, series
from gridspark.quality.suite import run_ungated_checks, build_model_checks
from gridspark.sources.tables import read_table
from gridspark.storage.scratch import scratch_folder


def check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ten checks without stopping on failure and return the saved report."""
    folder = scratch_folder(spark, "check-report")
    return run_ungated_checks(read_silver(spark, sf_dir), build_model_checks(), folder)


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the silver rows that fail a not-null check, with the columns needed to trace them."""
    failing_df = checks.find_null_rows(
        build_model_checks(), silver.NAME, read_silver(spark, sf_dir)
    )
    return failing_df.select(
        "column_name", *silver.INTERVAL_KEY, silver.PRICE, "ingested_at"
    )


def check_accepted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the region codes and time-of-use bands in silver that are not accepted values."""
    return checks.find_failing_values(
        build_model_checks(), silver.NAME, read_silver(spark, sf_dir)
    )


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate intervals in silver, which the fact table double-counts."""
    return series.find_duplicate_intervals(read_valid_intervals(spark, sf_dir))


def check_region_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bronze rows whose region is not the one requested or is not in the catalog."""
    bronze_df = read_table(spark, sf_dir, "price_and_demand")
    return deliveries.find_region_mismatches(
        bronze_df, read_table(spark, sf_dir, "region_catalog")
    )


def delivery_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each file's latest valid delivery to silver and return all validation results."""
    bronze_df = read_table(spark, sf_dir, "price_and_demand")
    catalog_df = read_table(spark, sf_dir, "region_catalog")
    return deliveries.release_valid_deliveries(
        bronze_df, catalog_df, scratch_folder(spark, "delivery-gate")
    )


def interval_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gaps in each region's five-minute time series."""
    return series.interval_gaps(read_valid_intervals(spark, sf_dir))


def daily_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report interval completeness per region and date, including dates with no data."""
    return series.daily_completeness(read_valid_intervals(spark, sf_dir))


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data lag and download reliability per region."""
    bronze_df = read_table(spark, sf_dir, "price_and_demand")
    return feed.compute_freshness(
        bronze_df, read_table(spark, sf_dir, "feed_responses")
    )


def feed_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each distinct header received from the feed with the expected schema."""
    return feed.detect_schema_drift(read_table(spark, sf_dir, "feed_responses"))


def fact_variant_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the serving and checked variants of the daily fact table, column by column."""
    return reconcile.reconcile_fact_variants(read_silver(spark, sf_dir))


def dispatch_trading_basis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily basis between half-hourly trading and five-minute dispatch prices."""
    trading_df = get_latest_trading_prices(read_table(spark, sf_dir, "trading_prices"))
    return reconcile.compute_trading_basis(
        read_current_intervals(spark, sf_dir), trading_df
    )


def live_archive_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report mismatches between the live feed and the archive files, with their cost impact."""
    messages_df = dispatch.filter_valid_messages(
        read_table(spark, sf_dir, "dispatch_prices")
    )
    silver_df = read_valid_intervals(spark, sf_dir)
    return reconcile.reconcile_live_with_archive(
        silver_df, dispatch.get_latest_versions(messages_df)
    )
