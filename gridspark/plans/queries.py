"""Run the batch jobs end to end against a source folder, writing output to scratch space.

Jobs that are meant to be idempotent are run twice, so their results demonstrate idempotency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.models import fact
from gridspark.models.inputs import (
    read_current_intervals,
    read_silver,
    read_valid_intervals,
)
from gridspark.plans import (
    billing,
    build,
    compaction,
    dashboard,
    export,
    ingest,
    release,
)
from gridspark.plans.backfill import Backfill
from gridspark.plans.fact_refresh import IncrementalFact
from gridspark.plans.production import Lakehouse
from gridspark.plans.upsert import CurrentIntervals
from gridspark.reports.daily import aggregate_daily_totals
from gridspark.sources import feed
from gridspark.sources.bronze import compute_delivery_totals, import_archive
from gridspark.sources.tables import read_table, table_path
from gridspark.storage.scratch import materialize, scratch_folder

WAREHOUSE_URL_SETTING = "spark.gridspark.warehouse.url"


def ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the last 60 days of feed files and return the bronze rows."""
    responses = read_table(spark, sf_dir, "feed_responses")
    return (
        ingest.ingest(responses, scratch_folder(spark, "bronze"))
        .read()
        .drop("extra_columns")
    )


def ingest_manifest_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load status or skip reason of every file expected in a 60-day ingestion."""
    responses = read_table(spark, sf_dir, "feed_responses")
    months = feed.get_months_to_load(responses, ingest.LOOKBACK_DAYS, as_of=None)
    latest_responses = feed.get_latest_responses(
        responses.filter(F.col("source_month").isin(months))
    )
    return feed.build_manifest(
        feed.list_expected_files(responses, months), feed.with_status(latest_responses)
    )


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze delivery totals after a daily refresh overwrites the latest months."""
    return _run_daily_refresh(spark, sf_dir, by_region=False)


def incremental_refresh_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze delivery totals after a daily refresh that preserves rows for failed files."""
    return _run_daily_refresh(spark, sf_dir, by_region=True)


def _run_daily_refresh(spark: SparkSession, sf_dir: str, by_region: bool) -> DataFrame:
    folder = scratch_folder(spark, "bronze")
    import_archive(read_table(spark, sf_dir, "price_and_demand"), folder)
    responses = read_table(spark, sf_dir, "feed_responses")
    ingest.daily_refresh(responses, folder, by_region=by_region)
    return compute_delivery_totals(
        ingest.daily_refresh(responses, folder, by_region=by_region).read()
    )


def backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a backfill halfway, resume it from its checkpoint, and return the per-month report."""
    responses = read_table(spark, sf_dir, "feed_responses")
    folder = scratch_folder(spark, "bronze")
    initial_backfill = Backfill(responses, folder)
    initial_backfill.run(max_months=len(initial_backfill.pending_months()) // 2)
    resumed_backfill = Backfill(responses, folder)
    resumed_backfill.run()
    return resumed_backfill.report()


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the archive to each file's latest delivery, and report kept and removed counts."""
    archive = read_table(spark, sf_dir, "price_and_demand")
    return compaction.compact(archive, scratch_folder(spark, "bronze"))


def feed_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and validate the daily fact from 30 days of feed files in a single run."""
    responses = read_table(spark, sf_dir, "feed_responses")
    catalog = read_table(spark, sf_dir, "region_catalog")
    return release.quick_start(
        responses, catalog, scratch_folder(spark, "quick-start")
    )[fact.NAME]


def ci_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the CI build on seven days of feed files and return its run report."""
    responses = read_table(spark, sf_dir, "feed_responses")
    return build.ci_build(responses, scratch_folder(spark, "ci")).report


def gated_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a production release on the full archive and return its row counts."""
    archive = read_table(spark, sf_dir, "price_and_demand")
    catalog = read_table(spark, sf_dir, "region_catalog")
    return release.count_release_rows(
        release.release(archive, catalog, scratch_folder(spark, "release"))
    )


def silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert live dispatch messages into the archive's current intervals and return the result."""
    intervals = CurrentIntervals(spark, scratch_folder(spark, "intervals"))
    intervals.rebuild(read_silver(spark, sf_dir))
    messages = read_table(spark, sf_dir, "dispatch_prices")
    intervals.merge(messages)
    intervals.merge(messages)
    return intervals.read()


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact without the last day of deliveries, then apply that day incrementally."""
    archive = read_table(spark, sf_dir, "price_and_demand")
    last_day = (archive.agg(F.max("_ingested_at")).first()[0] or "")[
        : len("yyyy-mm-dd")
    ]
    gold = IncrementalFact(spark, scratch_folder(spark, "gold"))
    gold.refresh(archive.filter(F.col("_ingested_at") < last_day))
    gold.refresh(archive, since=last_day)
    gold.refresh(archive, since=last_day)
    return gold.fact.read()


def dashboard_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the four dashboard page extracts and return each region's headline metrics."""
    extracts = dashboard.refresh_extracts(
        read_valid_intervals(spark, sf_dir),
        read_table(spark, sf_dir, "load_plans"),
        read_table(spark, sf_dir, "region_catalog"),
        scratch_folder(spark, "dashboard"),
    )
    return extracts["headlines"]


def lakehouse_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a full Parquet export with only the latest deliveries, and return its totals."""
    archive = read_table(spark, sf_dir, "price_and_demand")
    catalog = read_table(spark, sf_dir, "region_catalog")
    folder = scratch_folder(spark, "export")
    export.export(archive, catalog, folder)
    export.export(compaction.get_latest_deliveries(archive), catalog, folder)
    return export.compute_export_totals(spark, folder)


def buyer_monthly_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bill all load plans and return the published statements by buyer, region and month."""
    plans = read_table(spark, sf_dir, "load_plans")
    daily_totals = aggregate_daily_totals(read_current_intervals(spark, sf_dir))
    return billing.bill(plans, daily_totals, scratch_folder(spark, "billing"))[
        billing.STATEMENTS
    ]
