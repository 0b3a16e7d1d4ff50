"""The ten data quality checks that every build runs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from gridspark import market
from gridspark.models import fact, regions, silver
from gridspark.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    Check,
    build_check_report,
    run_checks,
)
from gridspark.storage.table import save_table


def build_model_checks(
    accepted_regions: Collection[str] | DataFrame = market.HOME_REGION_IDS,
) -> list[Check]:
    """Build the checks for the silver table, the fact table and the region dimension."""
    return [
        Check(silver.NAME, NOT_NULL, "region_id"),
        Check(silver.NAME, NOT_NULL, "settlement_ts"),
        Check(silver.NAME, NOT_NULL, silver.PRICE),
        Check(silver.NAME, ACCEPTED_VALUES, "region_id", accepted_regions),
        Check(
            silver.NAME,
            ACCEPTED_VALUES,
            "time_of_use_band",
            (market.PEAK, market.OFF_PEAK),
        ),
        Check(fact.NAME, NOT_NULL, "region_id"),
        Check(fact.NAME, NOT_NULL, "settlement_date"),
        Check(fact.NAME, NOT_NULL, "avg_price_aud_mwh"),
        Check(regions.NAME, NOT_NULL, "region_id"),
        Check(regions.NAME, UNIQUE, "region_id"),
    ]


def run_ungated_checks(
    silver_df: DataFrame, checks: Sequence[Check], report_folder: str
) -> DataFrame:
    """Derive all three models, run the checks without stopping on failure, and save the report."""
    spark = silver_df.sparkSession
    checked_columns = sorted(
        {check.column for check in checks if check.model == fact.NAME}
    )
    models = {
        silver.NAME: silver_df,
        fact.NAME: fact.energy_cost_columns(silver_df, checked_columns),
        regions.NAME: regions.build_default_regions(spark),
    }
    return save_table(
        build_check_report(spark, run_checks(checks, models)), report_folder
    ).read()
