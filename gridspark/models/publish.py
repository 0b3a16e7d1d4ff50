"""Publish the models: silver as a view in staging, gold as tables in marts."""

from pyspark.sql import DataFrame

from gridspark.models import fact, regions, silver, trading
from gridspark.operators.joins import can_broadcast
from gridspark.sources import schemas
from gridspark.sources.bronze import BronzeTable, to_bronze
from gridspark.storage.catalog import MARTS, RAW, STAGING, Target
from gridspark.storage.table import by_month, by_source_month

QUARANTINE_TABLE = "stg_price_and_demand_rejects"


def publish_silver(
    target: Target, bronze_path: str, strict: bool = False, validate_keys: bool = False
) -> DataFrame:
    """Publish and return silver as a view that reflects later changes to bronze.

    With `validate_keys`, also exclude null timestamps and regions not in the published dimension.
    """
    bronze_table = BronzeTable(target.spark, bronze_path)
    if bronze_table.exists:
        bronze_name = target.attach(RAW, "price_and_demand", bronze_table)
    else:
        bronze_name = target.register_table(
            RAW, "price_and_demand", schemas.BRONZE, bronze_path
        )
    query = silver.clean_bronze_sql(bronze_name, strict)
    if validate_keys:
        dimension_name = target.name(MARTS, regions.NAME)
        # A shuffle join would sort each region's entire series in a single task on every read.
        use_broadcast = can_broadcast(
            target.spark.table(dimension_name).select("region_id")
        )
        hint = "/*+ BROADCAST(listed) */ " if use_broadcast else ""
        region_filter = (
            f"region_id IN (SELECT {hint}region_id FROM {dimension_name} listed)"
        )
        query = f"SELECT * FROM ({query}) WHERE settlement_ts IS NOT NULL AND {region_filter}"
    return target.publish_view(STAGING, silver.NAME, query)


def publish_rejects(target: Target, bronze_df: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the bronze rows rejected from silver, and return it."""
    rejected_df = silver.get_rejected_rows(to_bronze(bronze_df))
    return target.publish_table(
        STAGING, QUARANTINE_TABLE, rejected_df, by_source_month(gather=True)
    ).read()


def publish_trading_prices(target: Target, trading_prices_df: DataFrame) -> DataFrame:
    """Rebuild and return the staging table of the latest half-hourly prices."""
    latest_df = trading.get_latest_trading_prices(trading_prices_df)
    return target.publish_table(
        STAGING, trading.NAME, latest_df, by_month("settlement_date")
    ).read()


def publish_fact(target: Target, silver_df: DataFrame) -> DataFrame:
    """Rebuild the daily fact table and return it as stored."""
    fact_df = fact.energy_cost(silver_df)
    return target.publish_table(
        MARTS, fact.NAME, fact_df, by_month("settlement_month")
    ).read()


def publish_dimension(target: Target, catalog_df: DataFrame | None = None) -> DataFrame:
    """Rebuild and return the dimension table from the catalog, defaulting to the home regions."""
    regions_df = (
        regions.build_default_regions(target.spark)
        if catalog_df is None
        else catalog_df
    )
    return target.publish_table(MARTS, regions.NAME, regions_df).read()
