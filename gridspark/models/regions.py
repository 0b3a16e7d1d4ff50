"""The region dimension, and lookups against it or the full region catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import market
from gridspark.operators.joins import LookupTable, lookup_join
from gridspark.sources import schemas
from gridspark.sources.literals import create_literal_df

NAME = "dim_region"


def build_default_regions(spark: SparkSession) -> DataFrame:
    """Build the dimension for the five home regions, using the catalog schema."""
    return create_literal_df(spark, market.HOME_REGIONS, schemas.REGION_CATALOG)


def with_region_attributes(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Left join the catalog columns on `region_id`. Unmatched regions get nulls."""
    return lookup_join(df, catalog_df, ["region_id"], "left")


def build_zone_lookup(catalog_df: DataFrame) -> LookupTable:
    """Build a lookup from region to `interconnect_zone`, excluding regions without a zone."""
    return LookupTable(
        catalog_df.select("region_id", "interconnect_zone").dropna(), ["region_id"]
    )


def with_catalog_flag(
    df: DataFrame, catalog_df: DataFrame, region_col: str
) -> DataFrame:
    """Add `in_catalog`, which is true if `region_col` exactly matches a catalog region code."""
    known_df = catalog_df.select(
        F.col("region_id").alias(region_col), F.lit(True).alias("in_catalog")
    )
    joined_df = lookup_join(df, known_df.dropna(), [region_col], "left")
    return joined_df.withColumn("in_catalog", F.col("in_catalog").isNotNull())
