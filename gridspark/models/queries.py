"""Model queries over a source directory's input tables. Any writes go to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.models import fact, publish, regions
from gridspark.models.inputs import read_silver
from gridspark.sources.tables import read_table, table_path


def gold_energy_cost_interval_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the serving version of the daily fact, with the cost of an average interval."""
    return fact.interval_mean_cost(read_silver(spark, sf_dir))


def fact_with_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily cost fact enriched with each region's name, zone and market."""
    catalog_df = read_table(spark, sf_dir, "region_catalog")
    return regions.with_region_attributes(
        fact.energy_cost(read_silver(spark, sf_dir)), catalog_df
    )
